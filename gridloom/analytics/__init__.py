"""Analytical reports for a case. Unless noted otherwise, they use the latest row per scenario, entity and block.

After deduplication an entity has at most one row per scenario and block, so per-entity windows and arrays are
bounded by the number of scenarios and blocks. Computations across entities use partial aggregation.
"""
