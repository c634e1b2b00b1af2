"""Graph algorithms on edge tables.

All algorithms use the same multilevel contraction strategy, regardless of graph size. Edges are split into
partitions (`piece`) of at most `piece_rows` rows, which tasks reduce independently. Joining on what the partitions
share produces a smaller graph for the next level, and results are then propagated back down the levels. `group`
columns allow one table to hold many independent graphs, such as the grid for each scenario and time block.
"""
