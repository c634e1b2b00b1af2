"""Statistical models of a case's latest results. Each is fitted using aggregations and is deterministic."""
