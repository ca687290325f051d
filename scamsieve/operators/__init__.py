"""DataFrame operators: exact per-group caps and ranks, corpus stages, split, metrics, scoring."""
