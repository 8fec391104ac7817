"""Query execution helpers: broadcasts, checkpoints, partitioning and concurrent actions."""
