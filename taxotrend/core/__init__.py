"""Domain-independent utilities: null- and skew-safe joins, ranking, checkpoints and algorithms."""
