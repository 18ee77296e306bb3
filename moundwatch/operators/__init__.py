"""Domain-independent DataFrame operators that are robust to data skew."""
