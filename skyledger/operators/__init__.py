"""Domain-agnostic relational operators that are robust to data skew."""
