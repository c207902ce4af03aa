"""Domain-agnostic DataFrame operators that stay parallel under key skew."""
