"""Domain-agnostic relational operators designed to handle skewed keys."""
