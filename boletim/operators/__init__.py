"""General-purpose DataFrame operators that remain distributed under key skew."""
