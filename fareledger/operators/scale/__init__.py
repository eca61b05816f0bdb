"""General-purpose operators that stay parallel under data skew."""
