"""General-purpose `DataFrame -> DataFrame` operators that stay parallel under key skew."""
