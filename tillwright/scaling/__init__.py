"""General-purpose DataFrame operations that preserve parallelism under heavy key skew."""
