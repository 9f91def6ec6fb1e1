"""Domain-independent building blocks that maintain parallelism under key skew."""
