"""Domain-independent Spark helpers: skew-aware joins and ranking, and shared storage."""
