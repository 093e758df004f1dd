"""General Spark utilities: skew-resistant joins and ranking, shared storage, small DataFrames."""
