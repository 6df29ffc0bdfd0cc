"""Named read-only queries. Each takes a SparkSession and a folder of input tables."""
