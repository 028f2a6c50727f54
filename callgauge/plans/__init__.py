"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its main output DataFrame."""
