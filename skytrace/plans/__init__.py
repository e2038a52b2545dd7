"""Ready-to-run jobs and reports. Each takes a SparkSession and the folder holding the
tables, and returns a DataFrame (lazy unless the job writes a table)."""
