"""Ready-to-run jobs: each takes a SparkSession and a folder of Parquet tables."""
