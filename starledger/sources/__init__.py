"""Reading and writing tables: CSV, Parquet, scratch space and versioned tables."""
