"""Storage for results: versioned Parquet directories, shared scratch space and databases."""
