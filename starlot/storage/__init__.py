"""Storage layer: named Parquet tables in a warehouse folder, and scratch space for intermediate results."""
