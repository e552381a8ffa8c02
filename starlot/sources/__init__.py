"""Readers for job inputs: Parquet tables, numbered deliveries, CSV files and relational databases."""
