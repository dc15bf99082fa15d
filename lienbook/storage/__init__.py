"""Parquet storage layer: the warehouse, incremental tables and scratch space."""
