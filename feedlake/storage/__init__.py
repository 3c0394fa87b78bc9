"""Storage layer: shared scratch space, keyed Parquet tables and the warehouse."""
