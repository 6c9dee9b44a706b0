"""Readers and writers for landed CSV files, published Parquet tables, exported results and the catalog."""
