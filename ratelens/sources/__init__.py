"""Typed readers and writers: Parquet tables, CSV folders, named SQL tables."""
