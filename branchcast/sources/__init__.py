"""Data I/O: Parquet and JDBC sources, stored tables and shared scratch space."""
