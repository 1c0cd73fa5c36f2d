"""I/O for Parquet tables, CSV files, batch stores and the shared working directory."""
