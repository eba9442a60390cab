"""Data sources: landed Parquet tables, ZIP archives, unpacked exports and CSV folders."""
