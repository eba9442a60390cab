"""Data quality reports on the raw data: nulls, formats, cast losses, key integrity and corrupt files."""
