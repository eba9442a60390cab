"""Turn raw CSV exports of motor-racing results into clean, typed, published Parquet tables."""

__version__ = "0.1.0"
