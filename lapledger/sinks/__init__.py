"""Table sinks: Parquet folders written by the executors to any storage that Spark supports."""
