"""Ingestion jobs that extract, parse, clean, cast, write and publish exports as tables."""
