"""Readers and writers: monthly Parquet files, CSV extracts, lookup tables, exchange rates and databases."""
