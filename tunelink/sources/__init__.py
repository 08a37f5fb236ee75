"""Readers and writers for Parquet tables, TSV files, raw deliveries and stored tables."""
