"""Readers and writers for Parquet extracts, CSV and workbook folders, databases and stored tables."""
