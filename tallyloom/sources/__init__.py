"""Readers and writers for Parquet tables, delimited text, workbooks and landing directories."""
