"""Readers for Parquet tables, CSV extracts and XLSX workbooks."""
