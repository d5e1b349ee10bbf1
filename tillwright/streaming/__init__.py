"""Structured Streaming jobs for the till feed and workbook uploads."""
