"""Readers for sheets in Parquet, CSV and workbook files, and storage for job outputs."""
