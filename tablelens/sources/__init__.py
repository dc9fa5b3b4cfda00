"""Readers and writers: Parquet tables, uploaded CSV/JSON/workbook files, exports."""
