"""Readers and writers: Parquet inputs, workbook folders, snapshot histories, report files."""
