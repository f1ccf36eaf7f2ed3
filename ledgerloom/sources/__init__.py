"""Readers and writers for landing files, Parquet layouts, exports, catalog tables and databases."""
