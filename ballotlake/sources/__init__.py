"""Readers and writers: raw Parquet tables, locale CSV, text lists, JDBC and workbooks."""
