"""Readers and writers: Parquet tables, GRIB files, gazetteer archives, CSV dumps and JDBC."""
