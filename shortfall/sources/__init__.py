"""Input readers: Parquet tables and uploaded workbooks."""
