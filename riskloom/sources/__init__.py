"""Reading tables and delivered files; writing Parquet data sets and summaries."""
