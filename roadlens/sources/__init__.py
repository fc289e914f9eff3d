"""Reading the extract (Parquet, CSV, zipped CSV, arriving files) and writing results."""
