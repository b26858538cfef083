"""Named reports and jobs. Each public query is a function ``(spark, data_dir)``
returning a DataFrame; ``data_dir`` holds one Parquet file per input table."""
