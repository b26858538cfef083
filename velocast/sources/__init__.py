"""Reading and writing: Parquet tables, CSV folders, JDBC tables, saved models, landed files."""
