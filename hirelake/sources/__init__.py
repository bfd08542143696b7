"""Reading and writing: Parquet extracts, landed CSV lines, JDBC tables and the warehouse."""
