"""Jobs and reports.  Query functions take a SparkSession and the folder that holds
the input tables (one Parquet file or folder per table) and return a DataFrame."""
