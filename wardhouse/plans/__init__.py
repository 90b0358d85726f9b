"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The queries apply the operators and jobs to those tables. A query that runs a full job creates a
new store in the shared scratch directory, so the input is never modified. The `*_sql` modules
contain equivalent reference SQL, which the tests run on DuckDB.
"""
