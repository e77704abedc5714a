"""Named jobs: each reads a folder of Parquet tables and returns one result DataFrame.

Every job takes ``(spark, folder)``.  Where a result can be stated as plain
SQL, the module keeps that SQL beside the job as a constant named for what it
computes; the tests run it in DuckDB over the same tables and compare.
"""
