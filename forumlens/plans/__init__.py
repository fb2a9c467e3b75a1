"""End-to-end jobs: read the tables of one folder, run the operators, write outputs.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that publish a
report write it as CSV (or a stored table as Parquet) under the session's shared work
folder and return what was written, read back with its declared schema.  The latest
year is resolved once per job as a scalar, so that year filters reach the Parquet scan
as literal ranges.
"""
