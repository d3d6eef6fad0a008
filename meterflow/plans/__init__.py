"""Table-level queries and jobs: each reads its source tables from a folder.

Every function here takes ``(spark, data_dir)`` and returns a DataFrame;
``data_dir`` holds one Parquet file or folder per table, named after it.
"""
