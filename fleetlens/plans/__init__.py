"""Whole jobs and named queries: each reads the stored tables from a folder and runs operators.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one Parquet dataset per table (``ping_log.parquet``, ``city_lines.parquet``,
...), and returns a DataFrame.  Jobs that the fleet runs on a schedule also
write their results; they write under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
