"""Every job and report as a function of ``(spark, folder)``, run on a directory of Parquet tables.

The input directory is never modified: jobs that write to tables use a copy-on-write database in
scratch space. Each module has a matching ``<module>_sql`` with a reference implementation in plain
DuckDB SQL, which the tests compare results against.
"""
