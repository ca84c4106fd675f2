"""Credit risk batch jobs.

Each job takes a SparkSession and an input directory, and returns its result as a DataFrame. Jobs that also write
tables, models or reports take an `out_dir`. Companion `*_sql` modules provide reference implementations in plain
DuckDB SQL, which the tests compare job results against.
"""
