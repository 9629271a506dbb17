"""Batch jobs, grouped by domain.

A job is a function that takes a SparkSession and the archive directory and returns a DataFrame.
Jobs that write output also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A `.sql` file next to a module is the reference implementation, in plain
DuckDB SQL, of the job with the same name. The tests compare the job's result against it.
"""
