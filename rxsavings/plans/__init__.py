"""Jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables and returns a
DataFrame.  Jobs that write (builds, store updates, quarantines) write below the shared
folder named by `spark.checkpoint.dir` and return what they wrote, read back.

Beside the jobs, constants ending in `_SQL` state in DuckDB SQL what a job returns, over
views named after the input tables; the tests compare the two.
"""
