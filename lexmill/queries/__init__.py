"""Ready-made queries. Each takes a session and the folder of the tables, and returns a DataFrame.

A query that runs a job lets it write below the checkpoint folder, and returns what was stored.
The constants ending in `_SQL` state the same results in DuckDB's SQL, as plainly as possible, over
views named like the tables. The tests compare the two.
"""
