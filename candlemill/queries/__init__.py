"""Built-in queries. Each takes a session and a warehouse or folder of tables, and returns a DataFrame.

A query that runs a job does so in a scratch warehouse in the shared work folder, seeded from the input tables, and
returns the job's output. The input folder is never modified.

Where a query can be expressed in SQL, a constant next to it (its name in uppercase plus ``_SQL``) holds a DuckDB
reference implementation that is independent of the Spark code. The tests compare the two.
"""
