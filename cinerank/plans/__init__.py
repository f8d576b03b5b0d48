"""Query plans: each function takes a session and a data folder and returns a DataFrame.

A data folder holds the tables ``ratings``, ``movies``, ``profiles``,
``rating_lines`` and ``movie_lines`` as Parquet.  Next to each plan sits, where
the result can be stated in SQL, a DuckDB query over the same tables that the
tests compare it with.
"""
