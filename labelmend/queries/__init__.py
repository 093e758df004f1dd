"""Predefined queries that run the jobs and reports on a directory of listing tables.

Every query takes ``(spark, tables)``, where ``tables`` is that directory, and returns a DataFrame.
Queries that write output use a new directory under the session's checkpoint directory. Where the
result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB reference
implementation, and the tests compare the two.
"""
