"""Jobs and reports, organized by domain.

In each package, ``queries`` runs them on a directory of raw tables as ``query(spark, data_dir)``,
and ``sql`` provides the DuckDB reference queries that the tests compare their results against.
"""
