"""Jobs and reports, with one subpackage per subject area.

In each subpackage, the transformation modules take DataFrames or paths. ``queries`` runs them on
the archive tables through functions of ``(spark, data_dir)``, and ``sql`` holds the equivalent
DuckDB queries that the tests use as a reference.
"""
