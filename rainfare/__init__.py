"""PySpark jobs for cab trips, rain gauges, job history logs and large sorts.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions.
* ``sources``: readers and writers for tables, files and databases.
* ``operators``: generic DataFrame operations that stay parallel under key skew.
* ``plans``: batch jobs and reports, one sub-package per domain.
* ``streaming``: jobs that update results incrementally as rows arrive.
"""

__version__ = "0.1.0"
