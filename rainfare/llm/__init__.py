"""Operators that turn crawled text into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Spark partitions, shuffles and joins them;
within a task, NumPy processes text in batches of a few megabytes. Nothing else in the library
depends on this package. See this package's ``README.md`` for a description of each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
