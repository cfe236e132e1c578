"""PySpark weather and forecast analytics that process requests as rows and report errors in columns.

* ``functions``: column expressions for numbers, dates, distances, CSV fields and JSON.
* ``sources``: readers for input tables, file directories and the weather provider.
* ``storage``: output tables and checkpoints on shared storage.
* ``operators``: DataFrame transformations.
* ``forecasting``: model training, scoring and comparison with MLlib.
* ``streaming``: Structured Streaming jobs.
* ``plans``: end-to-end jobs that take storage paths, also runnable via ``python -m weatherframe``.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
