"""sparklens: business analytics on Spark DataFrames.

Messy landed tables go in; cleaned tables, statistics, models and star-schema
marts come out.  Every operator is a plain function over DataFrames or Columns,
so it composes with ``DataFrame.transform`` and leaves planning to Catalyst.

Sub-packages:

* ``sources``    declared schemas, readers and writers for the raw tables
* ``functions``  Column-level helpers (text, time, rounding, tail probabilities)
* ``operators``  reusable DataFrame operators (profiling, cleaning, ordering,
                 statistics, machine learning)
* ``plans``      the three studies (sales, product, market) built from them
* ``streaming``  incremental versions of the daily ledger and activity tables
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas UDFs, cogroup functions) is
# shipped by value with each task, so executors need no copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
