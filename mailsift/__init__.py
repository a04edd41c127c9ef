"""Mail triage and text cleaning on Spark.

Project offers are cleaned and archived; candidate mail is listed for manual review.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
