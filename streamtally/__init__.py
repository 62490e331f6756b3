"""streamtally: word-stream analytics on Spark.

Read keyed topic records and sentence files, split and expand rows, keep
running per-key aggregates that survive restarts and replays, answer tables
of lookup requests against them, and plug in user row functions and
combiners, all as DataFrame and Structured Streaming operations.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python tasks (user functions, sketches, combiners) carry this package's code
# with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
