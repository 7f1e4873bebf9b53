"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing, encoding and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
