"""Reusable DataFrame transformations, independent of sources and sinks."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
