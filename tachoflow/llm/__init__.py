"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as an empty string,
empty input produces empty output, and extra columns never affect an operator, regardless of their
names. Each operator documents how it handles null IDs, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
