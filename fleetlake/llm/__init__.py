"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes a DataFrame of documents, and
``jobs`` applies them to a folder of tables.  The Python parts run inside
Spark tasks; they are shipped by value, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
