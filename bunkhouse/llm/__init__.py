"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables ``documents``, ``pages`` and ``labels`` of a data folder.

Task functions are shipped to the Python workers by value, so executors need
the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
