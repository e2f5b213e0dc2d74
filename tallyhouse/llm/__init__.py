"""Operators that turn a raw corpus into training data for a language model.

Unlike the rest of the library, most of these run Python on the executors. That code is pickled by
value with each job, so executors need the third-party packages installed but not Tallyhouse itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
