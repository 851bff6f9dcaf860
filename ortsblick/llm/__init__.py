"""Operators that prepare text, pages and vectors for model training."""

import sys

from pyspark import cloudpickle

# Ship the operators' Python code with the tasks, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
