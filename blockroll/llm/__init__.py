"""Operators for preparing text corpora for language model training.

Each module holds one operator on plain DataFrames; :mod:`blockroll.llm.jobs` applies
them to a folder of corpus tables.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need the
# libraries that these import but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
