"""Operators for preparing language-model training data.

Functions that run in tasks are shipped with the job, so executors need the
Python libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules["millrace"])
