"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package has to be
# importable on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
