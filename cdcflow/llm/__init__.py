"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

from cdcflow import session

# Pickle task code and the modules it imports by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(session)
