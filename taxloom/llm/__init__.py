"""Operators that prepare text corpora and embeddings for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text``. Columns added by an operator replace
input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
