"""Operators that turn a corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators process full documents
and treat null text as empty. Those that add columns overwrite same-named input columns; the rest ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
