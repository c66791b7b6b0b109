"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents or web pages: exact
and near duplicates, repeated lines, language, benchmark leaks, secrets, URL
rules, mixing, sharding and web archives. ``jobs`` applies them to a folder
of input tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with each job, which so need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
