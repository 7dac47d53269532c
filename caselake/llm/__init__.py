"""Operators that prepare text corpora for language-model training.

``caselake.llm.jobs`` applies each of them to the tables in a data directory, and
``python -m caselake.llm`` runs those jobs. ``caselake.llm.documents`` describes the edge-case
handling shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
