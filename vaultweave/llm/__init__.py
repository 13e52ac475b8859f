"""Preparing text corpora for language-model training, as Spark jobs.

Cleaning (quality rules, personal data, secrets, near duplicates, language),
search over embeddings, source mixing, sequence packing, chat formatting and
web archives. ``queries`` applies each operator to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
