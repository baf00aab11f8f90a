"""Training-data operators on document collections.

Each module holds one operator on Spark DataFrames: mixing, token counts, chat formatting,
benchmark decontamination, repetition rules, toxicity, language-model scores, language
identification, quality grades, near-duplicate groups by shingles and by fingerprints, ranked
search and embedding whitening. ``queries`` applies them to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks. They travel by value, so that workers need
# no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
