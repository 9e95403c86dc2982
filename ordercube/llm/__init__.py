"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars) and the job that applies it to a folder of landed tables.
"""

import sys

from pyspark import cloudpickle

# Python workers get these modules' code with the tasks, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
