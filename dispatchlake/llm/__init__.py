"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang, source) or a
``pages`` table (page_id, url, html) and states in its docstring what it returns for null,
empty and repeated rows. ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so those need the public
# libraries that the functions use but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
