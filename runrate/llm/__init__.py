"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Text is never truncated, regardless of length. Null text is treated as empty.
* Every row gets a result, including duplicate rows and rows with a null ``doc_id``.
* Other columns are ignored, regardless of name. Filters pass them through unchanged.
* Empty input produces an empty result.

``queries`` applies the operators to the tables in a directory. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
