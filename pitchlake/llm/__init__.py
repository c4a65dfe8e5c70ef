"""Operators that turn crawled text into training data: extraction, filtering, deduplication, mixing and packing.

Documents are DataFrames with an integer `doc_id` and a `text` column; pages have `page_id`, `url` and `html`.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
