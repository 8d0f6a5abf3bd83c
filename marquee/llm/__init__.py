"""Spark operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of Parquet tables.

The functions that run inside tasks travel with the tasks, so executors need numpy, pandas
and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
