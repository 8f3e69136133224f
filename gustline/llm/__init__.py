"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Both are nullable and
duplicate rows are allowed. Other columns pass through, unless an operator overwrites them with an
output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
