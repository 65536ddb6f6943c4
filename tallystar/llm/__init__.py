"""Text corpus preprocessing for language model training.

The operators take DataFrames of *documents*, with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, null text is treated as empty, other columns are passed through,
output columns overwrite input columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
