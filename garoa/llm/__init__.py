"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``; ``jobs`` applies them to a dataset.
"""

import sys

from pyspark import cloudpickle

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
