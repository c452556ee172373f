"""Text preprocessing for language model training: filtering, deduplication, tokenization and chat templates.

The operators take a DataFrame of documents with an integer `doc_id` column and a `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
