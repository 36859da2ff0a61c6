"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenisation.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and ``source``. Every
operator selects the columns it needs and returns a new DataFrame, so extra input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
