"""Text corpus preparation for language model training.

The operators filter, fingerprint, deduplicate, tokenise, pack, shard, search and archive. Spark
partitions, joins and groups their data, and NumPy and Arrow do the work within a task. Nothing
else in the library imports this package, so its dependencies are optional.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value with each job, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
