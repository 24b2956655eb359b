"""Text preprocessing for LLM training: archive, filter, deduplicate, format, pack and shard.

Operators take and return DataFrames. Documents have ``doc_id`` (bigint) and ``text`` columns. When an
operator adds columns to its input, they replace any existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
