"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Every operator takes a DataFrame with a ``text`` column and returns one row per input row. Unless
its docstring says otherwise:

* null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
* text is never truncated, regardless of length;
* duplicate rows are preserved and produce identical results;
* empty input produces an empty DataFrame with the same output schema;
* other columns pass through, but are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
