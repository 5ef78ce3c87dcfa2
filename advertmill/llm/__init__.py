"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (`doc_id`, `text`) and share these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  existing column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
