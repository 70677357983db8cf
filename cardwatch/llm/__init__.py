"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with a string column ``text``; some also read ``doc_id``, ``lang`` or
``source``. Unless documented otherwise:

- text is never truncated, and null text is treated as an empty string;
- invalid UTF-8 bytes are replaced with U+FFFD;
- each input row produces one output row, so duplicates are kept and empty input gives empty output;
- other columns pass through, unless overwritten by an output column of the same name;
- results are independent of row order and partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
