"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and rows without an id are dropped as they cannot be referenced;
- duplicate rows are allowed, and different texts with the same id are processed independently;
- other columns are ignored regardless of name, and empty input produces an empty result;
- texts are processed whole, so the longest one must fit in task memory;
- words are split on ASCII whitespace and identified by 64-bit hashes.

Nothing else in ``fuelstats`` imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
