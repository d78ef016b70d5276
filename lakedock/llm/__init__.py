"""Operators that preprocess text for language model training. Nothing else in the library depends on them.

Each operator documents its handling of nulls, empty texts and ties. All of them follow these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Ids may be duplicated or null: rows with the same id
  and text are treated as one document and all receive the same result.
- Texts are never truncated, and empty input produces an empty result.
- Other columns are ignored, regardless of name. Operators that return input rows pass them through.
- Intermediate results are materialized in the session's shared directory, so jobs tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
