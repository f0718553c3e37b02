"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``, and share
these conventions:

- Null text is treated as an empty string. Input text is never truncated, regardless of length.
- A document is identified by the composite key of id and text, so ids may be null or duplicated.
  Rows with the same id and text are the same document and get the same result.
- Reporting operators ignore other columns. Operators that filter or rewrite documents pass all
  other columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
