"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, edge cases are handled as follows:

* Null text is treated as an empty string. Input text is never truncated.
* Every row is a document, including duplicates and rows with a null ``doc_id``. Where order
  matters, rows are sorted by ``doc_id`` with nulls last, then by text.
* Other columns are never read, regardless of name, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Intermediate results are checkpointed as Parquet in ``spark.checkpoint.dir``, so jobs survive
executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
