"""Text preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. It selects
only the columns it needs, so extra columns never cause name collisions. Null text is treated as empty,
long text is never truncated, and an empty input produces an empty result with the usual schema.

Per-document operators return one row per input row, regardless of its id. Cross-document
operators first apply ``documents.deduplicate_by_key``, which drops rows with a null id and
keeps one row per id.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
