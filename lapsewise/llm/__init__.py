"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

The operators read the `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as an empty string. Texts are read in full, regardless of length.
- Ids are not primary keys. They may be null or duplicated, and every input row still gets its own result.
- Other columns are never read, regardless of name. An operator either drops them or passes them through
  unchanged, except that an added column overwrites an existing one of the same name.
- Empty input produces an empty result with the usual schema.
- Ties are broken by ids and hashes, never by row order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
