"""Text preparation for language models: filtering, deduplication, search, tokenization and packing.

Document operators read the columns ``doc_id`` (an integer) and ``text``. They either add columns,
replacing any of the same name, or return a table keyed by ``doc_id``. Empty input produces an
empty result. Intermediate tables are written under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
