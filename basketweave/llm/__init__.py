"""Prepare a text corpus for language model training.

Every operator takes *documents*: a DataFrame with a ``text`` column and, where documents are compared, an integer
``doc_id``. Unless an operator documents otherwise:

* null text is treated as empty, invalid UTF-8 bytes are read as U+FFFD, and text is never truncated;
* each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null or not unique;
* other columns pass through unread, but are overwritten if they have the same name as an output column;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's helpers with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
