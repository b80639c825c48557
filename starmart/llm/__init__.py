"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. All operators follow these conventions:

- Null text is treated as empty, and every text is processed in full regardless of length.
- Ids may be null or duplicated. Operators that report per-row results return one row per input row.
- Other columns pass through unchanged. A result column replaces an input column of the same name.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
