"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them.

A document table has the columns `doc_id` and `text`, plus `lang` and `source` for some operators. Reporting
operators ignore any other columns. Operators that filter or upsample documents pass them through unchanged,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
