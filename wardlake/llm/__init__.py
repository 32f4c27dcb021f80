"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. All operators follow the same conventions: null text is treated
as an empty string, other columns pass through unchanged, and output columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
