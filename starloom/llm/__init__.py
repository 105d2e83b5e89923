"""Operators that prepare text corpora for training language models.

The package's functions are pickled by value for the executors, so that, like the rest of the
library, it only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
