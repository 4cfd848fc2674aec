"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them.

Code that runs inside tasks is pickled by value, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
