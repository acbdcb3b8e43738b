"""Training-data preparation: deduplication, filtering, extraction and packing of text.

Functions of this package run inside Python workers.  They are pickled by
value, so a cluster needs no copy of the package on its executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
