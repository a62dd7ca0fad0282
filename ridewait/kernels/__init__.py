"""Small routines that run inside tasks, on groups whose size the zone grid bounds.

They are sent to the executors by value, so the package need not be installed there. For that to
hold, they import nothing else from it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
