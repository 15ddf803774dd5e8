import sys

from pyspark import cloudpickle

# The fake models run inside tasks, wherever the tests were started from.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
