"""Text corpus preparation for language model training: filter, deduplicate, mix and encode."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
