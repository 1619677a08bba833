"""A bronze/silver/gold data lake for a brewery directory, with pipeline run monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so the package does not have
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
