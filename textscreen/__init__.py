"""Screen text messages, e-mails and URLs for scams with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need this package installed. Everything it
# references is serialised too, so keep it separate from code that uses the SparkSession.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
