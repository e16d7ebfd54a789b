"""Anomaly detection over coin quotes and other keyed time series, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run in tasks are shipped with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
