"""Moving-average signals over price bars, as Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

from meancross.series import BY_ARRIVAL, BY_EPOCH, BY_TICK, WHOLE_FEED, Lengths, Series

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["BY_ARRIVAL", "BY_EPOCH", "BY_TICK", "WHOLE_FEED", "Lengths", "Series"]
