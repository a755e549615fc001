"""Gridded airborne-allergen forecasts on Spark: ingest, validate, geocode, serve and analyse."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors need NumPy and PyArrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
