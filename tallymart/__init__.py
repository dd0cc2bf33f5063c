"""Tallymart: a sales warehouse on Spark, from landed spreadsheets to a star schema and its reports."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
