"""Spark ETL and analytics for American football statistics and sportsbook odds."""

import sys

from pyspark import cloudpickle

from hashmark.session import build_session
from hashmark.settings import LoadMode, LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.warehouse.load import run_load

__all__ = ["Feeds", "LoadMode", "LoadSettings", "build_session", "run_load"]

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
