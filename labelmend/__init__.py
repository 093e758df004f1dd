"""Impute and audit a categorical column on Spark by classifying each row's text."""

import sys

from pyspark import cloudpickle

from labelmend.roles import Roles
from labelmend.session import build_session

__all__ = ["Roles", "build_session"]

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
