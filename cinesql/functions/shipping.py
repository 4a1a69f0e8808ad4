"""Shipping executor-side Python code with the task itself.

Functions given to ``mapInPandas`` or ``applyInPandasWithState`` run in
Python workers on the executors. By default they are pickled by reference,
which requires this package to be installed on every executor. Registering a
module "by value" makes Spark's pickler send the module's functions with
each task instead, so the jobs also run on clusters (or local workers
started elsewhere) where the package is not installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when tasks are sent."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
