"""Shipping Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas`` are serialised with cloudpickle. By
default a function from an importable module is sent by reference, and the
Python workers must then be able to import this package, which is not the
case when it is only on the driver's path (a notebook, a job submitted
without the package installed on executors). Modules holding task-side code
register themselves to be pickled by value, so they travel with the job.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
