"""Pickle-by-value helpers that let executors run library code without having the package installed."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so that executors need not import the module."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is pickled by value. A plain broadcast would make workers import the class."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self):
        return pickle.loads, (bytes(self),)
