"""Broadcast wrapper that ships a model to the executors once."""

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class SharedBroadcast:
    """Broadcast of an object from this package, such as a vocabulary, whose size does not depend on the corpus.

    The object is serialized with its code. Each worker process deserializes it once, so lazily initialized state
    is reused across tasks.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickle": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        payload = self._broadcast.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload.pop("pickle"))
        return payload["value"]
