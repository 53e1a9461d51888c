"""Objects that every task reads, sent to each executor once."""

from __future__ import annotations

import pickle
import zlib
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with the code of its class, compressed, as
    every executor keeps a copy on disk and tables of transitions are mostly zeros."""
    return spark.sparkContext.broadcast([zlib.compress(cloudpickle.dumps(value), 1)])


def shared_value(shared: Broadcast) -> Any:
    """The object, unpacked once per Python worker and kept for later tasks."""
    box = shared.value
    if isinstance(box[0], bytes):
        box[0] = pickle.loads(zlib.decompress(box[0]))
    return box[0]
