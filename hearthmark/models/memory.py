"""Limit concurrent tree fits to the available executor memory.

Spark ML caches the binned rows of every fit and reads them for each level of each tree. Concurrent fits that exceed
the available memory evict each other's rows to disk, making them slower than running sequentially.
"""

import statistics
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Leave headroom for sorts, shuffles and data skew across executors.
_CACHE_SHARE = 0.7

_reservation_condition = threading.Condition()
_reservations: list[int] = []


def cache_bytes(spark: SparkSession) -> int:
    """Return the executor cache budget shared by all fits, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    # Assume identical executors. The driver is listed too, but only caches rows when it is the sole entry.
    return int(
        _CACHE_SHARE
        * statistics.median_low(storage_bytes)
        * max(len(storage_bytes) - 1, 1)
    )


@contextmanager
def room_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they are available. A fit that exceeds the budget runs alone."""
    with _reservation_condition:
        _reservation_condition.wait_for(
            lambda: not _reservations or sum(_reservations) + size <= cache_bytes(spark)
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservation_condition:
            _reservations.remove(size)
            _reservation_condition.notify_all()
