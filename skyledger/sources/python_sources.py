"""Thread-safe registration of Python data sources."""

from functools import cache
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

# Spark rejects concurrent registrations of the same data source name.
_REGISTRATION_LOCK = Lock()


def ensure_source_registered(spark: SparkSession, source: type[DataSource]) -> None:
    """Register the data source so that the calling thread can use it by name.

    Spark resolves source names through the thread's active session, which new threads lack.
    """
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _REGISTRATION_LOCK:
        _register(spark, source)


@cache
def _register(spark: SparkSession, source: type[DataSource]) -> None:
    spark.dataSource.register(source)
