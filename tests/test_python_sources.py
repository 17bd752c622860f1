from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from pyspark.sql.datasource import DataSource, DataSourceRegistration

from skyledger.sources.python_sources import ensure_source_registered


def test_concurrent_threads_register_source_once(spark, monkeypatch):
    class StubSource(DataSource):
        def schema(self):
            return "n int"

    original_register = DataSourceRegistration.register
    registered = []
    barrier = Barrier(4)

    def register_spy(registration, source):
        registered.append(source)
        original_register(registration, source)

    def register_and_load(_):
        barrier.wait(timeout=60)
        ensure_source_registered(spark, StubSource)
        return spark.read.format(StubSource.name()).load().columns

    monkeypatch.setattr(DataSourceRegistration, "register", register_spy)
    with ThreadPoolExecutor(barrier.parties) as pool:
        assert (
            list(pool.map(register_and_load, range(barrier.parties)))
            == [["n"]] * barrier.parties
        )
    assert registered == [StubSource]
