import pytest

from tallyloom.runtime import build_session
from tallyloom.sources.tables import table_from_values
from tallyloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.log.level": "OFF",
        # Use a time zone far from UTC so that time-zone-dependent results fail the tests.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*, 2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: table_from_values(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_append(monkeypatch):
    """Make the next append to a table fail once, simulating a job interrupted just before the write."""
    original_append = Warehouse.append
    tables_to_fail = set()

    def append_or_fail(self, name, df, tag):
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise InterruptedError(f"stopped before {name}")
        original_append(self, name, df, tag)

    monkeypatch.setattr(Warehouse, "append", append_or_fail)
    return tables_to_fail.add
