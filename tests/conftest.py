import pytest
from pyspark.sql import DataFrameWriter

from pricecast.operators import ordering, skew
from pricecast.operators.neighbors import cells, join, periods
from pricecast.session import build_session
from pricecast.sources import price_csv
from tests import odd_tables
from tests.support import write_tables

ACTIONS = ("checkpoint", "collect", "toArrow")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            # AQE would coalesce tiny inputs into one partition, leaving boundaries untested.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "5",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    """Return a directory with a small edge-case version of every input table."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def no_data(spark, tmp_path_factory):
    """Return a directory where every table except ``shared_weights`` is empty."""
    tables = odd_tables.build_tables()
    empty_tables = {
        name: rows if name == "shared_weights" else [] for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame the test checkpoints, writes or collects."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(self, *args, **kwargs):
            execution = (
                self if isinstance(self, df_class) else self._df
            )._jdf.queryExecution()
            captured_plans.append(execution.executedPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    for cls, name in [
        (DataFrameWriter, "parquet"),
        *((df_class, name) for name in ACTIONS),
    ]:
        monkeypatch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
    return captured_plans


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower size thresholds so a few hundred rows count as a group too large for one task."""
    monkeypatch.setattr(cells, "CELL_ROWS", 60)
    monkeypatch.setattr(cells, "SAMPLES_PER_CELL", 30)
    monkeypatch.setattr(cells, "MAX_FANOUT", 4)
    monkeypatch.setattr(join, "PAIRED_QUERIES_PER_SALT", 2)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 60)
    monkeypatch.setattr(periods, "PERIOD_ROWS", 30)
    monkeypatch.setattr(price_csv, "LARGE_FILE_BYTES", 50)
    monkeypatch.setattr(price_csv, "PIECE_LINES", 2)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
