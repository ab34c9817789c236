import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cartlens.schema import EVENT_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cartlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cartlens-test-")


T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def event(
    t=T0,
    kind="view",
    product=1,
    category=100,
    code="a.b",
    brand="acme",
    price="1.00",
    user=7,
    session="s1",
):
    """One event row in schema order; ``t`` may be a datetime or seconds after T0."""
    if isinstance(t, (int, float)):
        t = T0 + dt.timedelta(seconds=t)
    p = None if price is None else decimal.Decimal(price)
    return (t, kind, product, category, code, brand, p, user, session)


def events(spark, rows, partitions=None):
    df = spark.createDataFrame(list(rows), EVENT_SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    return df


def as_tuples(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


__all__ = ["event", "events", "as_tuples", "T0"]
