import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
FEED_TABLES = ["team_feed", "player_feed", "schedule_feed", "status_feed", "appearance_feed", "deliveries",
               "data_dictionary", "job_specs"]


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normal(value):
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value.asDict(recursive=False).values())
    return value


def rows_of(df) -> list:
    return sorted((normal(r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((normal(r) for r in con.sql(sql).fetchall()), key=repr)
