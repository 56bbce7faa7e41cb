from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from lotcheck.queries.clock import RUN_TIME_CONF_KEY
from lotcheck.session import build_session
from lotcheck.sources.store import Store
from tests import samples

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose zone-dependent parsing.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # Mount the local disk under a ViewFS URI that only Hadoop file systems can resolve.
            "spark.hadoop.fs.viewfs.mounttable.sites.link./disk": "file:///",
            RUN_TIME_CONF_KEY: samples.RUN_TIME.isoformat(),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def uncoalesced(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def year_dir() -> str:
    """Return the path to a year of test records, with workbooks, exports and review data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def explain(capsys):
    def get_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the query plan of every write and collect."""
    captured_plans = []

    def record_plan(df: DataFrame) -> DataFrame:
        if "plan" not in df.columns:
            captured_plans.extend(
                df.sparkSession.sql("EXPLAIN FORMATTED TABLE {rows}", rows=df).first()
            )
        return df

    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: original_collect(record_plan(df))
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: DataFrameWriter(record_plan(df)))
    )
    return captured_plans


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))
