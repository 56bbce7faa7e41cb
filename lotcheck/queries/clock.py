"""Run time for the built-in queries, used as the reference for future-date checks."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import SparkSession

RUN_TIME_CONF_KEY = "spark.lotcheck.runTime"

_default: datetime | None = None


def run_time(spark: SparkSession) -> datetime:
    """Return ``spark.lotcheck.runTime``, falling back to the default and then to the start of today."""
    if conf_value := spark.conf.get(RUN_TIME_CONF_KEY, None):
        return datetime.fromisoformat(conf_value)
    return _default or datetime.combine(date.today(), time())


def set_default_run_time(timestamp: datetime | None) -> None:
    """Set the run time for sessions that do not configure one, such as a host application's."""
    global _default
    _default = timestamp
