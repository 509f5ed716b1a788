"""Spark session settings the engine is tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins from runtime sizes, splits skewed shuffle partitions and
# coalesces small ones; Arrow batches stay small because rows are whole
# HTML pages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "rentwatch", **conf) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
