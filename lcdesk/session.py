"""A Spark session configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "lcdesk", **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC dates.

    Adaptive execution re-plans joins from measured sizes (broadcasting only
    a side that turned out small), coalesces small shuffle partitions and
    splits skewed ones. Arrow batches for the XML parser are kept to 2,000
    documents. Further settings override these, passed as
    ``build_session(**{"spark.sql.shuffle.partitions": "800"})``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()
