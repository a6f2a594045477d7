"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning and compilation overhead, which is significant for jobs with many short stages over wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults, overridden by `settings`."""
    conf = (
        SparkConf()
        .setAppName("staycast")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def case_sensitive(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable case sensitivity to distinguish data-derived column names such as `verif_email` and `verif_Email`."""
    return scoped_settings(spark, {"spark.sql.caseSensitive": "true"})


def disable_whole_stage_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable whole-stage codegen, which roughly halves throughput when transforming 80 columns."""
    return scoped_settings(spark, {"spark.sql.codegen.wholeStage": "false"})


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit whole-stage codegen methods to 8,000 bytes, since the JVM does not JIT-compile larger methods."""
    return scoped_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})
