"""SparkSession setup for the CLI. Library code works with any session passed to it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # One search generates more classes than the default codegen cache holds, forcing recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each column's call site triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_overrides: dict[tuple[SparkSession, str], dict] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "textkin", master: str | None = None, **settings: object
) -> SparkSession:
    """Get or create a session with the defaults above plus ``settings``. Other options come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SPARK_CONF | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Blocks in different threads may overlap. The most recent active override applies, and the original value is
    restored when the last block exits.
    """
    override_id = object()
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key)})[
                override_id
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                values = _overrides[spark, key]
                del values[override_id]
                spark.conf.set(key, next(reversed(values.values())))
                if len(values) == 1:
                    del _overrides[spark, key]
