"""Session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "cinesql") -> SparkSession:
    """A local session tuned for small data: one shuffle partition per core,
    adaptive execution on, the web UI off and UTC wall-clock timestamps."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep state across runs (streaming progress, merged tables) put
    it below this folder so that any executor, and a restarted job, can read
    it. The setting belongs to the cluster; only a local session that has none
    gets a temporary folder of its own.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="cinesql-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


_BY_COST = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
    # Hash tables can't spill, so only parts of this size get one; Spark wants both sizes equal for that.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


@contextmanager
def planned_by_cost(spark: SparkSession):
    """Let Spark choose joins and their order by table statistics, restoring the settings.

    Statistics come from :func:`cinesql.sources.catalog.register_measured`.
    Joins whose shuffled parts are small use a hash table instead of sorting both sides.
    """
    before = {key: spark.conf.get(key) for key in _BY_COST}
    for key, value in _BY_COST.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# Driver threads used to run independent Spark calls (small jobs, metadata
# reads) at once, so their planning and scheduling overlap.
PARALLEL_JOBS = 8


def parallel_map(fn, items, threads: int = PARALLEL_JOBS) -> list:
    """``[fn(x) for x in items]`` with up to ``threads`` calls in flight."""
    items = list(items)
    if len(items) <= 1 or threads <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))
