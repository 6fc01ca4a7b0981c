"""Spark session setup and the shared scratch storage that jobs use to truncate lineage."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import is_dataclass
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyport.sources.files import TemporaryFolder, unused_name

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A refresh generates more classes than the default cache of 100 holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Duplicate detection holds a split's rows in memory, at seven times their on-disk size.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Avoids the sort before a write when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
_ACTIONS_AT_ONCE = 32
# Target on-disk bytes per task under ``limit_partition_size``.
_TASK_BYTES = 16 << 20

# Deletes a query's shuffle files when it finishes, instead of at the next garbage collection.
PROMPT_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_materialized_folders: ContextVar[list[TemporaryFolder]] = ContextVar("stored_steps")
# Per session and config key: the original value (under ``None``), then each active override.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    name: str = "tallyport",
    master: str | None = None,
    settings: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Start a session, with SQL defaults that ``settings`` and ``spark-submit`` can override."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyport-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root in the shared directory, creating it on first use."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = TemporaryFolder(spark, get_shared_dir(spark), "tallyport")
            _scratch_roots[app_id] = root.path
    return _scratch_roots[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared scratch path; data written there is kept until the process exits."""
    return f"{_get_scratch_root(spark)}/{unused_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage once and return a scan of the result.

    Unlike a cache, the copy survives executor loss. Later scans benefit from column pruning, and
    joins get accurate size statistics: Spark broadcasts the copy if it is small, and can otherwise
    split skewed partitions, which it cannot do when a join reuses the partitioning of an
    aggregate.
    """
    folder = TemporaryFolder(
        df.sparkSession, _get_scratch_root(df.sparkSession), "step"
    )
    _materialized_folders.get([]).append(folder)
    return _write_and_read_back(df, f"{folder.path}/rows")


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``job`` to delete its materialized data on exit, except what its result reads.

    The result may be a DataFrame or a dataclass with DataFrame fields. Any other result type must
    not contain DataFrames.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        folders, result = [], None
        token = _materialized_folders.set(folders)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _materialized_folders.reset(token)
            referenced_names = _get_input_folder_names(result) if folders else set()
            for folder in folders:
                if folder.name in referenced_names:
                    _materialized_folders.get([]).append(folder)
                else:
                    folder.remove()

    return wrapper


def _get_input_folder_names(result: Any) -> set[str]:
    values = vars(result).values() if is_dataclass(result) else [result]
    dfs = [value for value in values if isinstance(value, DataFrame)]
    return {
        name for df in dfs for file in _get_input_files(df) for name in file.split("/")
    }


def _get_input_files(df: DataFrame) -> list[str]:
    """Return the input files of ``df``, including the subquery inputs that ``inputFiles`` omits."""
    spark = df.sparkSession
    plans = df._jdf.queryExecution().analyzed().subqueriesAll()
    plan_to_df = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows
    subqueries = [
        plan_to_df(spark._jsparkSession, plans.apply(i)) for i in range(plans.size())
    ]
    return [file for frame in (df, *subqueries) for file in frame.inputFiles()]


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block and delete the copy on exit."""
    folder = TemporaryFolder(
        df.sparkSession, _get_scratch_root(df.sparkSession), "step"
    )
    try:
        yield _write_and_read_back(df, f"{folder.path}/rows")
    finally:
        folder.remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_ACTIONS_AT_ONCE) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit.

    Blocks in different threads may exit in any order; the most recent active override applies.
    """
    scope_id = object()

    def apply_latest_value(key: str) -> None:
        *_, value = _conf_overrides[spark, key].values()
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    try:
        with _conf_overrides_lock:
            for key, value in settings.items():
                values = _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )
                values[scope_id] = value
                apply_latest_value(key)
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                if scope_id in (values := _conf_overrides.get((spark, key), {})):
                    del values[scope_id]
                    apply_latest_value(key)
                    if len(values) == 1:
                        del _conf_overrides[spark, key]


def estimate_shuffle_partitions(*inputs: DataFrame) -> int:
    """Estimate shuffle partitions from input file sizes, with the session setting as a minimum."""
    spark, input_bytes = inputs[0].sparkSession, 0
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    for df in inputs:
        scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = (
            int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
        )
        input_bytes += sum(size for size in sizes if size < unknown_size)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-input_bytes // _TASK_BYTES),
    )


def limit_partition_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Limit partition size inside a ``with`` block, so the task count scales with input size.

    Use this for stages that hold a partition's rows in memory, before or after a shuffle.
    """
    spark = inputs[0].sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    settings = {
        "spark.sql.files.maxPartitionBytes": str(min(split_bytes, _TASK_BYTES)),
        "spark.sql.shuffle.partitions": str(estimate_shuffle_partitions(*inputs)),
    }
    return session_settings(spark, settings)
