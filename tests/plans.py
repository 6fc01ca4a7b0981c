"""Helpers for inspecting Spark physical plans and stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Operators that compare all row pairs, force a broadcast, or serialize rows to Python.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "strategy=broadcast",
    "EvalPython",
    "InPandas",
)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the block, including intermediate results."""
    dfs, original_init = [], DataFrameWriter.__init__

    def capture_df(writer: DataFrameWriter, df: DataFrame) -> None:
        dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_df):
        yield dfs


class BucketedScan(NamedTuple):
    """The columns read by a bucketed table scan, and whether it is shuffled before a join."""

    columns: list[str]
    is_shuffled: bool


@contextmanager
def bucketed_scans() -> Iterator[list[BucketedScan]]:
    """Capture bucketed scans from all writes in the block; adaptive execution must be disabled."""
    scans = []
    original_init = DataFrameWriter.__init__

    def visit(node, is_shuffled: bool) -> None:
        name, children = node.nodeName(), node.children()
        if "tallyport_buckets" in name:
            scans.append(
                BucketedScan(list(node.requiredSchema().fieldNames()), is_shuffled)
            )
        for i in range(children.size()):
            visit(
                children.apply(i),
                name == "Exchange" or (is_shuffled and "Join" not in name),
            )

    def capture_scans(writer: DataFrameWriter, df: DataFrame) -> None:
        visit(df._jdf.queryExecution().executedPlan(), False)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_scans):
        yield scans


class StageMetrics(NamedTuple):
    """A stage's task count, shuffle and output row counts, and per-task max rows read and memory."""

    tasks: int
    shuffled: int
    stored: int
    most_read: int
    most_bytes_held: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Collect stage metrics for jobs run inside the block; the list is populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        task_list = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        optional_metrics = [
            task_list.apply(i).taskMetrics() for i in range(task_list.size())
        ]
        if tasks := [task.get() for task in optional_metrics if task.isDefined()]:
            shuffle_rows = sum(
                task.shuffleWriteMetrics().recordsWritten() for task in tasks
            )
            output_rows = sum(task.outputMetrics().recordsWritten() for task in tasks)
            max_rows_read = max(
                task.inputMetrics().recordsRead()
                + task.shuffleReadMetrics().recordsRead()
                for task in tasks
            )
            peak_memory = max(task.peakExecutionMemory() for task in tasks)
            stages.append(
                StageMetrics(
                    len(tasks), shuffle_rows, output_rows, max_rows_read, peak_memory
                )
            )


def assert_scalable(dfs: list[DataFrame]):
    """Assert that no DataFrame's plan contains any of the ``UNSCALABLE_OPERATORS``."""
    for plan in (get_query_plan(df, "extended") for df in dfs):
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
