"""Split conversations into token-limited training windows using only built-in Spark functions.

Prefix sums of the token counts give the size of any span of turns, and each window takes as many
whole turns as its budget allows. Later windows start with the conversation's system turn and a
short history. These repeats are excluded from the loss, so each response is trained on exactly once.

A normal conversation is shuffled once and windowed in a single row. A very long one is numbered
using range partitioning and split into chunks (``stretch``), each with the turns it may repeat.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.llm.chat_template import (
    TEMPLATE_TOKENS,
    TURN_END,
    escape,
    extract_masked_text,
    parse_turns,
    turn_header,
)
from tallyport.operators.joins import null_safe_join
from tallyport.operators.running_totals import with_running_total
from tallyport.runtime import frees_scratch, materialize

SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"

# Approximates one subword token: up to four letters or digits, or any other visible character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"
_PART_SCHEMA = "struct<text: string, header: int, is_target: boolean>"


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total tokens, repeated history and new turns."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 512
    stretch_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.stretch_turns:
            raise ValueError("The history must be shorter than a stretch.")


@frees_scratch
def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens_col: str | None = None,
) -> DataFrame:
    """Build windows from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per window with ``conv_id``, ``first_turn`` (0-based index of its first new
    turn), ``text``, ``n_tokens``, ``n_repeated`` (number of leading repeated turns) and
    ``loss_spans``: ``start`` and exclusive ``end``, in code points, of its new assistant texts.

    ``tokens_col`` optionally names a column of exact token counts; otherwise they are estimated.
    Turns are never truncated: an oversized turn gets its own window, with ``n_tokens`` over budget.
    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Only the first turn can be the system turn. Empty input gives no windows.
    """
    return reduce(
        DataFrame.unionByName, format_windows_by_length(turns, budget, tokens_col)
    )


def format_windows_by_length(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens_col: str | None = None,
) -> list[DataFrame]:
    """Return ``format_windows`` output separately for normal and, if any, very long conversations.

    The first DataFrame is partitioned by ``conv_id``, so grouping by it needs no further shuffle.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    n_tokens = F.coalesce(
        column(tokens_col) if tokens_col else F.lit(None), _estimate_tokens(text)
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("number"),
        role.alias("role"),
        text.alias("text"),
        (n_tokens + _estimate_tokens(role) + TEMPLATE_TOKENS)
        .cast("long")
        .alias("tokens"),
    )
    turns = turns.select("conv_id", turn.alias("turn"))
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > budget.stretch_turns).drop("count")
    )

    normal_convs = null_safe_join(turns, long_ids, ["conv_id"], "left_anti")
    unsplit = normal_convs.withColumns(
        {"position": F.lit(0), "is_carried": F.lit(False)}
    )
    chunk_dfs = [
        _collect_chunk_turns(unsplit, "conv_id").withColumn("stretch", F.lit(0))
    ]
    if not long_ids.isEmpty():
        long_convs = null_safe_join(turns, long_ids, ["conv_id"], "left_semi")
        chunk_dfs.append(
            _collect_chunk_turns(
                _split_into_chunks(long_convs, budget), "conv_id", "stretch"
            )
        )
    return [
        _render_windows(_select_window_spans(df, budget), budget) for df in chunk_dfs
    ]


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add ``new_turns`` and ``loss_text`` columns parsed from each window's formatted text."""
    text = F.col("text")
    new_turns = F.filter(parse_turns(text), lambda _, idx: idx >= F.col("n_repeated"))
    loss_text = extract_masked_text(text, F.col("loss_spans"))
    return windows.withColumns({"new_turns": new_turns, "loss_text": loss_text})


def _estimate_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_TOKEN_PATTERN))


def _collect_chunk_turns(turns: DataFrame, *chunk_keys: str) -> DataFrame:
    """Collect sorted ``turns`` into one row per chunk; the first ``carried`` are prior context."""
    collected = turns.groupBy(*chunk_keys).agg(
        F.sort_array(F.collect_list(F.struct("position", "turn"))).alias("placed"),
        F.count_if("is_carried").cast("int").alias("carried"),
    )
    return collected.select(
        *chunk_keys,
        "carried",
        F.col("placed.turn").alias("turns"),
        _is_system_turn(F.col("placed")[0]).cast("int").alias("pinned"),
    )


def _split_into_chunks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    # The materialized row id breaks ties, so even duplicate rows can be split across ranges.
    sort_key = F.struct("turn", F.monotonically_increasing_id().alias("row"))
    keyed = materialize(
        turns.select("conv_id", sort_key.alias("order"), F.lit(1).alias("one"))
    )
    numbered = with_running_total(keyed, ["conv_id"], "order", "one").select(
        "conv_id", "order.turn", "total", (F.col("running_total") - 1).alias("position")
    )

    def get_chunk(position: Column) -> Column:
        return F.floor(F.least(position, F.col("total") - 1) / budget.stretch_turns)

    is_system = _is_system_turn(F.struct("position", "turn"))
    last_use = F.when(is_system, F.col("total")).otherwise(
        F.col("position") + budget.history_turns
    )
    chunk = get_chunk(F.col("position"))
    replicated = numbered.withColumn(
        "stretch", F.explode(F.sequence(chunk, get_chunk(last_use)))
    )
    return replicated.withColumn("is_carried", F.col("stretch") > chunk).drop("total")


def _is_system_turn(indexed_turn: Column) -> Column:
    return (indexed_turn["position"] == 0) & (
        indexed_turn["turn"]["role"] == SYSTEM_ROLE
    )


def _select_window_spans(chunks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window: history from ``start``, new turns from ``first`` to ``end``."""
    sums = F.col("sums")
    pinned = F.col("pinned")
    carried = F.col("carried")

    def open_window(first: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = sums[first] - sums[start] <= budget.history_tokens
            return (
                (start >= pinned)
                & history_fits
                & (_count_span_tokens(start, first + 1) <= budget.max_tokens)
            )

        starts = F.sequence(F.greatest(first - budget.history_turns, F.lit(0)), first)
        start = F.coalesce(F.get(F.filter(starts, fits_budget), 0), first)
        return F.struct(start.alias("start"), first.alias("first"))

    def add_turn(acc: Column, turn_idx: Column) -> Column:
        is_full = (
            _count_span_tokens(F.element_at(acc, -1)["start"], turn_idx + 1)
            > budget.max_tokens
        )
        has_content = turn_idx > F.greatest(carried, pinned)
        extended = F.array_append(acc, open_window(turn_idx))
        return F.when(is_full & has_content, extended).otherwise(acc)

    new_turn_indices = F.sequence(carried, F.size("turns") - 1)
    window_starts = F.aggregate(
        new_turn_indices, F.array(open_window(carried)), add_turn
    )
    next_first = F.get("openings", F.col("window") + 1)["first"]
    return (
        chunks.withColumn("sums", _prefix_sums(F.col("turns.tokens")))
        .withColumn("openings", window_starts)
        .select("*", F.posexplode_outer("openings").alias("window", "opening"))
        .select("*", "opening.*", F.coalesce(next_first, F.size("turns")).alias("end"))
    )


def _count_span_tokens(start: Column, end: Column) -> Column:
    """Count the tokens in turns ``[start, end)``, plus any preceding system turn."""
    sums = F.col("sums")
    return sums[F.least("pinned", start)] + sums[end] - sums[start]


def _render_windows(spans: DataFrame, budget: WindowBudget) -> DataFrame:
    start = F.col("start")
    first = F.col("first")
    end = F.col("end")
    n_system_turns = F.least("pinned", start)
    chunk_offset = F.col("stretch").cast("long") * budget.stretch_turns
    turns = F.concat(
        F.slice("turns", 1, n_system_turns), F.slice("turns", start + 1, end - start)
    )

    def render_turn(turn: Column) -> Column:
        header = turn_header(turn["role"])
        is_target = turn["role"] == TARGET_ROLE
        text = F.concat(header, escape(turn["text"]), F.lit(TURN_END))
        return F.struct(text, F.length(header), is_target).cast(_PART_SCHEMA)

    def get_loss_span(part: Column, idx: Column) -> Column:
        span_start = F.col("bounds")[idx] + part["header"]
        span_end = F.col("bounds")[idx + 1] - len(TURN_END)
        span = F.struct(
            span_start.cast("int").alias("start"), span_end.cast("int").alias("end")
        )
        return F.when(part["is_target"] & (idx >= F.col("n_repeated")), span)

    return (
        spans.withColumn("parts", F.transform(turns, render_turn))
        .withColumn("n_repeated", n_system_turns + first - start)
        .withColumn("bounds", _prefix_sums(F.transform("parts.text", F.length)))
        .select(
            "conv_id",
            (chunk_offset + first - F.col("carried")).alias("first_turn"),
            F.array_join("parts.text", "").alias("text"),
            _count_span_tokens(start, end).alias("n_tokens"),
            "n_repeated",
            F.array_compact(F.transform("parts", get_loss_span)).alias("loss_spans"),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of ``values``, with a leading 0."""
    zero = F.lit([0]).cast("array<long>")
    return F.aggregate(
        values, zero, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )
