"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment intact and shifted by at
most k positions. Segments are therefore used as join keys, and only strings that share one are
compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fuzzy_join(
    probe_df: DataFrame,
    probe_col: str,
    target_df: DataFrame,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs whose strings are within ``max_edits``, with ``edit_distance``.

    An edit inserts, deletes or replaces one code point. The DataFrames must not share column names.
    """
    num_segments = max_edits + 1

    def extract_segment(text_col: str, shift: Column) -> Column:
        start = F.expr(f"_length * _piece_no DIV {num_segments}")
        end = F.expr(f"_length * (_piece_no + 1) DIV {num_segments}")
        return F.when(
            start + shift >= 0, F.substring(text_col, start + shift + 1, end - start)
        )

    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    target_segments_df = (
        target_df.withColumn("_length", F.length(target_col))
        .withColumn("_piece_no", segment_indices)
        .withColumn("_piece", extract_segment(target_col, F.lit(0)))
    )
    shift = F.col("_shift")
    length_diff = F.col("_longer_by")
    probe_segments_df = (
        probe_df.withColumn("_longer_by", offsets)
        .withColumn("_shift", offsets)
        # Edits before the segment cause its shift; later ones, the remaining length difference.
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
        .withColumn("_length", F.length(probe_col) - length_diff)
        .withColumn("_piece_no", segment_indices)
        .withColumn("_piece", extract_segment(probe_col, shift))
    )
    return (
        probe_segments_df.join(target_segments_df, ["_length", "_piece_no", "_piece"])
        .select(*probe_df.columns, *target_df.columns)
        .withColumn("edit_distance", F.levenshtein(probe_col, target_col))
        .filter(F.col("edit_distance") <= max_edits)
        .distinct()
    )
