"""Fuzzy matching of words within a small edit distance, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.versions import top_n_per_key
from gridloom.session import get_task_count

# Maximum word length for edit-pattern matching. The number of patterns grows polynomially with length.
SHORT_WORD_MAX_LENGTH = 40
_SEGMENTS = 8
_WORDS_PER_TASK = 100


def find_closest_matches(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    group: Sequence[str],
    max_distance: int,
    short_word: int = SHORT_WORD_MAX_LENGTH,
) -> DataFrame:
    """Return the `label` and Levenshtein `distance` of the closest candidate per `group` and distinct probe `word`.

    Words must not contain spaces. Ties are broken by lowest label, and words with no candidate within
    `max_distance` are dropped. The result is exact for words of any length.
    """
    # Each word explodes into hundreds of patterns, so even a small input benefits from repartitioning.
    n_partitions = min(
        get_task_count(probes_df.sparkSession),
        union_by_name([probes_df, candidates_df]).count() // _WORDS_PER_TASK + 1,
    )
    probes_df = (
        probes_df.select(*group, "word").distinct().repartition(n_partitions, "word")
    )
    candidates_df = (
        candidates_df.groupBy(*group, "word")
        .agg(expr("min(label) AS label"))
        .repartition(n_partitions, "word")
    )
    short_matches_df = _match_by_patterns(
        probes_df.where(f"length(word) <= {short_word}"),
        candidates_df.where(f"length(word) <= {short_word + max_distance}"),
        group,
        max_distance,
    )
    long_matches_df = _match_by_segments(
        probes_df.where(f"length(word) > {short_word}"),
        candidates_df.where(f"length(word) > {short_word - max_distance}"),
        group,
        max_distance,
    )
    return (
        union_by_name([short_matches_df, long_matches_df])
        .where(f"distance BETWEEN 0 AND {max_distance}")
        .groupBy(*group, "word")
        .agg(expr("min(struct(distance, label)) AS best"))
        .select(*group, "word", "best.label", "best.distance")
    )


def _generate_edit_patterns(words_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate variants of each word with up to `max_edits` characters deleted or masked, editing right to left."""
    input_columns = words_df.columns
    patterns_df = words_df.selectExpr(
        *input_columns,
        "word AS pattern",
        "length(word) AS editable",
        "0 AS deleted",
        "0 AS edits",
    )
    for _ in range(max_edits):
        # A positive choice masks that position with a space, a negative one deletes it, and zero stops editing.
        patterns_df = patterns_df.selectExpr(
            "*", "explode(sequence(-editable, editable)) AS choice"
        ).selectExpr(
            *input_columns,
            "if(choice = 0, pattern, overlay(pattern, if(choice > 0, ' ', ''), abs(choice), 1)) AS pattern",
            "greatest(abs(choice) - 1, 0) AS editable",
            "deleted + int(choice < 0) AS deleted",
            "edits + int(choice <> 0) AS edits",
        )
    return patterns_df


def _match_by_patterns(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    group: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Match short words by joining on their edit patterns.

    The distance via a shared pattern is its number of masked characters plus the deletions on both sides.
    Only the lowest label per pattern and deletion count can therefore be the best match, which bounds the
    join fan-out regardless of how many words are similar.
    """
    candidate_patterns_df = (
        _generate_edit_patterns(candidates_df, max_distance)
        .groupBy("pattern", *group, "deleted")
        .agg(expr("min(label) AS label"))
        .hint("merge")
    )
    probe_patterns_df = _generate_edit_patterns(probes_df, max_distance).select(
        "pattern", *group, "word", "edits"
    )
    return probe_patterns_df.join(
        candidate_patterns_df, ["pattern", *group]
    ).selectExpr(*group, "word", "label", "edits + deleted AS distance")


def _match_by_segments(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    group: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Match long words using segment hashes as blocking keys.

    Of any `max_distance + 1` probe segments, at least one appears unchanged in a match, at a nearby offset.
    Each probe therefore joins only on its rarest segments, which avoids common prefixes and suffixes,
    and the Levenshtein distance is computed only for the resulting pairs.
    """
    n_segments = max(_SEGMENTS, max_distance + 1)
    slot_expr = f"explode(sequence(0, {n_segments - 1})) AS slot"
    start = f"int(size * slot DIV {n_segments})"
    end = f"int(size * (slot + 1) DIV {n_segments})"
    segment_expr = f"xxhash64(size, slot, substring(word, {start} + shift + 1, {end} - {start})) AS segment"
    join_keys = ["segment", *group]
    candidate_segments_df = (
        candidates_df.selectExpr(
            "*", f"explode(sequence(-{max_distance}, {max_distance})) AS shift"
        )
        .selectExpr(
            "*",
            f"explode(sequence(length(word) - {max_distance}, length(word) + {max_distance})) AS size",
        )
        .where(f"abs(shift) + abs(length(word) - size - shift) <= {max_distance}")
        .selectExpr("*", slot_expr)
        .selectExpr(*group, segment_expr, "word AS candidate", "label")
    )
    exploded_probes_df = probes_df.selectExpr(
        "*", "length(word) AS size", "0 AS shift", slot_expr
    )
    probe_segments_df = exploded_probes_df.selectExpr(
        *group, "word", "slot", segment_expr
    )
    segment_counts_df = skew_safe_join(
        probe_segments_df,
        candidate_segments_df.groupBy(*join_keys).count().hint("merge"),
        join_keys,
        "left",
    )
    rarest_segments_df = top_n_per_key(
        segment_counts_df,
        [*group, "word"],
        ["count NULLS FIRST", "slot"],
        max_distance + 1,
        "rarity",
    )
    return skew_safe_join(
        rarest_segments_df, candidate_segments_df.hint("merge"), join_keys
    ).selectExpr(
        *group,
        "word",
        "label",
        f"levenshtein(word, candidate, {max_distance}) AS distance",
    )
