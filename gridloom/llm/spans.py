"""Built-in expressions on arrays of spans: structs with a `start` and an exclusive `end`, counted from 0."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    get,
    greatest,
    lit,
    substring,
    zip_with,
)

from gridloom.llm.columns import let, cumulative_scan


def merge_spans(spans: Column) -> Column:
    """Join the spans, which are sorted by start, that overlap or touch; other fields are those of the first."""

    def joined(ordered: Column, reach: Column) -> Column:
        firsts = F.filter(
            ordered, lambda span, at: (at == 0) | (span["start"] > get(reach, at - 1))
        )
        ends = F.filter(
            reach,
            lambda end, at: coalesce(get(ordered, at + 1)["start"] > end, lit(True)),
        )
        return zip_with(firsts, ends, lambda span, end: span.withField("end", end))

    return let(
        spans,
        lambda ordered: let(
            cumulative_scan(ordered["end"], greatest),
            lambda reach: joined(ordered, reach),
        ),
    )


def total_length(spans: Column) -> Column:
    """The summed lengths of the spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def extract_gaps(
    spans: Column, length: Column, cut: Callable[[Column, Column], Column]
) -> Column:
    """What lies before, between and after disjoint spans; `cut` takes a position counted from 1 and a length."""
    begins = array_prepend(spans["end"].cast("array<int>"), 0)
    stops = array_append(spans["start"].cast("array<int>"), length)
    return zip_with(begins, stops, lambda begin, stop: cut(begin + 1, stop - begin))


def extract_byte_gaps(text: Column, spans: Column) -> Column:
    """The `gaps` that spans of UTF-8 bytes leave of a text, as strings."""
    return let(
        text.cast("binary"),
        lambda data: extract_gaps(
            spans,
            F.length(data),
            lambda at, size: substring(data, at, size).cast("string"),
        ),
    )
