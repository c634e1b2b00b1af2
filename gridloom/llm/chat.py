"""Format conversation turns as training texts with a loss mask, and parse those texts back into turns.

    <s><<SYS>>Be brief.<</SYS>>[INST]Hello[NEXT]Anyone there?[/INST][REPLY]Yes.</s>

A conversation's turns are collected and sorted, consecutive turns with the same role are merged into a message, and
the messages are concatenated. Only built-in Spark expressions are used, so no rows are sent to Python.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from gridloom.llm.columns import (
    let,
    quoted_col,
    cumulative_scan,
    text_or_empty,
    append_struct_fields,
)
from gridloom.llm.scratch import step_settings, materialize_with_metric
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.ordering import with_running_sum

PART_BYTES = 8 << 20
_TURN_OVERHEAD = 64
_ESCAPE = "\\"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


def _first_char_pattern(strings: Iterable[str]) -> str:
    """Build a regex matching the first character of any of the strings. It starts with a character class for speed."""
    first_chars = "".join(sorted({text[0] for text in strings}))
    alternation = "|".join(map(_escape_regex, strings))
    return f"(?s)[{_escape_regex(first_chars)}](?<=(?={alternation}).)"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    `roles` maps each role to its opening and closing delimiters. Any other role uses the three `other_role` strings,
    placed before the role, between the role and the text, and after the text. `turn_break` separates the turns
    within a message.

    Texts and roles are escaped by doubling backslashes and inserting one after the first character of every control
    string. This prevents turn injection and is fully reversible.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    turn_break: str = "[NEXT]"

    def __post_init__(self):
        controls = self.controls
        if any(
            len(control) < 2 or _ESCAPE in control or ord(control[0]) > 0xFFFF
            for control in controls
        ):
            raise ValueError(
                "a control string needs two characters, the first below U+10000, and no backslash"
            )
        has_nested = any(inner in outer for inner, outer in permutations(controls, 2))
        overlaps = (
            b.startswith(a[offset:])
            for a, b in product(controls, controls)
            for offset in range(1, len(a))
        )
        if has_nested or any(overlaps):
            raise ValueError("control strings must not contain or overlap one another")

    @property
    def controls(self) -> list[str]:
        """All control strings in the template."""
        return [
            self.begin,
            self.turn_break,
            *self.other_role,
            *(tag for pair in self.roles.values() for tag in pair),
        ]

    def escaped(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        return regexp_replace(
            text, _first_char_pattern([_ESCAPE, *self.controls]), r"$0\\"
        )

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the opening delimiter for a message with the given role."""
        cases = (
            when(role == name, opening) for name, (opening, _) in self.roles.items()
        )
        return coalesce(
            *cases,
            concat(
                lit(self.other_role[0]), self.escaped(role), lit(self.other_role[1])
            ),
        )

    def closing(self, role: Column) -> Column:
        """Return the closing delimiter for a message with the given role."""
        cases = (
            when(role == name, closing) for name, (_, closing) in self.roles.items()
        )
        return coalesce(*cases, lit(self.other_role[2]))


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return the number of `copies` of each `turn` in each `part` of its `chat`. `part` is null for short chats."""
    turns = turns.withColumn(
        "size",
        expr(f"octet_length(turn.text) + octet_length(turn.role) + {_TURN_OVERHEAD}L"),
    )
    sizes = turns.groupBy("chat").agg(F.sum("size").alias("size"))
    oversized, n_oversized = materialize_with_metric(
        sizes.where(col("size") > part_bytes).select("chat"), "count(*)"
    )
    unsplit_turns = turns.selectExpr(
        "chat", "bigint(NULL) AS part", "turn", "1 AS copies"
    )
    if not n_oversized:
        return unsplit_turns

    # Pre-aggregate duplicate turns, since no sort key could distribute them across tasks.
    turn_counts = (
        skew_safe_join(turns, oversized, ["chat"], "left_semi")
        .groupBy("chat", "turn", "size")
        .count()
    )
    with step_settings(turns.sparkSession):
        with_offsets = with_running_sum(
            turn_counts, ["chat"], "turn", "size * count", "reach"
        )
    parts_expr = f"explode(sequence(start DIV {part_bytes}, (reach - size) DIV {part_bytes})) AS part"
    copies_before = f"least(count, greatest(0, ({{}} * {part_bytes} - start + size - 1) DIV size))".format
    split_turns = (
        with_offsets.withColumn("start", expr("reach - size * count"))
        .selectExpr("*", parts_expr)
        .selectExpr(
            "chat",
            "part",
            "turn",
            f"int({copies_before('(part + 1)')} - {copies_before('part')}) AS copies",
        )
    )
    return skew_safe_join(unsplit_turns, oversized, ["chat"], "left_anti").unionByName(
        split_turns.where("copies > 0")
    )


def _merge_turns_into_messages(
    turns: Column, template: ChatTemplate, trained_roles: list[str]
) -> Column:
    """Merge consecutive turns with the same role into messages, each with an array of escaped `texts`."""

    def build_message(start: Column, next_start: Column) -> Column:
        role = turns[start]["role"]
        run = F.slice(turns, start + 1, coalesce(next_start, size(turns)) - start)
        return struct(
            template.opening(role).alias("opening"),
            transform(run, lambda turn: template.escaped(turn["text"])).alias("texts"),
            template.closing(role).alias("closing"),
            role.isin(trained_roles).alias("is_trained"),
        )

    indices = sequence(lit(0), size(turns) - 1)
    run_starts = F.filter(
        indices, lambda i: ~turns[i]["role"].eqNullSafe(get(turns, i - 1)["role"])
    )
    return let(
        run_starts,
        lambda starts: zip_with(
            starts, F.slice(starts, 2, size(starts)), build_message
        ),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute the text spans of the trained messages from a running sum of formatted turn lengths."""

    def measure_message(message: Column) -> Column:
        def measure_turn(text: Column, i: Column) -> Column:
            prefix_length = when(i == 0, length(message["opening"])).otherwise(
                len(template.turn_break)
            )
            suffix_length = when(
                i == size(message["texts"]) - 1, length(message["closing"])
            ).otherwise(0)
            lengths = (
                prefix_length.alias("before"),
                length(text).alias("own"),
                suffix_length.alias("after"),
            )
            return struct(*lengths, message["is_trained"].alias("is_trained"))

        return transform(message["texts"], measure_turn)

    def build_span(turn: Column, end_offset: Column) -> Column:
        end = (len(template.begin) + end_offset - turn["after"]).cast("int")
        return when(
            turn["is_trained"],
            struct((end - turn["own"]).alias("start"), end.alias("end")),
        )

    def build_spans(turns: Column) -> Column:
        end_offsets = cumulative_scan(
            transform(turns, lambda turn: turn["before"] + turn["own"] + turn["after"]),
            Column.__add__,
        )
        return array_compact(zip_with(turns, end_offsets, build_span))

    return let(flatten(transform(messages, measure_message)), build_spans)


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Iterable[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per conversation with `conv_id`, `part`, the `formatted` text and its `loss_spans`.

    Each span gives the `start` and exclusive `end`, in code points, of the text of a turn in one of `trained_roles`.
    A conversation larger than `part_bytes` is never collected in a single task. It is split at turn boundaries into
    rows with increasing `part`, each a standalone chat; otherwise `part` is null. A single turn is never split.

    Turns are sorted by turn number (nulls last), then role, then text. Duplicate rows are preserved. A null text or
    role is treated as empty, and rows with a null id form one conversation. Other columns are ignored, and empty
    input produces no rows.
    """
    turn_number = quoted_col(turn_column)
    fields = (
        turn_number.isNull().alias("is_late"),
        turn_number.alias("number"),
        text_or_empty(role_column).alias("role"),
    )
    turns = conversations.select(
        struct(quoted_col(id_column).alias("id")).alias("chat"),
        struct(*fields, text_or_empty(text_column).alias("text")).alias("turn"),
    )
    sorted_turns = sort_array(collect_list(struct("turn", "copies")))
    expanded_turns = flatten(
        transform(
            sorted_turns, lambda entry: array_repeat(entry["turn"], entry["copies"])
        )
    )
    chats = (
        _assign_parts(turns, part_bytes)
        .groupBy("chat", "part")
        .agg(expanded_turns.alias("turns"))
    )

    def render_message(message: Column) -> Column:
        return concat(
            message["opening"],
            array_join(message["texts"], template.turn_break),
            message["closing"],
        )

    return chats.withColumn(
        "messages",
        _merge_turns_into_messages(col("turns"), template, list(trained_roles)),
    ).select(
        col("chat.id").alias("conv_id"),
        "part",
        concat(
            lit(template.begin), array_join(transform("messages", render_message), "")
        ).alias("formatted"),
        _loss_spans(col("messages"), template).alias("loss_spans"),
    )


def _parse_turns(formatted: Column, template: ChatTemplate) -> Column:
    other_opening, role_separator, other_closing = template.other_role

    def strip_delimiters(message: Column, opening: str, closing: str) -> Column:
        return substring(
            message, len(opening) + 1, length(message) - len(opening) - len(closing)
        )

    def split_turns(role: Column, body: Column) -> Column:
        texts = split(body, _escape_regex(template.turn_break))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescaped(text).alias("text")
            ),
        )

    def parse_message(message: Column) -> Column:
        cases = (
            when(
                message.startswith(opening),
                split_turns(lit(role), strip_delimiters(message, opening, closing)),
            )
            for role, (opening, closing) in template.roles.items()
        )
        role_and_body = split(
            strip_delimiters(message, other_opening, other_closing),
            _escape_regex(role_separator),
            2,
        )
        other_turns = let(
            role_and_body,
            lambda pair: split_turns(template.unescaped(pair[0]), get(pair, 1)),
        )
        return coalesce(
            *cases, when(message.startswith(other_opening), other_turns), array()
        )

    openings = "|".join(
        map(
            _escape_regex,
            (other_opening, *(opening for opening, _ in template.roles.values())),
        )
    )
    return flatten(transform(split(formatted, f"(?={openings})"), parse_message))


def _extract_span_texts(
    formatted: Column, spans: Column, template: ChatTemplate
) -> Column:
    # UTF-32 is fixed-width, allowing random access by code point. Prepending a BOM preserves a leading U+FEFF.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return template.unescaped(
            decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")
        )

    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )


def parse_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the output of `format_chats`, using only `formatted` and `loss_spans`, and append the results.

    `turns` holds the `role` and `text` of each turn and `loss_texts` holds the text of each span, all unescaped.
    Null text yields nulls. Input columns with the same name as an output column are replaced.
    """
    formatted = col("formatted")
    turns = _parse_turns(formatted, template)
    loss_texts = _extract_span_texts(formatted, col("loss_spans"), template)
    return append_struct_fields(
        chats, struct(turns.alias("turns"), loss_texts.alias("loss_texts"))
    )
