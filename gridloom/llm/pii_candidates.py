"""Generate candidate PII spans and their features using only built-in Spark functions.

The patterns use possessive quantifiers and never restart inside a character run they have already tried, so
matching takes linear time and constant stack space regardless of text length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    forall,
    greatest,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from gridloom.llm.columns import let, cumulative_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Keywords before a span that indicate its PII kind, followed by keywords that suggest a number is not PII.
_CONTEXT_KEYWORDS = {
    "email": r"e-?mail|contact|write|reach",
    "ip": r"\bip|address|host|server|client|from",
    "card": r"card|visa|amex|payment|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|cell|fax|whatsapp|reach|handy",
    "ssn": r"\bssn|social security|taxpayer",
    "iban": r"iban|account|bank|transfer|konto|compte|cuenta",
    "secret": r"passw|pwd|secret|token|key|bearer|auth|credential",
}
_NON_PII_KEYWORDS = (
    r"order|invoice|isbn|serial|tracking|ticket|\bsku|\bpart|version|build|commit|\bsha|md5|checksum|hash|uuid|"
    r"\bdoi|timestamp|price|total|population|\bref|\bid\b|model"
)
_SECRET_NAME = r"""(?i:password|passwd|pwd|secret|token|api_?key)["']? ?[=:]"""
_FORMAT_PATTERNS = (
    r"^(?:[0-9]{4}[-./][0-9]{2}[-./][0-9]{2}|[0-9]{2}[-./][0-9]{2}[-./][0-9]{4})",
    r"^(?:19|20)[0-9]{2}(?:[- ](?:19|20)[0-9]{2})++$",
    r"^\(?[0-9]{3}\)?[-. ]?[0-9]{3}[-. ][0-9]{4}$",
    r"^(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^[1-9][0-9]{0,2}(?:[. ][0-9]{3})++$",
    r"^[0-9a-f-]++$",
    r"^(?:AKIA|ghp_|sk-|sk_|xox[bp]-)",
    r"^0",
)
_CHARACTER_CLASSES = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    " ",
    "-",
    r"\.",
    ":",
    r"[^A-Za-z0-9 .:-]",
)
_CONTEXT_PATTERNS = (
    ("lead", rf"(?i)(?:{_NON_PII_KEYWORDS})\D{{0,14}}$"),
    ("lead", r"""[=:] ?["']?$"""),
    ("before", r"(?:[\w/#$€£]|[0-9][-.,:])$"),
    ("after", r"^(?:[\w/(%]|[-.,:][0-9])"),
    ("after", r"(?i)^ ?(?:usd|eur|€|dollars|km|kg|bytes|people|views|units)"),
)
# Separators between list items in English, German, French and Spanish.
_LIST_SEPARATOR = r"(?i)\A(?:[,;] | / |,? (?:or|and|oder|und|ou|et|o|y) )\z"
_CONTEXT_CHARS = 32
N_FEATURES = (
    len(PII_KINDS)
    + len(_CHARACTER_CLASSES)
    + len(_FORMAT_PATTERNS)
    + len(_CONTEXT_PATTERNS)
    + 4
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        digit_value = F.ascii(digit) - 48
        return (
            when(index % 2 == 0, digit_value)
            .when(digit_value < 5, 2 * digit_value)
            .otherwise(2 * digit_value - 9)
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code < 65, 10 * remainder + code - 48).otherwise(
                100 * remainder + code - 55
            )
            % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return _has_digits(16, 19)(value) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _always_true(_: Column) -> Column:
    return lit(True)


def _always_false(_: Column) -> Column:
    return lit(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that selects the leftmost matches of `pattern` that pass `plausible`. `certain` matches skip the model.

    `gate` is a prefilter: a text is only searched if `gate` matches it after removing all but digits and `@+=:])`.
    """

    kind: str
    gate: str
    pattern: str
    plausible: Callable[[Column], Column] = _always_true
    certain: Callable[[Column], Column] = _always_false


_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_OBFUSCATED_EMAIL = r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++){1,5}"
_IPV4 = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_IPV6 = r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?![\w:])"
_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_16_DIGITS = (
    r"[0-9](?<![0-9]{2})[0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_INTERNATIONAL_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_AMERICAN_PHONE = (
    r"(?:\+1 )?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])"
)
_NATIONAL_PHONE = (
    r"\(?[0-9](?<![0-9]{2})[0-9]{1,4}\)?(?:[-. ]?[0-9]{2,4}){1,4}(?![0-9])"
)
_SSN = r"[0-9](?<![0-9]{2})[0-9]{2}([- ]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
_IBAN = r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_LONG_TOKEN = r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"
_JWT = r"eyJ(?<![\w-]{4})[\w-]++\.[\w-]++\.[\w-]++"
_ACCESS_KEY = r"AKIA[A-Z0-9]{16}(?!\w)"
_NAMED_SECRET = (
    rf"""(?<=[=:"' ])(?<=[=:] ?["']?)(?<={_SECRET_NAME} ?["']?)[^\s"',;]{{6,}}+"""
)

CANDIDATE_GENERATORS = (
    CandidateGenerator("email", "@", _EMAIL, certain=_always_true),
    CandidateGenerator("email", r"[\])]", _OBFUSCATED_EMAIL),
    CandidateGenerator("ip", "[0-9]{4}", _IPV4, _is_ip, certain=_always_true),
    CandidateGenerator("ip", ":[0-9]*+:", _IPV6),
    CandidateGenerator(
        "card", "[0-9]{13}", _DIGIT_RUN, _has_digits(13, 19), certain=_is_card
    ),
    CandidateGenerator("card", "[0-9]{17}", _CARD_16_DIGITS),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        _INTERNATIONAL_PHONE,
        _has_digits(8, 15),
        certain=_always_true,
    ),
    CandidateGenerator("phone", "[0-9)]{10}", _AMERICAN_PHONE),
    CandidateGenerator("phone", "[0-9)]{7}", _NATIONAL_PHONE, _has_digits(7, 13)),
    CandidateGenerator("ssn", "[0-9]{9}", _SSN),
    CandidateGenerator("iban", "[0-9]{8}", _IBAN),
    CandidateGenerator("secret", "[0-9]", _LONG_TOKEN),
    CandidateGenerator("secret", "", _ACCESS_KEY),
    CandidateGenerator("secret", "", _JWT),
    CandidateGenerator("secret", "[=:]", _NAMED_SECRET),
)


def _match_candidate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Find one generator's spans. Spark returns no match offsets, so derive them from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def mark_list_start(_: Column, index: Column) -> Column:
            return when(
                left(gaps[index], lit(_CONTEXT_CHARS)).rlike(_LIST_SEPARATOR), 0
            ).otherwise(index)

        def build_candidate(list_starts: Column, end: Column, index: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                list_starts[index].cast("int").alias("opener"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
                generator.certain(matches[index]).alias("certain"),
            )

        segment_lengths = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        end_offsets = cumulative_scan(segment_lengths, lambda acc, length: acc + length)
        list_starts = cumulative_scan(transform(matches, mark_list_start), greatest)
        return let(
            let(
                list_starts,
                lambda bound_starts: transform(
                    end_offsets, partial(build_candidate, bound_starts)
                ),
            ),
            filter_and_add_context,
        )

    def filter_and_add_context(candidates: Column) -> Column:
        def add_leading_context(candidate: Column) -> Column:
            return candidate.withField(
                "lead", candidates[candidate["opener"]]["before"]
            ).dropFields("opener")

        return transform(
            F.filter(
                candidates, lambda candidate: generator.plausible(candidate["value"])
            ),
            add_leading_context,
        )

    def build_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, generator.pattern))
        return let(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_spans)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Spans may overlap.

    Each has `kind`, `start`, `end`, `value`, `before`, `after`, `certain` and `lead`. `lead` is the text before
    the list that contains the span, so a prefix such as "Phone:" applies to every number in the list.
    """

    def run_generators(prefilter_text: Column) -> Column:
        span_arrays = (
            when(
                prefilter_text.rlike(generator.gate),
                _match_candidate_spans(text, generator),
            ).otherwise(array())
            for generator in CANDIDATE_GENERATORS
        )
        return concat(*span_arrays)

    return let(regexp_replace(text, r"[^0-9@+=:\])]++", ""), run_generators)


def features(candidate: Column) -> Column:
    """Return an array of `N_FEATURES` features describing a candidate's format and surrounding context."""
    kind = candidate["kind"]
    value = candidate["value"]
    leading_context = candidate["lead"]
    keyword_matches = (
        when(kind == name, leading_context.rlike(rf"(?i)(?:{keywords})\D{{0,20}}$"))
        for name, keywords in _CONTEXT_KEYWORDS.items()
    )
    feature_columns = [
        *(kind == name for name in PII_KINDS),
        *(regexp_count(value, lit(char_class)) for char_class in _CHARACTER_CLASSES),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        *(candidate[field].rlike(pattern) for field, pattern in _CONTEXT_PATTERNS),
        F.length(value),
        size(array_distinct(split(value, ""))),
        when(kind == "card", _passes_luhn(value))
        .when(kind == "iban", _passes_mod_97(value))
        .otherwise(False),
        coalesce(*keyword_matches),
    ]
    return array(*(column.cast("double") for column in feature_columns))
