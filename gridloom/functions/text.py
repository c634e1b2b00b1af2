"""String cleaning and encoding functions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha1


def remove_spaces(text: str) -> Column:
    """Remove all spaces (U+0020), including internal ones. Tabs, other whitespace and letter case are preserved."""
    return expr(f"replace(trim({text}), ' ')")


def normalize_decimal_separator(text: str) -> Column:
    """Replace every comma with a decimal point, leaving other characters unchanged."""
    return expr(f"replace({text}, ',', '.')")


def to_json_with_nulls(value: str) -> Column:
    """Serialize a struct or array to JSON, keeping null fields."""
    return expr(f"to_json({value}, map('ignoreNullFields', 'false'))")


def hash_partition_label(label: Column | str) -> Column:
    """Hash a label for use as a partition directory name, as labels may be empty, very long or differ only in case."""
    return sha1(label)
