"""Parsing of CSV lines with an unknown field count, which `from_csv` cannot detect or handle."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _split_raw_cells(line: str, separator: str) -> tuple[str, str]:
    """Build two SQL split expressions: a quote-aware one that keeps the quotes, and a plain one for unquoted lines."""
    sep = separator if separator in ",;" else rf"\x{ord(separator):02x}"
    pattern = f'{sep}((?:"[^"]*+")*+[^{sep}]*+)'
    return (
        f"regexp_extract_all(concat(chr({ord(separator)}), {line}), r'{pattern}', 1)",
        f"split({line}, r'{sep}', -1)",
    )


def cell_count(line: str, separator: str) -> Column:
    """Count the fields in a line, ignoring separators inside double quotes. An empty line has one field."""
    quoted_split, plain_split = _split_raw_cells(line, separator)
    return expr(f"""size(if(contains({line}, '"'), {quoted_split}, {plain_split}))""")


def split_cells(line: str, separator: str) -> Column:
    """Split a line into an array of fields, stripping enclosing quotes and unescaping doubled quotes."""
    quoted_split, plain_split = _split_raw_cells(line, separator)
    unquoted = """if(cell LIKE '"%"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return expr(
        f"""if(contains({line}, '"'), transform({quoted_split}, cell -> {unquoted}), {plain_split})"""
    )


def column_names(header: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """Return unique column names, replacing blank, duplicate or reserved names (ignoring case) with `_c<index>`."""
    counts = Counter(name.lower() for name in (*header, *reserved))

    def make_fallback_name(index: int) -> str:
        name = f"_c{index}"
        while name in counts:
            name += "_"
        return name

    return [
        cell if cell.strip() and counts[cell.lower()] == 1 else make_fallback_name(i)
        for i, cell in enumerate(header)
    ]


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
