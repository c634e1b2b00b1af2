"""Small corpora for the tests. All texts, addresses, numbers and insults in these tests are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Operator output and internal column names that could collide with columns in a user's table.
CONFLICTING_COLUMNS = "Score kept n_words record findings aside row_key key label pii start predicted contaminated a.b".split()
CONFLICTING_COLUMNS += "links term query rank".split()


def generate_text(
    seed,
    n_words: int,
    syllables: str = "ka lo mi ren tu sa ver on di pel an or ist um be",
) -> str:
    """Generate random words of one to four syllables, with no long repeated n-grams."""
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame with sequential ids starting at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def collect_by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


LONG_TEXT = generate_text("long", 60_000)
DUPLICATE_TEXT = generate_text("twice", 120)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "1234 !!"),
    (5, "word"),
    (6, "x" * 100_000),
    (7, LONG_TEXT),
    (8, DUPLICATE_TEXT),
    (8, DUPLICATE_TEXT),
    (9, generate_text("one", 80)),
    (9, generate_text("other", 80)),
    (None, generate_text("nameless", 80)),
    (None, None),
    (10, "𝔘ñí 😀 çödé  \x00 text"),
]


def write_corpus(folder: Path, rows: list[tuple]) -> str:
    """Write the four corpus tables from (id, text) rows, each with nulls and conflicting column names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())

    def cycle_by_id(values: list, dtype: pa.DataType) -> pa.Array:
        return pa.array(
            [values[(doc_id or 0) % len(values)] for doc_id, _ in rows], dtype
        )

    extra_columns = {
        name: cycle_by_id(["mine", None], pa.string()) for name in CONFLICTING_COLUMNS
    }
    labels = cycle_by_id([0, 1, None], pa.int32())
    html = pa.array(
        [text and f"<article><p>{text}</p></article>" for _, text in rows], pa.string()
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": cycle_by_id(["xx", "yy", None], pa.string()),
        },
        "labels": {"doc_id": ids, "quality": labels, "toxic": labels},
        "benchmark": {
            "item_id": ids,
            "text": cycle_by_id([None, "", generate_text("item", 20)], pa.string()),
        },
        "pages": {
            "page_id": ids,
            "url": cycle_by_id([None, "https://example.org"], pa.string()),
            "html": html,
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | extra_columns),
            folder / f"{name}.parquet",
            row_group_size=4,
        )
    return str(folder)
