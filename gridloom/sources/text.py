"""Read text files in parallel as numbered records, using a DataFrame of byte-range splits.

Row order matters in a case: it determines scenario numbering and which rerun takes precedence. Spark's readers do not
expose line positions, and they read a file with quoted line breaks in a single task. This module represents files as
DataFrame rows, divides them into splits and distributes the splits across tasks.

A record's `byte_no`, its position in the file's concatenated parts, is derived from the part sizes alone. Its
`line_no` and `record_no`, and whether a split starts inside quotes, come from an initial counting pass and a prefix
scan over the per-split counts. All three positions are independent of how the file is split, so records do not need
to be persisted to preserve their order, and a failed task simply rereads its ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, decode, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type

from gridloom.session import get_byte_setting
from gridloom.sources.listing import IS_HIDDEN, list_tree
from gridloom.sources.plain_lines import PlainLineParser
from gridloom.sources.splits import BLOCK_BYTES, Split, count_split, read_split
from gridloom.storage import qualify_path, materialize, open_filesystem

_POSITION_COLUMNS = ("record_no", "line_no", "byte_no")
_IS_COMPRESSED = r"path RLIKE r'\.(gz|bz2|zst)\z'"
_UNKNOWN_END = 1 << 62
_SPLIT_COUNTS_TYPE = pa.struct(
    dict(
        n_lines=pa.int64(),
        n_records=pa.list_(pa.int64()),
        ends_quoted=pa.list_(pa.bool_()),
        reach=pa.int64(),
    )
)
# Opening a file costs about as much as parsing this many bytes of it.
_OPEN_COST = 64 << 10

Batches = Iterable[pa.RecordBatch]


def _with_split_counts(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(uri)
    for batch in batches:
        splits = (Split(**row) for row in batch.select(Split._fields[:4]).to_pylist())
        yield batch.append_column(
            "counts",
            pa.array(
                [count_split(filesystem, root, split) for split in splits],
                _SPLIT_COUNTS_TYPE,
            ),
        )


def _records(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(uri)
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for split_index, split in enumerate(batch["split"].to_pylist()):
            for positions, texts in read_split(filesystem, root, Split(**split)):
                chunks.append((np.full(len(texts), split_index), positions, texts))
                buffered_bytes += texts.nbytes
                if buffered_bytes >= BLOCK_BYTES // 2:
                    yield _with_passthrough_columns(batch, chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield _with_passthrough_columns(batch, chunks)


def _read_typed_records(
    uri: str, plain: PlainLineParser, batches: Batches
) -> Iterator[pa.RecordBatch]:
    return map(plain.typed, _records(uri, batches))


def _with_passthrough_columns(
    splits: pa.RecordBatch, chunks: list[tuple]
) -> pa.RecordBatch:
    split_indices, positions, texts = zip(*chunks)
    passthrough = splits.drop_columns(["split"]).take(np.concatenate(split_indices))
    columns = [*passthrough.columns, *np.hstack(positions), pa.concat_arrays(texts)]
    return pa.record_batch(
        columns, [*passthrough.column_names, *_POSITION_COLUMNS, "line_text"]
    )


class TextFiles:
    """Parallel reader for text files under `root`, in an ASCII-compatible encoding.

    `parts` has one row per stored part, with the `keys` that identify its file and its `path`, `size` and `modified`.
    A file is either a single part with a null `part`, or several parts ordered by that column. Parts ending in `.gz`,
    `.bz2` or `.zst` are compressed, and each is read by a single task. In files that have a `separator`, quoted cells
    may contain line breaks.

    `version` is a checksum of the parts' paths, sizes and modification times.
    """

    def __init__(
        self, root: str, parts: DataFrame, keys: Sequence[str], encoding: str = "UTF-8"
    ):
        spark = parts.sparkSession
        self._uri = qualify_path(spark, root)
        self._parts = parts
        self._keys = list(keys)
        self._encoding = encoding
        n_parts, n_bytes, max_part_bytes, has_parts, self._must_count, self.version = (
            parts.selectExpr(
                *(
                    "count(*)",
                    "coalesce(sum(size), 0)",
                    "coalesce(max(size), 0)",
                    "count(part) > 0",
                ),
                f"count_if(separator IS NOT NULL OR {_IS_COMPRESSED}) > 0",
                "bit_xor(xxhash64(path, size, modified))",
            ).collect()[0]
        )

        cores = spark.sparkContext.defaultParallelism
        cost = n_bytes + n_parts * _OPEN_COST
        bytes_per_core = max(
            -(-cost // cores),
            get_byte_setting(spark, "spark.sql.files.openCostInBytes"),
            1,
        )
        self._split_bytes = min(
            bytes_per_core, get_byte_setting(spark, "spark.sql.files.maxPartitionBytes")
        )
        self._n_tasks = max(
            min(-(-cost // self._split_bytes), n_parts + n_bytes // self._split_bytes),
            1,
        )
        self._n_parts, self._is_divided = (
            n_parts,
            has_parts or max_part_bytes > self._split_bytes,
        )

    def plan(self, numbered: bool = True) -> DataFrame:
        """Return one row per `split`, with its file's keys. Callers may filter or add columns before calling `read`.

        Single-split files skip the counting pass. If `numbered` is false, so do uncompressed files with one record
        per line; in that case only `byte_no` is meaningful.
        """
        step = f"if({_IS_COMPRESSED}, {_UNKNOWN_END}, {self._split_bytes})"
        ranges = (
            self._parts.selectExpr(
                "*",
                f"explode(if(size > 0, sequence(0L, size - 1, {step}), NULL)) AS start",
            )
            .selectExpr(
                "*",
                f"if({_IS_COMPRESSED}, {_UNKNOWN_END}, least(start + {self._split_bytes}, size)) AS end",
            )
            .withColumns(
                dict.fromkeys(
                    ("origin", "lines_before", "records_before"), F.expr("0L")
                )
            )
            .withColumn("quoted", lit(False))
        )
        columns = [*self._keys, struct(*Split._fields).alias("split")]
        if not self._is_divided:
            return ranges.select(*columns)
        is_whole_file = "part IS NULL AND start = 0 AND end >= size"
        partial_ranges = ranges.where(f"NOT ({is_whole_file})")
        if numbered or self._must_count:
            partial_ranges = self._with_counts_before(partial_ranges)
        else:
            partial_ranges = partial_ranges.withColumn(
                "origin", F.expr(f"{self._sum_before('end - start')} - start")
            )
        return (
            ranges.where(is_whole_file)
            .select(*columns)
            .union(materialize(partial_ranges.select(*columns)))
        )

    @property
    def _in_file_order(self) -> str:
        return f"PARTITION BY {', '.join(self._keys)} ORDER BY part, start"

    def _sum_before(self, expr: str) -> str:
        return f"sum({expr}) OVER ({self._in_file_order}) - ({expr})"

    def _with_counts_before(self, ranges: DataFrame) -> DataFrame:
        """Count each split's lines and records in parallel, then prefix-scan the counts and quote state per file.

        A split either propagates the incoming quote state, possibly flipped, or resets it to a fixed value. The state
        after a split is therefore the parity of the flips since the last reset. A part's first split counts as a reset.
        """
        schema = ranges.withColumn(
            "counts", lit(None).cast(from_arrow_type(_SPLIT_COUNTS_TYPE))
        ).schema
        split_counts = ranges.repartition(self._n_tasks).mapInArrow(
            partial(_with_split_counts, self._uri), schema
        )
        flip = "int(ends_quoted[0])"
        resets_state = "start = 0 OR ends_quoted[0] = ends_quoted[1]"
        flips_before_reset = f"last(if({resets_state}, n_flips, NULL), true) OVER ({self._in_file_order})"
        starts_quoted = f"start > 0 AND lag((n_flips + {flip} - forgotten) % 2 = 1) OVER ({self._in_file_order})"
        offset_exprs = {
            "origin": f"{self._sum_before('reach - start')} - start",
            "lines_before": self._sum_before("n_lines"),
            "records_before": self._sum_before("n_records[int(quoted)]"),
        }
        return (
            split_counts.select("*", "counts.*")
            .withColumn("n_flips", F.expr(self._sum_before(flip)))
            .withColumn("forgotten", F.expr(flips_before_reset))
            .withColumn("quoted", F.expr(starts_quoted))
            .withColumns({name: F.expr(expr) for name, expr in offset_exprs.items()})
        )

    def read(
        self, splits: DataFrame, plain: PlainLineParser | None = None
    ) -> DataFrame:
        """Read each record as its split's passthrough columns, `record_no`, `line_no`, `byte_no` and `line_text`.

        Blank records are included. Positions are 1-based and refer to the start of the record. Only the splits are
        shuffled, never the text. Records that `plain` can parse are returned as typed cells instead of text.
        """
        return self._read(splits.repartition(self._n_tasks), plain)

    def read_heads(self, splits: DataFrame) -> DataFrame:
        """Read the first record of each file, fetching only a few kilobytes per file."""
        first_splits = splits.where("split.origin = 0 AND split.start = 0")
        header_splits = first_splits.withColumn(
            "split", col("split").withField("end", F.expr("1L"))
        )
        return self._read(
            header_splits.repartition(min(self._n_parts // 64 + 1, self._n_tasks))
        )

    def _read(
        self, splits: DataFrame, plain: PlainLineParser | None = None
    ) -> DataFrame:
        position_exprs = (f"0L AS {name}" for name in _POSITION_COLUMNS)
        data_fields = [
            pa.field("line_text", pa.binary()),
            *(plain.columns if plain else ()),
        ]
        null_columns = {
            field.name: lit(None).cast(from_arrow_type(field.type))
            for field in data_fields
        }
        schema = (
            splits.selectExpr("* EXCEPT (split)", *position_exprs)
            .withColumns(null_columns)
            .schema
        )
        read_records = (
            partial(_read_typed_records, self._uri, plain)
            if plain
            else partial(_records, self._uri)
        )
        decoded = {
            field.name: self._decoded(field.name)
            for field in data_fields
            if field.type == pa.binary()
        }
        return splits.mapInArrow(read_records, schema).withColumns(decoded)

    def _decoded(self, column: str) -> Column:
        if self._encoding.upper() == "UTF-8":
            return make_valid_utf8(col(column).cast("string"))
        return decode(column, self._encoding)


def open_text_file(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    separator: str | None = None,
) -> TextFiles:
    """Open a single file, keyed by `file_name`. `path` may be a folder of part files, which are read in name order."""
    root, _, name = qualify_path(spark, path).rpartition("/")
    filesystem, folder = open_filesystem(root)
    info = filesystem.get_file_info(f"{folder}/{name}")
    if info.is_file:
        metadata = (
            lit(None).cast("string"),
            lit(info.size).cast("long"),
            lit(info.mtime_ns).cast("long"),
        )
        parts = (
            spark.range(1, numPartitions=1)
            .select(*metadata)
            .toDF("part", "size", "modified")
        )
    else:
        entries = list_tree(spark, path, descend="false").where(
            f"NOT is_folder AND NOT {IS_HIDDEN}"
        )
        parts = entries.selectExpr("name AS part", "size", "modified")
    keyed_parts = parts.withColumns(
        {"file_name": lit(name), "separator": lit(separator).cast("string")}
    )
    return TextFiles(
        root,
        keyed_parts.withColumn("path", concat_ws("/", "file_name", "part")),
        ["file_name"],
        encoding,
    )
