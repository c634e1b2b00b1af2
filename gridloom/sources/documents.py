"""Read a directory tree of JSON documents back into records.

A tree has one small file per scenario and entity. Spark's readers would hold the full file listing on the driver and
skip empty files, which are the usual sign of a failed copy. Listing and reading therefore run in executor tasks.

A document is regular if its records have only the expected keys and types and share one id and name. It is parsed by
the task that reads it, and its records stay together in one row. Irregular documents are validated value by value.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, json
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, isnull, try_validate_utf8, when
from pyspark.sql.pandas.types import from_arrow_schema

from gridloom.errors import InputError
from gridloom.functions.numbers import is_missing, parse_decimal, parse_integer
from gridloom.operators.series import RECORD_SCHEMAS
from gridloom.session import get_task_count
from gridloom.sources.layouts import EntityKind
from gridloom.sources.listing import list_folders
from gridloom.storage import exists, find, qualify_path, open_filesystem

_BATCH_BYTES = 2 << 20
_JSON_ARRAY_PATTERN = r"(?s)\A\s*\[.*\]\s*\z"
_PATH_SCHEMA = pa.schema({"path": pa.string()})


def _block_type(kind: EntityKind) -> pa.StructType:
    return pa.struct(
        {"time": pa.int32()}
        | dict.fromkeys(RECORD_SCHEMAS[kind].measures, pa.float64())
    )


def _document_schema(kind: EntityKind) -> pa.Schema:
    parsed_fields = {
        "shared_id": pa.int64(),
        "shared_name": pa.string(),
        "blocks": pa.list_(_block_type(kind)),
    }
    return pa.schema({"path": pa.string(), "content": pa.binary(), **parsed_fields})


def _parse_documents(contents: list[bytes], schema: pa.Schema) -> pa.ListArray:
    """Strictly parse each document into records. Documents that fail are isolated by bisection and returned as null."""
    payload = b"".join(b'{"records":%b}\n' % content for content in contents)
    read_options = json.ReadOptions(use_threads=False, block_size=len(payload) + 1)
    parse_options = json.ParseOptions(
        explicit_schema=schema, unexpected_field_behavior="error"
    )
    with suppress(pa.ArrowInvalid):
        records = json.read_json(pa.BufferReader(payload), read_options, parse_options)[
            "records"
        ].combine_chunks()
        records.validate(full=True)
        if len(records) == len(contents):
            return records
    if len(contents) == 1:
        return pa.nulls(1, schema.field("records").type)
    mid = len(contents) // 2
    return pa.concat_arrays(
        [
            _parse_documents(contents[:mid], schema),
            _parse_documents(contents[mid:], schema),
        ]
    )


def _build_document_batch(
    kind: EntityKind, paths: list[str], contents: list[bytes]
) -> pa.RecordBatch:
    """Build one row per document, with its id, name and `blocks` if it is regular and its raw `content` otherwise."""
    block_type = _block_type(kind)
    shared_fields = [
        (key, pa.string() if key == "name" else pa.int64())
        for key in ("id", *RECORD_SCHEMAS[kind].attributes)
    ]
    documents = _parse_documents(
        contents,
        pa.schema({"records": pa.list_(pa.struct([*shared_fields, *block_type]))}),
    )
    records = documents.flatten()
    record_counts = documents.value_lengths().fill_null(0).to_numpy()
    document_indices = np.repeat(np.arange(len(record_counts)), record_counts)
    offsets = np.r_[0, np.cumsum(record_counts)]

    is_regular_record = np.array(records.is_valid())
    for key in ("id", "name"):
        codes = (
            records.field(key)
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_regular_record &= codes == codes[offsets[document_indices]]
    for key in RECORD_SCHEMAS[kind].measures:
        is_regular_record &= np.asarray(
            pc.is_finite(records.field(key)).fill_null(True)
        )
    is_irregular_document = record_counts == 0
    is_irregular_document[document_indices[~is_regular_record]] = True

    first_record_indices = pa.array(offsets[:-1], mask=is_irregular_document)
    blocks = pa.StructArray.from_arrays(
        [records.field(field.name) for field in block_type], fields=list(block_type)
    )
    columns = [
        paths,
        [
            content if is_irregular else None
            for content, is_irregular in zip(contents, is_irregular_document)
        ],
        records.field("id").take(first_record_indices),
        records.field("name").take(first_record_indices),
        pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), blocks, mask=pa.array(is_irregular_document)
        ),
    ]
    return pa.record_batch(columns, schema=_document_schema(kind))


def _content(filesystem: fs.FileSystem, path: str) -> bytes:
    if filesystem.type_name == "local":
        with open(path, "rb", buffering=0) as file:
            return file.read()
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _read_document_batches(
    uri: str, kind: EntityKind, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(uri)
    paths, contents, buffered_bytes = [], [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        paths.append(path)
        contents.append(_content(filesystem, f"{root}/{path}"))
        buffered_bytes += len(path) + len(contents[-1])
        if buffered_bytes >= _BATCH_BYTES:
            yield _build_document_batch(kind, paths, contents)
            paths, contents, buffered_bytes = [], [], 0
    if paths:
        yield _build_document_batch(kind, paths, contents)


def _load_documents(spark: SparkSession, root_dir: str, kind: EntityKind) -> DataFrame:
    if not exists(spark, f"{root_dir}/Scenarios"):
        raise InputError(f"{root_dir} has no Scenarios folder")
    uri = qualify_path(spark, root_dir)
    n_tasks = get_task_count(spark)
    folders = [
        "/".join(path.split("/")[-3:])
        for path in find(spark, root_dir, f"Scenarios/*/{kind.folder}")
    ]
    return (
        list_folders(
            spark.createDataFrame(pa.table([folders], schema=_PATH_SCHEMA)), root_dir
        )
        .where("NOT is_folder AND endswith(name, '.json')")
        .select("path")
        .repartition(n_tasks, "path")
        .mapInArrow(
            partial(_read_document_batches, uri, kind),
            from_arrow_schema(_document_schema(kind)),
        )
        .withColumn("text", try_validate_utf8(col("content").cast("string")))
    )


def read_records(
    spark: SparkSession, root_dir: str, kind: EntityKind, in_runs: bool = False
) -> DataFrame:
    """Read every record in a kind's documents: its `path`, `record_no`, `scenario`, `id`, `time`, `name` and measures.

    `reason` explains why a record is invalid and is null for valid records. A file that is not a JSON array of
    records yields one row with a `reason` and a null `record_no`.

    With `in_runs`, each row is a run of consecutive records starting at `record_no` that differ only in time and
    measures, which are nested in `blocks`. Runs are much cheaper to join and shuffle; `explode_runs` flattens them.
    """
    measures = RECORD_SCHEMAS[kind].measures
    # Spark would turn a value of the wrong type into null, so read every field as a string and parse it here.
    schema = f"ARRAY<STRUCT<{', '.join(f'{key}: STRING' for key in ('id', 'time', 'name', *measures))}>>"
    numeric_columns = {
        "id": parse_integer("record.id"),
        "time": parse_integer("record.time", "INT"),
    }
    numeric_columns |= {key: parse_decimal(f"record.{key}") for key in measures}
    reason = when(~col("is_readable"), "unreadable document").when(
        isnull("scenario"), "no scenario number"
    )
    for key in numeric_columns:
        reason = reason.when(
            isnull(key) & ~is_missing(f"record.{key}"), f"malformed {key}"
        )
    runs_df = (
        _load_documents(spark, root_dir, kind)
        .withColumn(
            "records",
            when(col("text").rlike(_JSON_ARRAY_PATTERN), from_json("text", schema)),
        )
        .withColumn("is_readable", expr("records IS NOT NULL OR blocks IS NOT NULL"))
        .selectExpr(
            "* EXCEPT (content, text, records)",
            "posexplode_outer(records) AS (place, record)",
        )
        .where("place IS NOT NULL OR blocks IS NOT NULL OR NOT is_readable")
        .withColumns(
            {
                "scenario": expr("try_cast(split_part(path, '/', 2) AS INT)"),
                **numeric_columns,
            }
        )
        .withColumn("reason", reason)
        .selectExpr(
            "path",
            "if(blocks IS NULL, place + 1, 1) AS record_no",
            "scenario",
            "coalesce(shared_name, record.name) AS name",
            "coalesce(shared_id, id) AS id",
            f"coalesce(blocks, array(struct(time, {', '.join(measures)}))) AS blocks",
            "reason",
        )
    )
    return (
        runs_df
        if in_runs
        else explode_runs(runs_df).select(
            "path", "record_no", "scenario", "name", *numeric_columns, "reason"
        )
    )


def explode_runs(runs_df: DataFrame) -> DataFrame:
    """Explode runs into one row per record, each with its own `record_no`, `time` and measures."""
    exploded_df = runs_df.selectExpr(
        "* EXCEPT (blocks)", "posexplode_outer(blocks) AS (place, block)"
    )
    return exploded_df.withColumn("record_no", expr("record_no + place")).selectExpr(
        "* EXCEPT (place, block)", "block.*"
    )
