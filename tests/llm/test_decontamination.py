"""Test decontamination against a brute-force n-gram search."""

import os
import re
from hashlib import sha256
from random import Random

import pytest

from gridloom import storage
from gridloom.llm import queries
from gridloom.llm.decontamination import decontaminate, find_contamination
from gridloom.llm.sharded_models import ShardedModels
from gridloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    create_documents_df,
    generate_text,
)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_contamination(text, items, window):
    words = tokenize_words(text)
    hits = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(window, len(item))
        ngrams = {item[start : start + size] for start in range(len(item) - size + 1)}
        for start in range(len(words) - size + 1 if size else 0):
            if words[start : start + size] in ngrams:
                hits.update(range(start, start + size))
                item_ids.add(item_id)
    clean_words = tuple(word for index, word in enumerate(words) if index not in hits)
    return (
        len(words),
        len(hits),
        sorted(map(str, item_ids - {None})),
        bool(hits) and 20 * len(hits) >= len(words),
        clean_words,
    )


def test_automaton_tracks_longest_match():
    rng = Random(3)
    for _ in range(200):
        items = ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(4)]
        text = "".join(rng.choices("abcd", k=30))
        automaton = SuffixAutomaton([list(item.encode()) for item in items], window=1)
        longest = {
            end: max(
                n for n in range(end + 1) if text[end - n : end] in "|".join(items)
            )
            for end in range(31)
        }
        actual = {
            end: length
            for end, _, _, length in automaton.windows_in(list(text.encode()))
        }
        assert actual == {end: length for end, length in longest.items() if length}


@pytest.mark.parametrize(
    "window, sizes",
    [
        (4, {}),
        (4, {"shard_bytes": 200}),
        (4, {"shard_bytes": 200, "scan_bytes": 30 << 20}),
        (13, {}),
    ],
    ids=["one index", "many in one scan", "many scans", "long window"],
)
def test_hits_match_brute_force(spark, window, sizes):
    rng = Random(window)

    def sample_text(n_words):
        words = rng.choices(["a", "B", "c9", "É", "é", "longerthaneight"], k=n_words)
        return "".join(word + rng.choice(" ,\n_") for word in words)

    items = [(n, sample_text(3 + 2 * n)) for n in range(12)] + [
        (None, sample_text(6)),
        (2, sample_text(5)),
    ]
    items += [(20, None), (21, "?"), (22, "solo"), (23, items[11][1])]
    texts = [
        sample_text(n) + rng.choice(items[:14])[1][n % 9 :] + sample_text(3 * n)
        for n in range(150)
    ] + [None, "", "SOLO!"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    actual = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts), benchmark, window=window, **sizes
        )
    )
    for n, row in actual.items():
        summary = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
            tokenize_words(row.clean_text),
        )
        assert summary == expected_contamination(texts[n], items, window)
    assert len(actual) == len(texts)


def test_drops_short_contaminated_documents_and_strips_passages_from_long_ones(spark):
    item = generate_text("item", 30)
    texts = [
        item.upper(),
        f"{LONG_TEXT} ({item}) end",
        " ".join(item.split()[:12]),
        None,
    ]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean_texts = dict(
        decontaminate(create_documents_df(spark, texts), benchmark).collect()
    )
    assert clean_texts == {1: f"{LONG_TEXT} () end", 2: texts[2], 3: None}


def test_report_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    actual = collect_by_id(queries.find_benchmark_passages(spark, folder))
    items = queries.read_table(spark, folder, "benchmark").collect()
    for doc_id, text in queries.read_table(
        spark, folder, "documents", "doc_id", "text"
    ).collect():
        n_words, n_hit, item_ids, contaminated, _ = expected_contamination(
            text, items, 13
        )
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )


def test_multi_shard_benchmark_does_not_materialize_text(spark, monkeypatch):
    schemas, original_store = [], storage._store
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, path: schemas.append(df.dtypes) or original_store(df, path),
    )
    benchmark = spark.createDataFrame(
        [(n, generate_text(n, 20)) for n in range(10)], "item_id long, text string"
    )
    documents = create_documents_df(spark, [generate_text(n, 20) for n in range(20)])
    result = find_contamination(documents, benchmark, shard_bytes=400, scan_bytes=1)
    assert result.where("contaminated").count() == 10
    assert len(schemas) > 2 and not any(
        sql_type == "string" for columns in schemas for _, sql_type in columns
    )


def test_shards_within_size_limit_use_single_scan(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    documents = create_documents_df(spark, [generate_text(n, 20) for n in range(20)])
    benchmark = spark.createDataFrame(
        [(n, generate_text(n, 20)) for n in range(10)], "item_id long, text string"
    )
    result = find_contamination(
        documents.mapInArrow(count_rows, documents.schema), benchmark, shard_bytes=400
    )
    assert sum(row.contaminated for row in result.collect()) == 10
    assert n_read.value == 20


def test_models_are_built_on_executors_and_broadcast_in_batches_by_size(spark):
    models = ShardedModels(
        spark.range(100),
        5,
        lambda rows: (os.getpid(), rows["id"].to_pylist(), bytes(40_000)),
    )
    shard_batches = models.loads(100_000)
    assert shard_batches == [[0, 1], [2, 3], [4]]
    assert models.loads(1) == [[shard] for shard in range(5)]
    worker_pids, ids, _ = zip(
        *(model for shards in shard_batches for model in models.broadcast(shards).value)
    )
    assert os.getpid() not in worker_pids
    assert sorted(sum(ids, [])) == list(range(100))
