"""Cluster near-duplicate documents with MinHash LSH, without materializing candidate pairs.

1. Compute each text's sketch before any shuffle, and collapse texts with identical shingle sets into one node.
2. Assign the nodes of each LSH bucket to the group of its smallest node, the pivot. A text is then shuffled
   once per pivot instead of once per band, and every candidate pair still shares a group.
3. Verify links within blocks of bounded size. Each task returns a spanning forest, and `stars` computes the
   connected components.
4. In multi-block groups, compare the nodes outside the largest component with all other nodes, one pair of
   blocks at a time. Skip nodes that have too many unique shingles to reach the similarity threshold.
5. If a group has several large components, such as two versions of a template, first split them with
   `prefix_filter`, so that each is compared only with the nodes it could match.

Large groups of duplicates, or of texts that only share boilerplate, therefore take linear time without losing links.
The cost is still quadratic for groups of texts that share even their rarest shingles but stay below the threshold.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from gridloom.llm.arrays import to_list_array
from gridloom.llm.columns import (
    annotate,
    quoted_col,
    row_key,
    iter_text_chunks,
    text_or_empty,
    unique_column_name,
)
from gridloom.llm.minhash import MinHash
from gridloom.llm.prefix_filter import assign_blocking_keys
from gridloom.llm.scratch import stored, materialize_with_metric
from gridloom.llm.sieve import apply_bloom_filter
from gridloom.llm.stars import find_star_components
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.session import get_task_count
from gridloom.storage import release

# Bytes of text per block slot. The `places` column holds the number of slots a text occupies.
_PLACE_BYTES = 16 << 10


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's `n_shingles`, `buckets` and `set_key`. Texts without words use their row key as `set_key`."""

    def sketch_chunk(chunk: list[bytes]) -> dict:
        shingle_sets = minhash.shingle_sets(chunk)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        buckets = minhash.bands(minhash.signatures(shingle_sets))[sizes > 0]
        return {
            "n_shingles": sizes,
            "set_key": [
                blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
            ],
            "buckets": to_list_array((sizes > 0) * minhash.n_bands, buckets.ravel()),
            "places": [1 + len(text) // _PLACE_BYTES for text in chunk],
        }

    sketches = annotate(
        texts,
        "text",
        "n_shingles long, set_key binary, buckets array<long>, places long",
        sketch_chunk,
    )
    return sketches.withColumn(
        "set_key", expr("if(n_shingles = 0, row_key, set_key)")
    ).drop("text")


def _assign_pivot_groups(nodes: DataFrame) -> DataFrame:
    """Return the member nodes of each pivot's group, including the pivot itself."""
    node_buckets = nodes.select("node", "places", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    return (
        skew_safe_join(node_buckets, shared_buckets, ["bucket"])
        .select("pivot", "node", "places")
        .distinct()
    )


def _verify_candidate_links(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a spanning forest of the verified links between labels in each tile (one block or a pair of blocks)."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "descending")])
        blocks = np.asarray(tile["block"])
        labels = np.asarray(tile["label"])
        n_targets = int(np.count_nonzero(blocks != blocks[-1])) or None
        roots = minhash.link(
            tile["text"].cast(pa.large_binary()).to_pylist(), labels, n_targets
        )
        return pa.table(
            {"label": labels[roots != labels], "root": roots[roots != labels]}
        )

    keys = ["pivot", "tile"]
    partitioned = tiles.select(*keys, "block", "label", "text").repartition(
        get_task_count(tiles.sparkSession), *keys
    )
    return partitioned.groupBy(*keys).applyInArrow(
        build_spanning_forest, "label long, root long"
    )


def _assign_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Hash each member into one block of its group, and replicate the pivot to every block."""
    block_expr = "explode(if(node = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(node, pivot), n_blocks))))"
    assignments = members.selectExpr(
        "pivot", "node", "node AS label", f"{block_expr} AS block"
    )
    return skew_safe_join(assignments, texts, ["node"]).withColumn("tile", col("block"))


def _block_pairs(members: DataFrame, texts: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other member."""
    component_sizes = members.groupBy("pivot", "label").agg(
        F.sum("places").alias("places")
    )
    block_counts = component_sizes.groupBy("pivot").agg(
        expr("max_by(label, struct(places, label)) AS main"),
        expr(f"ceil((sum(places) - max(places)) / {block_size}) AS n_loose"),
        expr(f"ceil(max(places) / {block_size}) AS n_main"),
    )
    block_expr = "if(label = main, n_loose + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_loose))"
    assignments = skew_safe_join(
        members, block_counts.where("n_loose > 0"), ["pivot"]
    ).withColumn("block", expr(block_expr))
    return (
        skew_safe_join(assignments, texts, ["node"])
        .selectExpr(
            "*",
            "explode(sequence(0, n_loose + if(label = main, 0, n_main) - 1)) AS partner",
        )
        .selectExpr(
            "*", "greatest(block, partner) * n_loose + least(block, partner) AS tile"
        )
    )


def _find_unmatchable_nodes(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes that have too many shingles found in no other node to reach the similarity threshold."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                shingle_sets = minhash.shingle_sets(chunk)
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                shingles, first_indices, counts = np.unique(
                    np.concatenate(shingle_sets), return_index=True, return_counts=True
                )
                node_indices = np.searchsorted(np.cumsum(sizes), first_indices, "right")
                columns = (
                    shingles.view(np.int64),
                    counts,
                    batch["node"][rows].take(node_indices),
                    minhash.spare(sizes)[node_indices],
                )
                yield pa.record_batch(list(columns), ["shingle", "n", "node", "spare"])

    return (
        texts.mapInArrow(count_shingles, "shingle long, n long, node long, spare long")
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"),
            F.max("node").alias("node"),
            F.max("spare").alias("spare"),
        )
        .where("n = 1")
        .groupBy("node", "spare")
        .count()
        .where("count > spare")
        .select("node")
    )


def _join_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return skew_safe_join(nodes, labels, ["node"], "left").withColumn(
        "label", coalesce("label", "node")
    )


def _split_large_components(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Regroup the members of any group that has several components larger than one block.

    Each large component gets its own group with a negative pivot. Nodes that can only match smaller components
    stay in their original group.
    """
    component_sizes = members.groupBy("pivot", "label").agg(
        F.sum("places").alias("places")
    )
    pivots_to_split = (
        component_sizes.where(col("places") > block_size)
        .groupBy("pivot")
        .count()
        .where("count > 1")
        .select("pivot")
    )
    pivots_to_split, n_pivots_to_split = materialize_with_metric(
        pivots_to_split, "count(*)"
    )
    if not n_pivots_to_split:
        return members
    affected, unaffected = (
        skew_safe_join(members, pivots_to_split, ["pivot"], how)
        for how in ("left_semi", "left_anti")
    )
    nodes = affected.select("node", "label", "places").distinct()
    weighted_nodes = skew_safe_join(
        nodes, nodes.groupBy("label").agg(F.sum("places").alias("weight")), ["label"]
    )
    blocking_keys = assign_blocking_keys(weighted_nodes.join(texts, "node"), minhash)
    is_large = col("host_weight") > block_size
    reassigned = nodes.join(blocking_keys.where(is_large), "node").withColumn(
        "pivot", -1 - col("host")
    )
    retained = affected.join(blocking_keys.where(~is_large), "node", "left_semi")
    return stored(
        union_by_name([unaffected, reassigned, retained]).select(
            "pivot", "node", "label", "places"
        )
    )


def _merge_labels_across_blocks(
    members: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    minhash: MinHash,
    block_size: int,
):
    """Return `labels` updated with the cross-block links in these members' groups."""
    texts = stored(texts.join(members.select("node").distinct(), "node"))
    members = stored(
        _join_labels(
            members.join(_find_unmatchable_nodes(texts, minhash), "node", "left_anti"),
            labels,
        )
    )
    members = _split_large_components(members, texts, minhash, block_size)
    new_links = _verify_candidate_links(
        _block_pairs(members, texts, block_size), minhash
    ).distinct()
    new_links, n_new_links = materialize_with_metric(new_links, "count(*)")
    release(texts)
    return find_star_components(labels.union(new_links)) if n_new_links else labels


def _find_components(
    nodes: DataFrame, rows: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Run `find_star_components` on the verified links between `nodes`, reading their texts from `rows`."""
    members = stored(_assign_pivot_groups(nodes))
    block_counts = members.groupBy("pivot").agg(
        expr(f"ceil(sum(places) / {block_size}) AS n_blocks")
    )
    members, max_blocks = materialize_with_metric(
        skew_safe_join(members, block_counts, ["pivot"]), "coalesce(max(n_blocks), 0)"
    )
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.row_key"
    )
    candidate_keys, n_candidates = materialize_with_metric(candidate_keys, "count(*)")
    texts = apply_bloom_filter(
        rows.drop("id"), candidate_keys, n_candidates, "row_key"
    ).dropDuplicates(["row_key"])
    texts = stored(texts.join(candidate_keys, "row_key").select("node", "text"))

    labels = find_star_components(
        _verify_candidate_links(_assign_blocks(members, texts), minhash)
    )
    if max_blocks > 1:
        labels = _merge_labels_across_blocks(
            members.where("n_blocks > 1"), texts, labels, minhash, block_size
        )
    for df in (texts, members, candidate_keys):
        release(df)
    return labels


def _cluster_documents(
    documents: DataFrame,
    minhash: MinHash,
    block_size: int,
    id_column: str,
    text_column: str,
):
    """Return the row sketches, the nodes with their `label`, and each label's `first` row (smallest id)."""
    rows = documents.select(
        quoted_col(id_column),
        row_key(id_column, text_column),
        text_or_empty(text_column),
    )
    rows = rows.toDF("id", "row_key", "text")
    sketches = stored(_compute_sketches(rows, minhash))
    nodes = sketches.groupBy("set_key").agg(
        expr("min(struct(id IS NULL AS nameless, id, row_key)) AS first"),
        F.max("places").alias("places"),
        any_value("buckets").alias("buckets"),
    )
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))
    nodes = _join_labels(nodes, _find_components(nodes, rows, minhash, block_size))
    return (
        sketches,
        nodes.select("set_key", "label"),
        nodes.groupBy("label").agg(F.min("first").alias("first")),
    )


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash | None = None,
    *,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns the id column, `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether
    the row's id equals `component_id`).

    Texts are split into words on ASCII whitespace, with A to Z lowercased. `minhash` sets the shingle size and
    similarity threshold, by default five words and 0.8. `block_size` limits how many texts a task compares at once
    and does not affect the result.

    Null texts and texts without words match nothing. Rows with duplicate ids are each compared by their own text,
    and duplicate rows produce duplicate results. Null ids sort last. Very long texts are compared in full and
    occupy several slots in a block. Empty input gives empty output, and other input columns are dropped.
    """
    sketches, nodes, representatives = _cluster_documents(
        documents, minhash or MinHash(), block_size, id_column, text_column
    )
    components = skew_safe_join(nodes, representatives, ["label"]).select(
        "set_key", col("first.id").alias("component_id")
    )
    rows = skew_safe_join(sketches, components, ["set_key"])
    result = stored(
        rows.selectExpr(
            "id", "n_shingles", "component_id", "id <=> component_id AS kept"
        )
    )
    release(rows)
    return result.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash | None = None,
    *,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` component, choosing one with the smallest id."""
    sketches, _, representatives = _cluster_documents(
        documents, minhash or MinHash(), block_size, id_column, text_column
    )
    key_column = unique_column_name(documents, "row_key")
    key_counts = sketches.groupBy("row_key").count()
    retained_keys = representatives.select("first.row_key", lit(True).alias("stays"))
    affected_keys = key_counts.join(retained_keys, "row_key", "left").where(
        "count > 1 OR stays IS NULL"
    )
    affected_keys, n_affected = materialize_with_metric(
        affected_keys.select(col("row_key").alias(key_column), "stays"), "count(*)"
    )
    for df in (sketches, representatives):
        release(df)

    # Most rows are neither dropped nor duplicated, so the Bloom filter lets them skip the shuffle.
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    unaffected, candidates = (
        apply_bloom_filter(keyed, affected_keys, n_affected, key_column, how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = candidates.dropDuplicates([key_column]).join(
        affected_keys.where("stays IS NULL"), key_column, "left_anti"
    )
    return unaffected.drop(key_column).union(deduplicated.drop(key_column))
