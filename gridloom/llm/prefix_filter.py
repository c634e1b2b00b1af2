"""Exact prefix filtering: find the near-duplicate components that could still merge, without comparing texts.

Under a global shingle ordering, two similar sets must share a shingle in their prefixes, because each has few shingles
that the other lacks. The smaller set needs an even shorter prefix (Xiao et al., 2008). Shingles are ordered by the
number of components that contain them, rarest first, so the prefix of a text that differs enough from all other
components contains only shingles unique to its own component.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.llm.columns import iter_text_chunks
from gridloom.llm.minhash import MinHash
from gridloom.llm.scratch import stored
from gridloom.operators.joins import skew_safe_join
from gridloom.storage import release

_NODE_COLUMNS = ["node", "label", "weight"]


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, chunk in iter_text_chunks(batch["text"]):
            shingle_sets = minhash.shingle_sets(chunk)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            yield (
                batch.select(_NODE_COLUMNS)[row_slice]
                .append_column("needed", pa.array(sizes - minhash.spare(sizes)))
                .append_column(
                    "needed_as_smaller",
                    pa.array(sizes - minhash.spare_as_smaller(sizes)),
                )
                .take(row_indices)
                .append_column(
                    "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
                )
            )


def assign_blocking_keys(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (`node`, `host`) pairs such that any two similar nodes with different labels share a blocking key, `host`.

    Each row of `nodes` has a `text`, a component `label` and that label's `weight`. `host` is the highest-weight label
    among those sharing a prefix shingle, and `host_weight` is its weight. Nodes that cannot gain an edge are omitted.
    """
    schema = ", ".join(
        f"{name} long"
        for name in (*_NODE_COLUMNS, "needed", "needed_as_smaller", "shingle")
    )
    shingles = stored(
        nodes.select(*_NODE_COLUMNS, "text").mapInArrow(
            partial(_explode_shingles, minhash=minhash), schema
        )
    )
    component_counts = (
        shingles.select("shingle", "label")
        .distinct()
        .groupBy("shingle")
        .count()
        .where("count > 1")
    )
    # Shingles unique to a component sort first and never match, so keep the shared ones minus the last `needed - 1`.
    prefixes = stored(
        skew_safe_join(shingles, component_counts, ["shingle"])
        .groupBy(*_NODE_COLUMNS, "needed", "needed_as_smaller")
        .agg(expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared"))
        .selectExpr(
            "*",
            "posexplode(slice(shared, 1, int(greatest(size(shared) - needed + 1, 0)))) AS (at, shingle)",
        )
        .selectExpr(
            *_NODE_COLUMNS,
            "shingle",
            "at <= size(shared) - needed_as_smaller AS may_be_smaller",
        )
    )
    release(shingles)
    shingle_keys = prefixes.groupBy("shingle").agg(
        expr("bool_or(may_be_smaller) AND min(label) < max(label) AS is_met"),
        expr("max(struct(weight, label)) AS host"),
    )
    candidates = skew_safe_join(prefixes, shingle_keys.where("is_met"), ["shingle"])
    blocking_keys = stored(
        candidates.selectExpr(
            "node", "host.label AS host", "host.weight AS host_weight"
        ).distinct()
    )
    release(prefixes)
    return blocking_keys
