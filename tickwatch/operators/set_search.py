"""Set similarity search that finds each set's best match without materializing pairs.

Candidate sets are sorted by their rarest items and split into shards of bounded size. Each probe
(query set) is routed only to shards that contain one of its rarest items (prefix filter) in a set
whose size could make it the best match (size filter). Each task builds an inverted index for one
shard and returns only the best match for each probe it receives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.groups import WHOLE_TABLE
from tickwatch.operators.joins import cogroup_balanced
from tickwatch.operators.ordered import with_sequence
from tickwatch.session import materialize_scratch_table

_PROBES_PER_TASK = 2_000

_MATCH_SCHEMA = pa.schema(
    {"name": pa.int64(), "match": pa.int64(), "similarity": pa.float64()}
)
_EMPTY_POSTINGS = np.empty(0, np.int32)


def _build_inverted_index(candidates: pa.Table) -> dict[int, np.ndarray]:
    """Map each item to the ascending row indices of the sets that contain it."""
    item_lists = candidates["items"].combine_chunks()
    items = item_lists.flatten().to_numpy()
    row_indices = item_lists.value_parent_indices().to_numpy()
    order = np.argsort(items, kind="stable")
    unique_items, offsets = np.unique(items[order], return_index=True)
    return dict(
        zip(
            unique_items.tolist(),
            np.split(row_indices[order].astype(np.int32), offsets[1:]),
        )
    )


def _search_shard(probes: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("name")
    index = _build_inverted_index(candidates)
    names = candidates["name"].to_numpy()
    sizes = candidates["size"].to_numpy()
    matches = []
    for probe in probes.to_pylist():
        posting_lists = [index.get(item, _EMPTY_POSTINGS) for item in probe["items"]]
        # A match must share an item outside the `needed - 1` most frequent, so those only add to
        # the overlap and do not generate candidates.
        prefix_length = len(posting_lists) - probe["needed"] + 1
        candidate_rows, overlap = np.unique(
            np.concatenate(posting_lists[:prefix_length]), return_counts=True
        )
        for postings in posting_lists[prefix_length:]:
            overlap += postings.searchsorted(
                candidate_rows, "right"
            ) - postings.searchsorted(candidate_rows, "left")
        is_eligible = (overlap >= probe["needed"]) & (
            names[candidate_rows] != probe["name"]
        )
        if is_eligible.any():
            scores = (
                is_eligible
                * overlap
                / (probe["size"] + sizes[candidate_rows] - overlap)
            )
            best_match = names[candidate_rows[scores.argmax()]]
            matches.append(
                {"name": probe["name"], "match": best_match, "similarity": scores.max()}
            )
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _route_probes_to_shards(probes: DataFrame, sharded: DataFrame) -> DataFrame:
    """Pair each probe's `name` with every `_shard` that could contain its match."""
    shard_index = (
        sharded.withColumn("item", F.explode("items"))
        .groupBy("item", "_shard")
        .agg(
            F.min("size").alias("smallest"), F.max(F.size("items")).alias("most_items")
        )
    )
    prefix_item = F.expr(
        "explode(slice(items, 1, greatest(size(items) - needed + 1, 0))) AS item"
    )
    return (
        probes.select(
            "name", "needed", "to_reach", F.size("items").alias("n_items"), prefix_item
        )
        .join(shard_index, "item")
        .filter("most_items >= needed AND n_items / smallest >= to_reach")
        .select("name", "_shard")
        .distinct()
    )


def find_best_matches(
    probes: DataFrame, candidates: DataFrame, shard_size: int = 20_000
) -> DataFrame:
    """Return each probe's best `match` by Jaccard `similarity`, excluding self-matches.

    Both inputs have a unique `name`, the `items` that can be shared and the set's total `size`, all
    integers. A match must share at least `needed` of the probe's items, which are listed rarest
    first. Matches below the probe's similarity threshold `to_reach` may be omitted. Ties go to the
    smallest name.
    """
    sequenced = with_sequence(
        candidates.select("name", "items", "size"), WHOLE_TABLE, ["items", "name"]
    )
    sharded = sequenced.withColumn("_shard", F.expr(f"seq DIV {shard_size}"))
    routes = materialize_scratch_table(_route_probes_to_shards(probes, sharded))
    task_counts = routes.groupBy("_shard").agg(
        F.ceil(F.count("*") / _PROBES_PER_TASK).alias("_tasks")
    )
    salted_routes = routes.join(task_counts, "_shard").withColumn(
        "_task", F.pmod(F.hash("name"), "_tasks")
    )
    replicated_shards = sharded.join(task_counts, "_shard").withColumn(
        "_task", F.expr("explode(sequence(0, _tasks - 1))")
    )
    return (
        cogroup_balanced(
            materialize_scratch_table(salted_routes.join(probes, "name")),
            replicated_shards,
            ["_shard", "_task"],
        )
        .applyInArrow(_search_shard, "name bigint, match bigint, similarity double")
        .groupBy("name")
        .agg(
            F.expr("min_by(match, struct(-similarity, match)) AS match"),
            F.max("similarity").alias("similarity"),
        )
    )
