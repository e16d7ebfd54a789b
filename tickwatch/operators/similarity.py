"""Find each owner's nearest neighbor by the Jaccard similarity of their item sets.

A self-join on item would be quadratic in the most frequent item, so items are split by frequency:

* A *rare* item has few owners. They are paired directly, which is linear in the input.
* The owners of a *common* item are never paired. Owners with the same common items and set size
  form an equivalence class, and classes are matched through an inverted index. A class is only used
  as a probe if its common items alone could beat the matches found through rare items.

Counting only common items never overestimates similarity, and is exact for pairs with no shared
rare item. The best candidate across both methods is therefore the exact answer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import first_per_group
from tickwatch.operators.set_search import find_best_matches
from tickwatch.session import checkpoint, materialize_scratch_table


def _prefix_partner_columns(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"partner_{c}" for c in df.columns if c not in join_keys}
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    scored_pairs = candidates.select("owner", "partner_owner", "similarity")
    return first_per_group(
        scored_pairs, ["owner"], [F.desc("similarity"), "partner_owner"]
    )


def _match_by_rare_items(
    rare_items: DataFrame, profiles: DataFrame, min_shared: int
) -> DataFrame:
    return _select_best_candidates(
        rare_items.join(_prefix_partner_columns(rare_items, "item"), "item")
        .filter("owner != partner_owner")
        .groupBy("owner", "partner_owner")
        .agg(F.count("*").alias("shared_rare"))
        .join(profiles, "owner")
        .join(_prefix_partner_columns(profiles), "partner_owner")
        .withColumn(
            "shared",
            F.expr("shared_rare + size(array_intersect(common, partner_common))"),
        )
        .filter(F.col("shared") >= min_shared)
        .withColumn("similarity", F.expr("shared / (size + partner_size - shared)"))
    )


def _match_by_common_items(
    profiles: DataFrame, rare_matches: DataFrame, min_shared: int
) -> DataFrame:
    """Return each owner's best same-class match and the smallest owner of the best other class."""
    class_keys = ["items", "size"]
    eligible = profiles.filter(F.size("common") >= min_shared).withColumnRenamed(
        "common", "items"
    )
    # Each equivalence class is identified by its smallest owner.
    classes = materialize_scratch_table(
        eligible.groupBy(*class_keys).agg(F.min("owner").alias("name"))
    )
    members = checkpoint(
        lookup_join(eligible, classes, class_keys, "inner").join(
            rare_matches, "owner", "left"
        )
    )
    second_owners = (
        members.filter("owner != name")
        .groupBy("name")
        .agg(F.min("owner").alias("next"))
    )
    same_class_matches = lookup_join(
        members, second_owners, ["name"], "inner"
    ).selectExpr(
        "owner",
        "if(owner = name, next, name) AS partner_owner",
        "size(items) / (2 * size - size(items)) AS similarity",
    )

    # With fewer shared items than this, no partner is as good as the one already found.
    min_overlap = F.expr("int(coalesce(similarity, 0) * size)")
    probes = (
        members.filter("size(items) / size >= coalesce(similarity, 0)")
        .groupBy("name", *class_keys)
        .agg(
            F.greatest(F.min(min_overlap), F.lit(min_shared)).alias("needed"),
            F.min(F.zeroifnull("similarity")).alias("to_reach"),
        )
    )
    cross_class_matches = lookup_join(
        members.select("owner", "name"), find_best_matches(probes, classes), ["name"]
    )
    return same_class_matches.union(
        cross_class_matches.select("owner", "match", "similarity").dropna()
    )


def find_most_similar_sets(
    memberships: DataFrame, min_shared: int, max_rare_owners: int = 128
) -> DataFrame:
    """Return one row per `owner` with its set `size`, best `partner` and their `similarity`.

    `memberships` has two non-null integer columns, owner and item; duplicates are ignored. A
    partner shares at least `min_shared` items, and ties go to the smallest owner. `max_rare_owners`
    only selects the matching strategy for an item and never affects the result.
    """
    owner_items = memberships.toDF("owner", "item").distinct()
    item_counts = owner_items.groupBy("item").agg(F.count("*").alias("owners"))
    owner_items = checkpoint(lookup_join(owner_items, item_counts, ["item"], "inner"))
    is_common = F.col("owners") > max_rare_owners
    by_frequency = F.sort_array(
        F.collect_list(F.when(is_common, F.struct("owners", "item")))
    )
    profiles = owner_items.groupBy("owner").agg(
        F.count("*").alias("size"), by_frequency["item"].alias("common")
    )
    best_matches = _match_by_rare_items(
        owner_items.filter(~is_common).drop("owners"), profiles, min_shared
    )
    if not owner_items.filter(is_common).isEmpty():
        profiles = checkpoint(profiles)
        best_matches = checkpoint(best_matches)
        best_matches = _select_best_candidates(
            best_matches.unionByName(
                _match_by_common_items(profiles, best_matches, min_shared)
            )
        )
    return profiles.join(best_matches, "owner", "left").selectExpr(
        "owner", "size", "partner_owner AS partner", "similarity"
    )
