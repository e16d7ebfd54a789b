"""Near-duplicate detection using MinHash LSH, with a star graph of candidate edges per bucket.

1. Deduplicate documents with identical shingle sets, keeping the smallest ID.
2. Assign each remaining document to one bucket per band of its one-permutation signature.
3. Compare each bucket member with the bucket's centre (its smallest ID) by exact Jaccard
   similarity. This takes one pair per member, regardless of bucket size.
4. Step 3 misses edges between members that are both dissimilar to the centre. If a bucket still
   spans several connected components, make each member outside the largest one a centre too. A
   lossless bitmap prefilter in the join prunes the candidates, and the rest are verified as above.
5. Templated pages can form a hot bucket without being near-duplicates, making step 4 quadratic. A
   match can lack only a few of a centre's shingles, so it must contain one of the rarest (prefix
   filtering). In a hot bucket, pair a centre only with the documents that contain those shingles,
   if that produces fewer rows.

This finds every edge that an all-pairs comparison within each bucket would find.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.arrays import to_list_array, segment_offsets
from tickwatch.llm.documents import (
    select_ids_and_texts,
    map_texts,
    semi_join_ids,
    anti_join_ids,
)
from tickwatch.llm.minhash import (
    PARITY_WORDS,
    compute_band_keys,
    compute_parity_bitmaps,
    compute_shingle_sets,
)
from tickwatch.llm.texts import split_batches_by_size
from tickwatch.operators.components import (
    find_component_roots,
    with_component,
    with_root,
)
from tickwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from tickwatch.session import materialize_scratch_table

_BITMAP_COLUMNS = tuple(f"word{i}" for i in range(PARITY_WORDS))
_HOT_BUCKET_CENTRE_FILTER = "crowded AND component != largest"
_PROFILE_SCHEMA = """
    doc_id long, component long, needed long, slices long,
    size long, bits array<long>, shingles array<long>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With
    the defaults, that is 5e-6 at 80% similarity and 6e-9 at 85%. Large buckets are salted into
    slices of about `slice_size` members, and are treated as hot (`crowded`) if more than that many
    members are outside their largest component. Neither optimization adds false negatives.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6
    slice_size: int = 256

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.min_percent > 100:
            raise ValueError(
                "every setting must be at least 1, and min_percent at most 100"
            )


def _sketch_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes) for hashes in sets.each()
                ],
                "buckets": to_list_array(
                    compute_band_keys(sets, rule.bands, rule.band_size)
                ),
            }
        )


def _build_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute each row's LSH buckets and `original`, the smallest ID with the same shingle set."""
    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    sketches = materialize_scratch_table(
        map_texts(texts, partial(_sketch_batches, rule), schema).withColumns(
            {
                name: F.when(is_matchable, F.col(name))
                for name in ("fingerprint", "buckets")
            }
        )
    )
    canonical_ids = _get_min_id_per_shared_key(sketches, "fingerprint", "original")
    labelled = sketches.join(canonical_ids, "fingerprint", "left")
    return labelled.withColumn("original", F.coalesce("original", "doc_id"))


def _get_min_id_per_shared_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return each `key` shared by multiple IDs, with the smallest ID in column `name`."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("largest")
    )
    return broadcast_if_small(
        materialize_scratch_table(
            id_ranges.filter(f"{name} < largest").select(key, name)
        )
    )


def _verify_pair_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        texts = pa.concat_arrays(
            [batch["text"], batch["centre_text"]]
        ).dictionary_encode()
        sets = compute_shingle_sets(texts.dictionary, rule.shingle_words).each()
        is_match = []
        for left, right in texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            union_size = len(sets[left]) + len(sets[right]) - overlap
            is_match.append(
                union_size > 0 and 100 * overlap >= rule.min_percent * union_size
            )
        yield batch.select(["doc_id", "centre"]).filter(pa.array(is_match))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return distinct (`doc_id`, `centre`) pairs whose Jaccard similarity meets the threshold.

    The centre is joined last, when row sizes reflect the work required, so that adaptive query
    execution (AQE) can split the skewed partition of a centre with many candidates.
    """
    pairs = pairs.select("doc_id", "centre").distinct()
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return map_texts(
        text_pairs, partial(_verify_pair_batches, rule), "doc_id long, centre long"
    )


def _find_multi_component_buckets(
    star_edges: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the buckets that span multiple components, each with its `largest` component."""
    component_stats = star_edges.groupBy("bucket", "component").agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("fewest_shingles")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max_by("component", F.struct("members", "component")).alias("largest"),
        F.ceil(F.sum("members") / rule.slice_size).alias("slices"),
        (F.sum("members") - F.max("members") > rule.slice_size).alias("crowded"),
        F.min("fewest_shingles").alias("fewest_shingles"),
    )
    return materialize_scratch_table(buckets.filter("parts > 1"))


def _profile_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        in_hot_bucket = np.array(batch["crowded"])
        shingles = sets.hashes[np.repeat(in_hot_bucket, sets.sizes)].view(np.int64)
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "component", "needed", "slices")
                },
                "size": sets.sizes,
                "bits": to_list_array(compute_parity_bitmaps(sets)),
                "shingles": pa.ListArray.from_arrays(
                    segment_offsets(sets.sizes * in_hot_bucket), shingles
                ),
            }
        )


def _build_profiles(
    unresolved: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each member's `component`, `size` and bitmap, plus `shingles` if in a hot bucket.

    Centres of hot buckets also get `slices`, the total slice count of those buckets, and `needed`,
    the minimum shingle overlap required to match even the smallest member.
    """
    size = F.col("n_shingles")
    percent = rule.min_percent
    is_centre = F.expr(_HOT_BUCKET_CENTRE_FILTER)
    min_overlap = F.greatest(
        percent * size / 100,
        percent * (size + F.col("fewest_shingles")) / (100 + percent),
    )
    member_stats = unresolved.groupBy("doc_id", "component").agg(
        F.max("crowded").alias("crowded"),
        F.ceil(F.min(F.when(is_centre, min_overlap))).alias("needed"),
        F.sum(F.when(is_centre, F.col("slices"))).alias("slices"),
    )
    members = texts.join(
        broadcast_if_small(materialize_scratch_table(member_stats)), "doc_id"
    )
    return materialize_scratch_table(
        map_texts(members, partial(_profile_batches, rule), _PROFILE_SCHEMA)
    )


def _select_bitmaps(profiles: DataFrame) -> DataFrame:
    # Non-nullable scalar columns keep the join's generated code small enough for Java to compile.
    bitmap_cols = (
        F.zeroifnull(F.col("bits")[i]).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    bitmaps = profiles.select("doc_id", "component", "size", *bitmap_cols)
    return broadcast_if_small(bitmaps, MAX_BROADCAST_ROWS // PARITY_WORDS)


def _passes_similarity_prefilter(rule: SimilarityConfig) -> Column:
    """Build a predicate that prunes pairs of centre `c` and member `m` by size and bitmap."""
    hamming_distance = " + ".join(
        f"bit_count(c.{name} ^ m.{name})" for name in _BITMAP_COLUMNS
    )
    percent = rule.min_percent
    return F.expr(f"""
        100 * least(c.size, m.size) >= {percent} * greatest(c.size, m.size)
        AND {100 + percent} * ({hamming_distance}) <= {100 - percent} * (c.size + m.size)
        """)


def _stars_over_buckets(
    unresolved: DataFrame, bitmaps: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the cross-component pairs in each bucket that pass the size and bitmap prefilter."""
    members = unresolved.join(bitmaps.drop("component"), "doc_id")
    centres = members.filter("component != largest").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    salted_members = members.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    join_condition = F.expr("""
        c.bucket = m.bucket AND c.slice = m.slice
        AND (m.component = m.largest OR m.component < c.component)
        """)
    pairs = centres.alias("c").join(
        salted_members.alias("m"), join_condition & _passes_similarity_prefilter(rule)
    )
    return pairs.select("m.doc_id", F.col("c.doc_id").alias("centre"))


def _select_rarest_shingles(doc_shingles: DataFrame) -> DataFrame:
    """Select each centre's rarest `shingles`, so any match in its buckets contains at least one.

    A match must share `needed` shingles, so the `needed - 1` most frequent can be dropped. A centre
    is flagged `commonplace` if the rest occur in other documents more than `slices` times in total.
    """
    shared_counts = (
        doc_shingles.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    centre_shingles = doc_shingles.filter(F.isnotnull("needed"))
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("others", "shingle")), asc=False
    )
    return materialize_scratch_table(
        lookup_join(
            centre_shingles,
            broadcast_if_small(materialize_scratch_table(shared_counts)),
            ["shingle"],
            "inner",
        )
        .groupBy("doc_id", "needed", "slices")
        .agg(by_frequency_desc.alias("ranked"))
        .selectExpr(
            "doc_id", "slices", "slice(ranked, int(needed), size(ranked)) AS rarest"
        )
        .selectExpr(
            "doc_id",
            "rarest.shingle AS shingles",
            "aggregate(rarest.others, 0L, (total, n) -> total + n) > slices AS commonplace",
        )
    )


def _find_rare_shingle_candidates(
    rare_shingles: DataFrame,
    doc_shingles: DataFrame,
    bitmaps: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return prefiltered cross-component pairs that share one of the centre's rarest shingles."""
    centre_shingles = rare_shingles.select(
        F.col("doc_id").alias("centre"), F.explode("shingles").alias("shingle")
    )
    pairs = doc_shingles.join(broadcast_if_small(centre_shingles), "shingle").select(
        "doc_id", "centre"
    )
    return (
        pairs.alias("pair")
        .join(bitmaps.alias("m"), F.expr("pair.doc_id = m.doc_id"))
        .join(bitmaps.alias("c"), F.expr("pair.centre = c.doc_id"))
        .filter(
            F.expr("m.component != c.component") & _passes_similarity_prefilter(rule)
        )
        .select("pair.*")
    )


def _find_cross_component_candidates(
    star_edges: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that include every match between two components in a bucket."""
    buckets = _find_multi_component_buckets(star_edges, rule)
    unresolved = star_edges.join(broadcast_if_small(buckets), "bucket")
    profiles = _build_profiles(unresolved, texts, rule)
    bitmaps = _select_bitmaps(profiles)
    if profiles.filter(F.isnotnull("needed")).isEmpty():
        return _stars_over_buckets(unresolved, bitmaps, rule)

    doc_shingles = profiles.select(
        "doc_id", "needed", "slices", F.explode("shingles").alias("shingle")
    )
    rare_shingles = _select_rarest_shingles(doc_shingles)
    fallback_centres = broadcast_if_small(
        rare_shingles.filter("commonplace").drop("shingles")
    )
    bucket_join_members = unresolved.join(fallback_centres, "doc_id", "left").filter(
        f"commonplace OR NOT ({_HOT_BUCKET_CENTRE_FILTER})"
    )
    return _stars_over_buckets(bucket_join_members, bitmaps, rule).union(
        _find_rare_shingle_candidates(
            rare_shingles.filter("NOT commonplace"), doc_shingles, bitmaps, rule
        )
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("doc_id", "centre")).alias("doc_id"))


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least `min_percent` (inclusive). `component_id` is the
    smallest ID in a document's connected component, and the document with that ID is marked `kept`.

    A text shorter than a shingle forms one shingle. Rows with no words or a null ID never match and
    are kept. Rows that share an ID form one node with the union of their edges. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_ids_and_texts(docs)
    sketches = _build_sketches(texts, rule)
    members = sketches.filter("doc_id = original").select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    members_with_centre = members.join(
        _get_min_id_per_shared_key(members, "bucket", "centre"), "bucket"
    )
    star_edges = materialize_scratch_table(
        members_with_centre.filter("doc_id != centre")
    )
    texts = materialize_scratch_table(
        semi_join_ids(texts, _explode_pair_ids(star_edges)).distinct()
    )

    roots = find_component_roots(_verify_candidate_pairs(star_edges, texts, rule))
    star_edges = with_root(star_edges, "doc_id", roots, "component")
    extra_candidates = materialize_scratch_table(
        _find_cross_component_candidates(star_edges, texts, rule)
    )
    texts = texts.join(
        broadcast_if_small(_explode_pair_ids(extra_candidates)), "doc_id", "left_semi"
    )
    edges = roots.union(_verify_candidate_pairs(extra_candidates, texts, rule))

    exact_matches = sketches.filter("doc_id != original").select("doc_id", "original")
    return with_component(
        sketches, "doc_id", edges.union(exact_matches), "component_id"
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest ID in each connected component.

    Rows that share an ID are kept or dropped together.
    """
    return anti_join_ids(docs, find_near_duplicates(docs, rule).filter("NOT kept"))
