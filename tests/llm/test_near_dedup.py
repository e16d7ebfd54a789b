"""Test MinHash near-deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    replace_random_words,
    collect_sorted_tuples,
    tokenize_words,
)
from tickwatch.llm import near_dedup
from tickwatch.llm.minhash import (
    compute_parity_bitmaps,
    compute_shingle_sets,
    compute_signatures,
)
from tickwatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text, size):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, config):
    shingle_sets = {
        doc_id: shingles(text, config.shingle_words) for doc_id, text in rows
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (i, left), (j, right) in combinations(shingle_sets.items(), 2):
        num_shared = len(left & right)
        if num_shared and 100 * num_shared >= config.min_percent * (
            len(left) + len(right) - num_shared
        ):
            components.update(
                dict.fromkeys(merged := components[i] | components[j], merged)
            )
    return [
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in shingle_sets
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(shingle_words=2, slice_size=8)]
)
def test_connected_components_match_brute_force(spark, rule):
    rng = random.Random(0)
    max_changes = 30 // rule.shingle_words
    texts = [
        replace_random_words(
            generate_text(cluster_id, 120),
            rng.randrange(max_changes),
            rng.randrange(10**6),
        )
        for cluster_id, cluster_size in enumerate([150, 20, 5, 3, 2, 2, 1, 1])
        for _ in range(cluster_size)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_numbered_words(start, start + 60) for start in range(0, 100, 5)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows), rule)
    ) == collect_sorted_tuples(brute_force_near_duplicates(rows, rule))


def test_finds_duplicate_pair_dissimilar_to_every_star_center(spark):
    config = SimilarityConfig(shingle_words=1, bands=1, band_size=1)
    prefix = make_numbered_words(0, 100)
    suffixes = (
        make_numbered_words(start, start + 40) for start in range(1000, 9000, 40)
    )
    suffix = next(
        suffix
        for suffix in suffixes
        if len(
            np.unique(
                compute_signatures(
                    compute_shingle_sets(pa.array([prefix, f"{prefix} {suffix} x"]), 1),
                    1,
                )
            )
        )
        == 1
    )
    rows = [(1, prefix), (2, f"{prefix} {suffix}"), (3, f"{prefix} {suffix} x")]
    components_df = find_near_duplicates(documents(spark, rows), config).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_tuples(components_df) == [(1, 1), (2, 2), (3, 2)]


def test_templated_pages_are_matched_without_full_bucket_comparison(spark, monkeypatch):
    # Regular pages overlap on 70 of 110 words. Each trailing page overlaps one page by exactly 80
    # percent, or one word less, and shares just enough of its rarest words to be a candidate.
    template = make_numbered_words(0, 70)
    suffix_starts = [*range(1000, 21_000, 100), 1110, 1211, 1310, 1411, 1502]
    rows = list(
        enumerate(
            f"{template} {make_numbered_words(start, start + 20)}"
            for start in suffix_starts
        )
    )
    config = SimilarityConfig(shingle_words=1, bands=20, band_size=2, slice_size=8)
    original_stars_over_buckets = near_dedup._stars_over_buckets
    hot_bucket_center_counts = []

    def spy_stars_over_buckets(unresolved_df, *args):
        hot_bucket_center_counts.append(
            unresolved_df.filter("crowded AND component != largest").count()
        )
        return original_stars_over_buckets(unresolved_df.limit(0), *args)

    monkeypatch.setattr(near_dedup, "_stars_over_buckets", spy_stars_over_buckets)
    actual = collect_sorted_tuples(find_near_duplicates(documents(spark, rows), config))
    assert actual == collect_sorted_tuples(brute_force_near_duplicates(rows, config))
    assert {doc_id for doc_id, *_, is_kept in actual if not is_kept} == {200, 202, 204}
    assert hot_bucket_center_counts == [0]


def test_hot_bucket_preserves_edges_for_all_texts_sharing_an_id(spark):
    template = make_numbered_words(0, 70)
    suffix_starts = [
        *enumerate(range(1000, 11_000, 100)),
        (500, 1110),
        (500, 1210),
        (500, 1210),
    ]
    rows = [
        (i, f"{template} {make_numbered_words(start, start + 20)}")
        for i, start in suffix_starts
    ]
    config = SimilarityConfig(shingle_words=1, bands=20, band_size=2, slice_size=4)
    dropped_df = find_near_duplicates(documents(spark, rows), config).filter("NOT kept")
    assert collect_sorted_tuples(dropped_df.select("doc_id", "component_id")) == [
        (2, 1),
        *[(500, 1)] * 3,
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, make_numbered_words(0, 100)),
        (2, make_numbered_words(0, 80)),
        (3, make_numbered_words(200, 300)),
        (4, make_numbered_words(200, 279)),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id")) == [(1,), (3,), (4,)]


def test_long_texts_are_compared_without_truncation(spark):
    same_prefix_text = (
        f"{VERY_LONG_TEXT[: len(VERY_LONG_TEXT) // 2]} {generate_text(5, 200_000)}"
    )
    rows = [
        (1, VERY_LONG_TEXT),
        (2, f"other words first {VERY_LONG_TEXT}"),
        (3, same_prefix_text),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, rows)).select("doc_id")
    ) == [(1,), (3,)]


def test_rows_sharing_an_id_form_one_node_and_null_ids_are_kept(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (9, text_b),
        (None, text_a),
        (None, None),
    ]
    rows += [(2, text_a), (7, replace_random_words(text_b, 1, 0))]
    actual_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    expected_component = [
        (2, 2, True),
        *[(5, 2, False)] * 3,
        (7, 2, False),
        (9, 2, False),
    ]
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        [*expected_component, *[(None, None, True)] * 2]
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    texts = [
        make_numbered_words(start + shift, start + shift + size)
        for start in range(0, 100 * size, 2 * size)
        for shift in (0, size // 3)
    ]
    signatures = compute_signatures(compute_shingle_sets(pa.array(texts), 1), 240)
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.03)


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    texts = [
        replace_random_words(generate_text(0, 1500), num_changes, num_changes)
        for num_changes in (0, 1, 10, 100, 1000)
    ]
    bitmaps = compute_parity_bitmaps(compute_shingle_sets(pa.array(texts), 2)).view(
        np.uint64
    )
    for (left, left_bits), (right, right_bits) in combinations(zip(texts, bitmaps), 2):
        difference = shingles(left, 2) ^ shingles(right, 2)
        assert 0 < np.bitwise_count(left_bits ^ right_bits).sum() <= len(difference)
