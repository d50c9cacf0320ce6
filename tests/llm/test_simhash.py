import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendmill.llm import jobs
from lendmill.llm.components import connected_components
from lendmill.llm.simhash import (
    add_fingerprints,
    block_masks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_documents_df,
    random_words,
    assert_same_multiset,
    simhash,
    smallest_reachable,
    join_word_runs,
)


def brute_force_components(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return smallest_reachable(fingerprints, edges)


def test_job_matches_brute_force_on_sample(spark, small_sample_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in corpus.read_rows(small_sample_dir, "documents")
    }
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_multiset(
        jobs.near_duplicate_groups(spark, small_sample_dir).collect(), expected
    )


def test_fingerprints_match_reference_for_edge_cases_and_long_text(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        document(1, join_word_runs(random_words(1, 30_000))),
        document(2, "one Two three four"),
    ]
    result = add_fingerprints(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_multiset(
        [(row.doc_id, row.fingerprint % 2**64) for row in result],
        [(row["doc_id"], simhash(row["text"])) for row in rows],
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_small_tile_size_keeps_chains_and_dense_clusters_connected(spark):
    rng, fingerprints = random.Random(7), [0, 7, 2**64 - 1, 2**63 - 1]

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(12):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.choice([0, 2, 3, 3, 3, 4]))
            )
    fingerprints += [
        flip_random_bits(fingerprints[4], rng.randint(1, 4)) for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    grouped_df = group_near_duplicates(
        spark.createDataFrame(signed_rows, "doc_id long, fingerprint long"), tile_size=4
    )
    assert dict(
        grouped_df.select("doc_id", "component_id").collect()
    ) == brute_force_components(dict(enumerate(fingerprints)))


@given(
    st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 10**4, 10**7, 10**10])
)
def test_any_three_bits_are_excluded_by_at_least_one_mask(bits, n_cells):
    masks = block_masks(n_cells, 3)
    assert len(masks) <= 20
    assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(300, 600)),
        (700, 700),
        (900, 300),
    ]
    roots_df = connected_components(
        spark.createDataFrame([*edges, (None, 701)], "a long, b long")
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert_same_multiset(
        roots_df.collect(),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_edge_case_ids(spark):
    words = random_words("near", 4_000)
    rows = [
        *corpus.make_edge_case_documents(),
        document(7, join_word_runs(words)),
        document(3, join_word_runs(words, ["more"])),
    ]
    result = drop_near_duplicates(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )
    root_indices = set(
        brute_force_components(
            {i: simhash(row["text"]) for i, row in enumerate(sorted_rows)}
        ).values()
    )
    assert_same_multiset(
        [row[:2] for row in result],
        [(sorted_rows[i]["doc_id"], sorted_rows[i]["text"]) for i in root_indices],
    )
    assert {3, 7} & {row.doc_id for row in result} == {3}
    corpus.assert_conflicting_columns_preserved(result)


def test_rejects_out_of_range_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        group_near_duplicates(
            spark.createDataFrame([], "doc_id long, fingerprint long"), radius=40
        )
