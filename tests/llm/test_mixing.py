from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from lendmill.llm import jobs
from lendmill.llm.mixing import permute_index, plan_mixture
from lendmill.operators import joins
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_documents_df,
    assert_same_multiset,
    split_on_whitespace,
)
from tests.support import new_session


def source_sizes(rows):
    sizes = defaultdict(int)
    for row in rows:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    return sizes


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in weights
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(usage, rows):
    sizes = source_sizes(rows)
    targets = compute_expected_targets(sizes)
    sampled_words = Counter()
    assert_same_multiset(
        [row[:2] for row in usage],
        [(row["doc_id"], len(split_on_whitespace(row["text"]))) for row in rows],
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= min(np.ceil(epochs), 3) * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def numbered_text(doc_id, n_words):
    return " ".join(f"{doc_id}.{i}" for i in range(n_words))


def test_job_meets_targets_and_is_deterministic(spark, sample_dir):
    usage = jobs.source_mixture(spark, sample_dir).collect()
    rows = corpus.read_rows(sample_dir, "documents")
    assert_meets_targets(usage, rows)
    assert_same_multiset(
        plan_mixture(make_documents_df(spark, rows[::-1], 5), jobs.SOURCE_WEIGHTS)
        .usage()
        .collect(),
        usage,
    )


def test_handles_edge_cases_and_sources_at_epoch_cap(spark):
    sizes = {
        "": 40,
        "Z": 3,
        "a": 0,
        "big": 20_000,
        "é": 900,
        "\U0001f600": 7,
        "￿": 2_500,
    }
    rows = [
        document(i, numbered_text(i, size), source=name)
        for i, (name, size) in enumerate(sizes.items())
    ]
    rows += corpus.make_edge_case_documents()
    documents = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    mixture = plan_mixture(documents, [5, 2, 1], block_words=16, shard_blocks=100)
    usage = mixture.usage().collect()
    assert_meets_targets(usage, rows)
    mixed = mixture.documents(documents).collect()
    word_count_diffs = Counter()
    for row in usage:
        word_count_diffs[row.doc_id] += row.taken
    for row in mixed:
        word_count_diffs[row.doc_id] -= len(split_on_whitespace(row.text))
    assert set(word_count_diffs.values()) == {0}
    assert [row.text for row in mixed if row.source == "Z"] == [rows[1]["text"]] * 3
    corpus.assert_conflicting_columns_preserved(mixed)


def test_documents_are_shuffled_once_unless_plan_is_broadcast(
    spark, small_sample_dir, monkeypatch, capsys
):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    documents = session.read.parquet(f"{small_sample_dir}/documents.parquet")
    mixture = plan_mixture(documents, jobs.SOURCE_WEIGHTS)
    broadcast_df = mixture.documents(documents)
    monkeypatch.setattr(joins, "size_in_bytes", lambda df: 2**40)
    shuffled_df = mixture.documents(documents)
    for mixed, expected_exchanges in ((broadcast_df, 0), (shuffled_df, 2)):
        mixed.explain()
        assert (
            capsys.readouterr().out.count("Exchange hashpartitioning")
            == expected_exchanges
        )
    assert_same_multiset(broadcast_df.collect(), shuffled_df.collect())


def test_blocks_are_full_sampled_without_replacement_and_sharded_multinomially(spark):
    rows = [
        document(i, numbered_text(i, 30 + i % 50), source="abc"[i % 3])
        for i in range(900)
    ]
    documents = make_documents_df(spark, rows)
    mixture = plan_mixture(
        documents, {"a": 3, "b": 1}, total_share=0.4, block_words=8, shard_blocks=50
    )
    blocks = mixture.blocks(documents).collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert set(word_counts.values()) == {1}
    assert all(len(block.text.split()) == block.n_words for block in blocks)
    assert sum(block.n_words != 8 for block in blocks) <= 2
    assert {block.source for block in blocks} == {"a", "b"}
    per_shard = np.array(
        list(Counter(block.shard for block in blocks if block.source == "b").values())
    )
    assert per_shard.mean() == pytest.approx(50 / 4, rel=0.05)
    assert per_shard.var() == pytest.approx(50 * 3 / 16, rel=0.6)


def test_permute_index_gives_uncorrelated_permutations_per_key(spark):
    cases = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 1_000) for key in (0, 1)],
        "size long, key long",
    )
    permuted = transform(
        sequence(lit(0), col("size") - 1),
        lambda i: permute_index(i, col("size"), col("key")),
    )
    permutations = {
        (row.size, row.key): row.images
        for row in cases.withColumn("images", permuted).collect()
    }
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert (
        abs(
            np.corrcoef([range(1_000), permutations[1_000, 0], permutations[1_000, 1]])
            - np.eye(3)
        ).max()
        < 0.1
    )
