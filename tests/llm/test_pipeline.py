"""Tests for each pipeline stage, and for jobs run on empty tables or with broadcast joins disabled."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lendmill.llm import jobs
from lendmill.llm.tables import TABLE_SCHEMAS
from lendmill.operators import joins
from tests.llm import corpus
from tests.llm.corpus import (
    find_benchmark_hits,
    assert_same_multiset,
    simhash,
    split_on_whitespace,
)
from tests.llm.test_mixing import source_sizes, compute_expected_targets
from tests.llm.test_simhash import brute_force_components
from tests.support import new_session

JOBS = [
    jobs.benchmark_contamination,
    jobs.quality_rule_verdicts,
    jobs.quality_scores,
    jobs.source_mixture,
    jobs.repeated_bytes,
    jobs.repeated_passages,
    jobs.near_duplicate_groups,
    jobs.predicted_languages,
    jobs.token_index,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    """Return the input documents followed by each stage's output, chaining the stages through Parquet."""
    output_dir = tmp_path_factory.mktemp("stages")
    path = f"{sample_dir}/documents.parquet"
    tables = [pq.read_table(path)]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(
            spark, corpus.with_conflicting_columns(spark.read.parquet(path)), sample_dir
        )
        result.write.parquet(path := str(output_dir / name))
        tables.append(pq.read_table(path))
    assert all(table.schema.equals(tables[0].schema) for table in tables[:-1])
    return [table.to_pylist() for table in tables]


def test_quality_filter_drops_low_quality_and_preserves_clean_documents(
    stages, sample_dir
):
    retained_ids = {row["doc_id"] for row in stages[1]}
    assert_same_multiset(
        [row.values() for row in stages[1]],
        [row.values() for row in stages[0] if row["doc_id"] in retained_ids],
    )
    outcomes = Counter(
        (row["quality"], row["toxic"], row["doc_id"] in retained_ids)
        for row in corpus.read_rows(sample_dir, "labels")
    )
    assert outcomes[0, 0, False] > 20 * outcomes[0, 0, True]
    assert outcomes[1, 0, True] > 50 * outcomes[1, 0, False]


def test_deduplication_keeps_lowest_id_per_cluster(stages):
    canonical_ids = set(
        brute_force_components(
            {row["doc_id"]: simhash(row["text"]) for row in stages[1]}
        ).values()
    )
    assert len(canonical_ids) < len(stages[1])
    assert_same_multiset(
        [row.values() for row in stages[2]],
        [row.values() for row in stages[1] if row["doc_id"] in canonical_ids],
    )


def test_decontamination_drops_documents_or_removes_matched_spans(stages, sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in corpus.read_rows(sample_dir, "benchmark")
    ]
    output_by_id = {row["doc_id"]: row for row in stages[3]}
    assert len(output_by_id) < len(stages[2])
    for row in stages[2]:
        n_words, hits, _ = find_benchmark_hits(row["text"], items)
        if not hits:
            assert output_by_id[row["doc_id"]] == row
        elif 20 * len(hits) >= n_words:
            assert row["doc_id"] not in output_by_id
        else:
            cleaned = output_by_id[row["doc_id"]]
            assert (
                len(corpus.split_normalised_words(cleaned["text"])),
                cleaned["n_chars"],
            ) == (n_words - len(hits), len(cleaned["text"]))


def test_mixing_meets_source_targets(stages):
    assert dict(source_sizes(stages[4])) == pytest.approx(
        compute_expected_targets(source_sizes(stages[3])), abs=0.5001
    )
    input_words = {
        row["doc_id"]: set(split_on_whitespace(row["text"])) for row in stages[3]
    }
    assert all(
        set(split_on_whitespace(row["text"])) <= input_words[row["doc_id"]]
        for row in stages[4]
    )


def test_all_mixed_rows_are_tokenized_and_end_to_end_run_matches(
    spark, stages, sample_dir, tmp_path
):
    assert Counter(row["doc_id"] for row in stages[5]) == Counter(
        row["doc_id"] for row in stages[4]
    )
    assert_same_multiset(
        corpus_pipeline.run(spark, sample_dir, str(tmp_path / "tokens")).collect(),
        [row.values() for row in stages[5]],
    )
    assert list((tmp_path / "tokens").glob("*.tokens"))


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for table in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(lambda job: job(spark.newSession(), str(tmp_path)).collect(), JOBS)
        )
    assert results == [[]] * len(JOBS)


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mixture,
        jobs.repeated_bytes,
        jobs.repeated_passages,
        jobs.near_duplicate_groups,
    ],
)
def test_results_match_with_broadcast_joins_disabled(
    spark, small_sample_dir, monkeypatch, job
):
    expected = sorted(job(spark, small_sample_dir).collect())
    monkeypatch.setattr(joins, "size_in_bytes", lambda df: 2**40)
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    assert sorted(job(session, small_sample_dir).collect()) == expected
