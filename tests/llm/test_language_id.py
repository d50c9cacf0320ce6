import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lendmill.llm import jobs
from lendmill.llm.language_id import identify_languages, train_language_filters
from tests.llm import corpus
from tests.llm.corpus import document, make_documents_df


def make_synthetic_text(language_seed, seed, n_words):
    """Generate text in a synthetic language defined by eight random syllables."""
    syllable_rng = random.Random(language_seed)
    syllables = [
        "".join(syllable_rng.choices("abdegiklmnoprstuжщ漢", k=3)) for _ in range(8)
    ]
    word_rng = random.Random(seed)
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        document(0, make_synthetic_text(i % 70, i, 200), lang=f"l{i % 70}")
        for i in range(210)
    ]
    return make_documents_df(
        spark,
        [
            *rows,
            *corpus.make_edge_case_documents(),
            document(1, "12 34", lang="digits"),
        ],
    )


def test_job_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in corpus.read_rows(sample_dir, "documents")
    }
    result = jobs.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        key: crc32(str(key).encode()) % 4 == 2 for key in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in result if row.held_out]
        )
        >= 0.98
    )


def test_classifies_seventy_languages(spark, examples):
    filters = train_language_filters(corpus.with_conflicting_columns(examples))
    assert sorted(filters.languages) == sorted(["en", *(f"l{i}" for i in range(70))])
    rows = [
        document(i, make_synthetic_text(i, -i - 1_000, 12).upper(), lang="wrong")
        for i in range(70)
    ]
    result = identify_languages(make_documents_df(spark, rows), filters).collect()
    assert all(row.lang_pred == f"l{row.doc_id}" and row.score > 0.6 for row in result)


def test_scores_correct_for_false_positives_in_undersized_filters(spark, examples):
    filters = train_language_filters(examples, max_filter_bytes=9 * 256)
    assert filters.slots.nbytes <= 9 * 256
    unseen_hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    hit_rates = filters.hits(
        filters.containing(unseen_hashes), np.array([0, len(unseen_hashes)])
    )[0] / len(unseen_hashes)
    assert hit_rates.min() > 0.1
    assert hit_rates == pytest.approx(filters.false_positive_rates(), abs=0.01)
    unknown_text = "".join(
        map(chr, random.Random(0).choices(range(0xAC00, 0xD700), k=20_000))
    )
    rows = [document(0, unknown_text), document(1, make_synthetic_text(5, 0, 300))]
    unknown, known = (
        identify_languages(make_documents_df(spark, rows), filters)
        .orderBy("doc_id")
        .collect()
    )
    assert known.lang_pred == "l5"
    assert unknown.score < 0.2 < known.score


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, examples):
    rows = [
        *corpus.make_edge_case_documents(),
        document(1, "1 + ́ ²"),
        document(
            2,
            f"{make_synthetic_text(1, 0, 60_000)} {make_synthetic_text(2, 0, 90_000)}",
        ),
    ]
    documents = corpus.with_conflicting_columns(
        make_documents_df(spark, rows)
    ).withColumn("score", lit("replaced"))
    result = identify_languages(documents, train_language_filters(examples)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert [row.lang_pred for row in result if row.doc_id == 2] == ["l2"]
    corpus.assert_conflicting_columns_preserved(result)


def test_predicts_undetermined_without_labelled_examples(spark, examples):
    result = identify_languages(
        examples,
        train_language_filters(examples.withColumn("lang", lit(None).cast("string"))),
    )
    assert result.select("lang_pred", "score").distinct().collect() == [("und", 0.0)]
