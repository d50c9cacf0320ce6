import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmill.llm import elias_fano, jobs
from lendmill.llm.tables import tokenizer_path
from lendmill.llm.token_files import TokenFile, read_tokens, write_tokens
from lendmill.llm.tokenizing import WordEncoder
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_documents_df,
    random_words,
    assert_same_multiset,
    join_word_runs,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(jobs.DOCUMENT_TOKENIZER))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.one_of(st.integers(0, 50), st.integers(0, 10**6), st.integers(0, 2**64 - 1)),
        max_size=700,
    )
)
def test_elias_fano_round_trip(values):
    encoded = elias_fano.from_bytes(
        elias_fano.encode(np.array(sorted(values), np.uint64)).to_bytes()
    )
    assert (
        encoded.values_at(np.arange(len(values))[::-1]).tolist() == sorted(values)[::-1]
    )
    with pytest.raises(IndexError):
        encoded.values_at([len(values)])


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = np.cumsum(
        np.random.default_rng(0).geometric(1 / 1_000, 100_000)
        * (np.arange(100_000) % 7 > 0)
    )
    offsets[60_000:] += 10**7
    encoded = elias_fano.encode(offsets)
    assert np.array_equal(encoded.values_at(np.arange(len(offsets))), offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.2 + np.log2(
        offsets[-1] / len(offsets)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.one_of(
                st.sampled_from(" \t\n\r\x0b\x0c\x1c\x85\xa0aΣ'sİ1.́"),
                st.characters(codec="utf-8"),
            )
        )
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, texts):
    encoder = WordEncoder(tokenizer, max_memo_bytes=200)
    for batch in (texts, texts[::-1], corpus.EDGE_CASE_TEXTS[:11], texts):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
        ] == [encode_token_ids(tokenizer, text) for text in batch]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")))


def test_job_matches_direct_tokenization_on_sample(spark, small_sample_dir, tokenizer):
    rows = sorted(
        corpus.read_rows(small_sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    token_arrays = [
        np.array([*encode_token_ids(tokenizer, row["text"]), 2], "<u4") for row in rows
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for row, token_ids, start in zip(rows, token_arrays, starts, strict=False)
    ]
    assert_same_multiset(jobs.token_index(spark, small_sample_dir).collect(), expected)


@pytest.mark.parametrize(
    ("name", "word_by_word", "end_id"),
    [(jobs.DOCUMENT_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, name, word_by_word, end_id
):
    rows = [
        *corpus.make_edge_case_documents(),
        document(5, join_word_runs(random_words(5, 50_000))),
    ]
    output_dir = tmp_path / "token files"
    tokenizer_file = tokenizer_path(name)
    documents = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    write_tokens(
        documents,
        str(output_dir),
        tokenizer_file,
        end_id,
        word_by_word,
        file_tokens=300,
    )
    files = sorted(output_dir.glob("*.tokens"))
    assert len(files) > 4
    (output_dir / "part-00000000-000000-abandoned.tokens").write_bytes(
        b"left by a failed attempt"
    )
    stored_rows = read_tokens(spark, str(output_dir)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert_same_multiset(
        [(row.doc_id, *row.ids) for row in stored_rows],
        [
            (row["doc_id"], *encode_token_ids(tokenizer, row["text"]), end_id)
            for row in rows
        ],
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row["doc_id"] for row in rows),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    with TokenFile(str(files[-1])) as last_file:
        assert last_file.tokens(len(last_file) - 1).tolist() == stored_rows[-1].ids
    with pytest.raises(ValueError, match="no complete token file"):
        TokenFile(str(output_dir / "part-00000000-000000-abandoned.tokens"))
    with pytest.raises(FileExistsError):
        write_tokens(documents, str(output_dir), tokenizer_file, end_id)
