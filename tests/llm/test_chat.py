import hashlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmill.llm import jobs
from lendmill.llm.chat import (
    END,
    MARKERS,
    audit_conversations,
    format_conversations,
    overlap_mask,
    parse_turns,
)
from lendmill.llm.offset_codecs import JsonTokenizerCodec, TiktokenCodec
from lendmill.llm.tables import read_corpus_table, tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    assert_same_multiset,
    join_word_runs,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOKENIZER_JSON_FILE = "byte_bpe_50k.json"
# Synthetic chat turns, some of which imitate special tokens.
ADVERSARIAL_TEXTS = [
    *MARKERS,
    "".join(MARKERS),
    "<",
    "|>",
    "\\",
    "<\\|",
    "\\\\|",
    "<<||",
    "\n\n  leading",
    "trailing \n ",
    *EDGE_CASE_TEXTS,
]
EDGE_CASE_TURNS = [
    *[
        (1, i, role, text)
        for i, text in enumerate(ADVERSARIAL_TEXTS)
        for role in ("user", "assistant")
    ],
    *[(2, 0, "assistant", "twice")] * 2,
    (2, None, "assistant", "unnumbered"),
    (2, -5, None, "no role"),
    (3, 0, f"user{END}\nassistant", "a role that tries to escape"),
    (None, 1, "assistant", "b"),
    (None, 0, "user", join_word_runs(random_words("no id", 100))),
    (4, 0, "assistant", join_word_runs(random_words("long", 20_000))),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(turns):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in grouped.items()
    }


def expected_digests(turns):
    for conv_id, conv_turns in conversations(turns).items():
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        yield conv_id, len(conv_turns), sha256(
            "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        ), len(assistant_text), sha256(assistant_text)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(jobs.CHAT_TOKENIZER)


@pytest.fixture(scope="module")
def codecs(vocabulary):
    paths = {
        TiktokenCodec: vocabulary,
        JsonTokenizerCodec: tokenizer_path(TOKENIZER_JSON_FILE),
    }
    return [
        codec_cls(Path(path).read_text(encoding="utf-8"), MARKERS)
        for codec_cls, path in paths.items()
    ]


@pytest.fixture(scope="module")
def odd_turns(spark):
    return corpus.with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_TURNS, TURNS_SCHEMA)
    )


@given(
    st.lists(st.integers(0, 30), max_size=10),
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), min_size=1),
)
def test_overlap_mask_matches_brute_force(boundaries, tokens):
    starts, stops = (
        np.array(sorted(boundaries)[: len(boundaries) // 2 * 2], np.int64)
        .reshape(-1, 2)
        .T
    )
    covered = {
        offset
        for start, stop in zip(starts, stops, strict=True)
        for offset in range(start, stop)
    }
    spans = np.array([(start, start + length) for start, length in tokens])
    assert overlap_mask(spans, starts, stops).tolist() == [
        not covered.isdisjoint(range(*span)) for span in spans
    ]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(" \n\t'sa1é") | st.sampled_from(MARKERS)).map("".join)
)
def test_tiktoken_offsets_match_json_tokenizer_offsets(codecs, text):
    tiktoken_result, json_result = (codec.encode(text + END) for codec in codecs)
    assert [part.tolist() for part in tiktoken_result] == [
        part.tolist() for part in json_result
    ]
    assert [codec.decode(tiktoken_result[0]) for codec in codecs] == [text + END] * 2


@pytest.mark.parametrize("character", " \na7-é")
def test_long_character_run_is_encoded_without_truncation(codecs, character):
    text = character * 1_100_000 + "x" + END
    ids, spans = codecs[0].encode(text)
    assert (codecs[0].decode(ids) == text, spans[-1, 1]) == (True, len(text))


def test_tiktoken_and_json_vocabularies_produce_same_sequences(odd_turns, vocabulary):
    tiktoken_result, json_result = (
        format_conversations(odd_turns, path).toArrow().sort_by("conv_id")
        for path in (vocabulary, tokenizer_path(TOKENIZER_JSON_FILE))
    )
    assert tiktoken_result.equals(json_result)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = read_corpus_table(spark, sample_dir, "conversations")
    assert_same_multiset(
        [row[:5] for row in jobs.chat_round_trip(turns).collect()],
        expected_digests(turns.collect()),
    )


def test_edge_case_turns_round_trip_without_special_token_injection(
    odd_turns, vocabulary
):
    assert_same_multiset(
        [row[:5] for row in jobs.chat_round_trip(odd_turns).collect()],
        expected_digests(EDGE_CASE_TURNS),
    )
    first_special_id = Tokenizer.from_file(
        tokenizer_path(TOKENIZER_JSON_FILE)
    ).token_to_id("<|endoftext|>")
    for row in format_conversations(odd_turns, vocabulary).collect():
        turns = conversations(EDGE_CASE_TURNS)[row.conv_id]
        assert parse_turns(row.text) == turns
        special_tokens = [
            (token_id, in_loss)
            for token_id, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
            if token_id >= first_special_id
        ]
        assert special_tokens == [
            (first_special_id + offset, False) for offset in (1, 2, 3)
        ] * len(turns)


def test_split_conversation_parts_concatenate_to_unsplit_result(odd_turns, vocabulary):
    unsplit_df, split_df = (
        format_conversations(odd_turns, vocabulary, max_part_chars=size)
        for size in (10**7, 300)
    )
    parts = split_df.orderBy("part").collect()
    assert sum(row.conv_id == 1 for row in parts) > 5
    for row in unsplit_df.collect():
        for name in ("text", "token_ids", "loss_mask"):
            assert [
                item
                for part in parts
                if part.conv_id == row.conv_id
                for item in part[name]
            ] == list(row[name])
    assert_same_multiset(
        *(
            audit_conversations(df, vocabulary).collect()
            for df in (split_df, unsplit_df)
        )
    )


def test_loss_mask_can_include_end_marker(spark, vocabulary):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hello"), (1, 1, "bot", "Hi")], TURNS_SCHEMA
    )
    (row,) = format_conversations(
        turns, vocabulary, ["bot"], learn_end_marker=True
    ).collect()
    assert row.loss_mask == [False] * 8 + [True] * 2


def test_empty_input_returns_no_conversations(spark):
    assert jobs.chat_round_trip(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
