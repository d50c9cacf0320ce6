"""Tokenizers that return character offsets for each token and decode token ids back to the original text."""

import base64
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from lendmill.llm.tokenizing import load_tokenizer, cache_per_worker

# Splits text into the pre-tokens within which byte-level BPE merges. Whitespace is matched 2**16 characters at a
# time because the regex engine keeps a state per character before a lookahead and would overflow on a longer run.
PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s"""


class JsonTokenizerCodec:
    """Codec for any tokenizer defined in a JSON file, with ``special_tokens`` added to its vocabulary."""

    def __init__(self, definition: str, special_tokens: Sequence[str]):
        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.add_special_tokens(list(special_tokens))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the start and end offsets of the characters that each token's bytes overlap."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(
            -1, 2
        )
        return np.array(encoding.ids, np.int32), spans

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class TiktokenCodec:
    """Codec for a byte-level vocabulary given as BPE ranks; several times faster than ``JsonTokenizerCodec``.

    The tokens concatenate to the original text, so offsets are cumulative sums of token lengths. The id after the
    last rank is reserved for the end-of-text token, and the special tokens follow it.
    """

    def __init__(self, definition: str, special_tokens: Sequence[str]):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, definition.splitlines())
        }
        special_ids = {
            token: token_id
            for token_id, token in enumerate(special_tokens, max(ranks.values()) + 2)
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        vocab = ranks | {
            token.encode(): token_id for token, token_id in special_ids.items()
        }
        ids = list(vocab.values())
        continuation_bytes = bytes(range(0x80, 0xC0))
        self._n_begun, self._n_touched = np.zeros((2, self._encoding.n_vocab), np.int64)
        self._n_begun[ids] = [
            len(token.translate(None, continuation_bytes)) for token in vocab
        ]
        self._n_touched[ids] = self._n_begun[ids] + [
            token[0] in continuation_bytes for token in vocab
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        end_offsets = np.cumsum(self._n_begun[ids])
        return ids, np.column_stack([end_offsets - self._n_touched[ids], end_offsets])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


Codec = JsonTokenizerCodec | TiktokenCodec


def broadcast_codec(
    spark: SparkSession, vocabulary_file: str, special_tokens: Sequence[str]
) -> Callable[[], Codec]:
    """Return a codec loader for use in tasks. ``.tiktoken`` files are read as BPE ranks, all others as JSON."""
    codec_cls = (
        TiktokenCodec if vocabulary_file.endswith(".tiktoken") else JsonTokenizerCodec
    )
    return cache_per_worker(
        spark, vocabulary_file, lambda definition: codec_cls(definition, special_tokens)
    )
