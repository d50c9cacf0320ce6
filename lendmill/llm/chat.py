"""Format conversations as training sequences, with a loss mask aligned to turns by character offsets.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each marker is one token. Roles and texts are
escaped by doubling backslashes and inserting one into every ``<|``, so content cannot be mistaken for a marker.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from lendmill.llm import columns
from lendmill.llm.offset_codecs import Codec, broadcast_codec
from lendmill.llm.texts import struct_array, text_udf
from lendmill.operators.joins import broadcast_if_small
from lendmill.operators.ordering import with_exclusive_prefix_sum
from lendmill.sources.workspace import pin

START, SEPARATOR, END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
MAX_PART_CHARS = 2**20

_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def escape(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation back into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def overlap_mask(
    token_spans: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return whether each token span overlaps any of the given sorted, disjoint spans, using binary search."""
    non_empty = starts < stops
    span_indices = np.searchsorted(stops[non_empty], token_spans[:, 0], side="right")
    return (
        np.append(starts[non_empty], np.iinfo(np.int64).max)[span_indices]
        < token_spans[:, 1]
    )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_file: str,
    loss_roles: Collection[str] = ("assistant",),
    learn_end_marker: bool = False,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``) and tokenize it in a single pass.

    Returns ``conv_id``, ``part``, ``is_whole``, ``text``, ``token_ids`` and ``loss_mask``, which is true for the
    content tokens of ``loss_roles``. Conversations longer than ``max_part_chars`` are split at turn boundaries so
    they can be spread across tasks; concatenating the parts in ``part`` order reproduces the conversation exactly.
    ``tokenizer_file`` is a JSON tokenizer definition or, for speed, a ``.tiktoken`` ranks file.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    get_codec = broadcast_codec(turns_df.sparkSession, tokenizer_file, MARKERS)

    def encode_once(texts: pa.Array, layouts: pa.Array) -> pa.Array:
        ids, masks = [], []
        for text, layout in zip(texts.to_pylist(), layouts, strict=True):
            n_chars, n_loss_chars = (
                field.to_numpy().astype(np.int64) for field in layout.values.flatten()
            )
            stops = np.cumsum(n_chars) - (0 if learn_end_marker else len(END))
            token_ids, token_spans = get_codec().encode(text)
            ids.append(token_ids)
            masks.append(overlap_mask(token_spans, stops - n_loss_chars, stops))
        return struct_array(token_ids=pa.array(ids), loss_mask=pa.array(masks))

    role = columns.text_or_empty("role")
    text = columns.text_or_empty()
    rendered = concat(lit(START), escape(role), lit(SEPARATOR), escape(text), lit(END))
    n_loss_chars = when(
        role.isin(*loss_roles), length(escape(text)) + len(END) * learn_end_marker
    ).otherwise(0)
    rendered_df = turns_df.select(
        "conv_id",
        struct(isnull("turn"), "turn", role).alias("order"),
        rendered.alias("piece"),
        length(rendered).alias("n_chars"),
        n_loss_chars.alias("n_learned"),
    )
    sorted_turns = sort_array(
        collect_list(
            struct("order", "piece", struct("n_chars", "n_learned").alias("layout"))
        )
    )
    parts_df = (
        _assign_parts(rendered_df, max_part_chars)
        .groupBy("conv_id", "part", "is_whole")
        .agg(sorted_turns.alias("turns"))
    )
    encoded = text_udf(encode_once, "token_ids array<int>, loss_mask array<boolean>")(
        "text", col("turns.layout")
    )
    return columns.add_struct_fields(
        parts_df.withColumn("text", array_join("turns.piece", "")), encoded
    ).drop("turns")


def audit_conversations(formatted_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode formatted conversations using only their token ids and masks, and compute counts and checksums.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by the mask; ``formatted_chars`` and ``n_tokens``.
    Only split conversations are shuffled, and their parts are hashed incrementally. The input is scanned twice.
    """
    get_codec = broadcast_codec(formatted_df.sparkSession, tokenizer_file, MARKERS)

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch[0].to_pylist(), batch[1], batch[2], strict=True)
            for batch in batches
        )
        digests = []
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            digests.append({"conv_id": conv_id} | _digest(parts, get_codec()))
            if len(digests) == 1_000:
                yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)
                digests = []
        yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)

    schema = ", ".join(
        f"{field.name} {'string' if field.type == pa.string() else 'bigint'}"
        for field in _DIGEST_SCHEMA
    )
    split_df = (
        formatted_df.filter(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_df, split_df = (
        df.select(col("conv_id").cast("bigint"), "token_ids", "loss_mask").mapInArrow(
            digest_conversations, schema
        )
        for df in (formatted_df.filter("is_whole"), split_df)
    )
    return unsplit_df.unionByName(split_df)


def _assign_parts(turns_df: DataFrame, max_part_chars: int) -> DataFrame:
    """Add ``part`` and ``is_whole``. The prefix sum is computed only for oversized conversations."""
    sizes_df = turns_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("n_chars").alias("size")
    )
    oversized_df = pin(sizes_df.filter(col("size") > max_part_chars).select("long_id"))
    unsplit_columns = {"part": lit(0).cast("bigint"), "is_whole": lit(True)}
    if oversized_df.isEmpty():
        return turns_df.withColumns(unsplit_columns)
    oversized_df = broadcast_if_small(oversized_df)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    to_split_df = turns_df.join(oversized_df, join_condition, "left_semi").withColumn(
        "conversation", struct("conv_id")
    )
    offsets_df = with_exclusive_prefix_sum(
        to_split_df, "before", "n_chars", ["order", "piece"], ["conversation"]
    )
    split_df = offsets_df.withColumns(
        {
            "part": columns.integer_divide(col("before"), max_part_chars),
            "is_whole": lit(False),
        }
    )
    unsplit_df = turns_df.join(oversized_df, join_condition, "left_anti").withColumns(
        unsplit_columns
    )
    return unsplit_df.unionByName(split_df.drop("conversation", "before"))


def _digest(parts: Iterable[tuple], codec: Codec) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0)
    for _, token_ids, loss_mask in parts:
        ids = token_ids.values.to_numpy()
        text = codec.decode(ids)
        loss_text = unescape(codec.decode(ids[np.asarray(loss_mask.values)]))
        turns = parse_turns(text)
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, values in zip(counts, (turns, loss_text, text, ids), strict=True):
            counts[name] += len(values)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
