"""Feature extraction for the quality classifier's two views of a document: content and page metadata.

A view is a struct of ``slots`` (indices of the active binary features) and ``numbers`` (dense numeric features).
A text's terms are its words plus the stems that occur more than once in it. Stems group word forms that are
individually too rare to learn from the labels.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    rtrim,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from lendmill.llm import columns
from lendmill.llm.columns import ALNUM_WORD_PATTERN, share
from lendmill.llm.texts import (
    Texts,
    Words,
    count_flags_per_run,
    lists_from_parent_indices,
    offsets_to_parent_indices,
    struct_array,
    text_udf,
)

VIEW_TYPE = pa.struct(
    {"slots": pa.list_(pa.int32()), "numbers": pa.list_(pa.float32())}
)
METADATA_SLOTS = 128
STEM_CHARS = 5
# Minimum G statistic for selecting a term; about one in 100,000 terms reaches it by chance.
MIN_G_STATISTIC = 20

_CHARACTER_CLASSES = (r"[A-Z]", r"[0-9]", r"[.,;:]", r"[!?]", r"[#*$%&|<>]")

# Maps each informative term to the (label, value) classes it is associated with.
Vocabulary = Mapping[str, Collection[tuple[str, int]]]


class _TermCounts(NamedTuple):
    """Term frequencies for each text in a batch, ordered by text. ``codes`` are indices into ``spelled``."""

    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    is_word: np.ndarray
    spelled: pa.Array


def content_view(vocabulary: Vocabulary) -> Column:
    """Build content features from ``text``: vocabulary terms, lexical diversity and character class frequencies.

    Terms associated with the same class are also counted together and normalised by text length.
    """
    vocab_terms = pa.array(list(vocabulary), pa.large_string())
    classes = sorted(
        {
            class_key
            for term_classes in vocabulary.values()
            for class_key in term_classes
        }
    )
    class_masks = [
        np.array([class_key in term_classes for term_classes in vocabulary.values()])
        for class_key in classes
    ]

    def extract_content_features(texts: pa.Array) -> pa.Array:
        cased = Texts(texts)
        batch = Texts(texts, lower_ascii=True)
        words = batch.words(ALNUM_WORD_PATTERN)
        terms = _count_terms(batch, words)
        slots = (
            pc.index_in(terms.spelled, vocab_terms)
            .fill_null(-1)
            .to_numpy()[terms.codes]
        )
        text_indices, counts, slots = (
            values[slots >= 0] for values in (terms.owners, terms.counts, slots)
        )
        n_words = np.maximum(np.diff(words.offsets), 1)
        n_distinct = np.bincount(terms.owners[terms.is_word], minlength=len(texts))
        dense_features = [
            n_distinct / n_words,
            np.log1p(n_distinct) / np.log1p(n_words),
        ]
        for byte_mask in (words.is_word_byte, *map(cased.matching, _CHARACTER_CLASSES)):
            dense_features.append(
                np.log1p(count_flags_per_run(byte_mask, batch.offsets) / n_words)
            )
        for class_mask in class_masks:
            dense_features.append(
                np.log1p(np.bincount(text_indices, class_mask[slots], len(texts)))
            )
            dense_features.append(
                np.sqrt(
                    np.bincount(text_indices, class_mask[slots] * counts, len(texts))
                    / n_words
                )
            )
        return struct_array(
            slots=lists_from_parent_indices(slots, text_indices, len(texts)),
            numbers=pa.array(
                np.column_stack(dense_features).tolist(), pa.list_(pa.float32())
            ),
        )

    return text_udf(extract_content_features, "slots array<int>, numbers array<float>")(
        col("text")
    )


def extract_terms(text: Column) -> Column:
    """Return a text's distinct terms; null text has none. A trailing hyphen distinguishes stems from words."""

    def list_terms(texts: pa.Array) -> pa.Array:
        batch = Texts(texts, lower_ascii=True)
        terms = _count_terms(batch, batch.words(ALNUM_WORD_PATTERN))
        return lists_from_parent_indices(
            terms.spelled.cast(pa.string()).take(terms.codes), terms.owners, len(texts)
        )

    return text_udf(list_terms, "array<string>")(text)


def metadata_view(category_cols: Sequence[str]) -> Column:
    """Build metadata features from ``category_cols`` (such as source), size and layout, independent of the words."""

    def extract_layout_features(lines: Column) -> Column:
        n_chars = length(columns.text_or_empty())
        n_lines = F.size(lines)
        max_line_length = coalesce(
            array_max(transform(lines, lambda line: length(line))), lit(0)
        )
        n_dup_lines = n_lines - F.size(array_distinct(lines))
        n_table_lines = F.size(
            F.filter(lines, lambda line: line.contains(" | ") | line.contains("\t"))
        )
        n_sentence_lines = F.size(
            F.filter(lines, lambda line: rtrim(line).endswith("."))
        )
        log_sizes = [log1p(size) for size in (n_chars, n_lines, max_line_length)]
        return array(
            *log_sizes,
            *[
                share(count, n_lines)
                for count in (n_dup_lines, n_table_lines, n_sentence_lines)
            ],
        )

    slots = array(
        *[pmod(xxhash64(lit(name), name), METADATA_SLOTS) for name in category_cols]
    )
    dense_features = columns.bind(
        columns.non_blank_lines(columns.text_or_empty()), extract_layout_features
    )
    return struct(
        slots.cast("array<int>").alias("slots"),
        dense_features.cast("array<float>").alias("numbers"),
    )


def select_informative_terms(
    labelled: DataFrame, label_cols: Sequence[str], terms_per_label: int
) -> Vocabulary:
    """Select the terms whose presence in ``text`` best predicts each binary label, ranked by G statistic."""
    classes = [(label, value) for label in label_cols for value in (0, 1)]
    count_aggs = [
        count_if(col(label) == value).alias(f"{label}_{value}")
        for label, value in classes
    ]
    totals = labelled.agg(*count_aggs).first()
    doc_terms = labelled.select(*label_cols, extract_terms(col("text")).alias("terms"))
    by_term = (
        doc_terms.select(*label_cols, explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
    )
    associations = []
    for label in label_cols:
        count_cols = f"{label}_0", f"{label}_1"
        doc_freqs = [col(name) for name in count_cols]
        class_sizes = [totals[name] for name in count_cols]
        value = (
            (doc_freqs[1] * class_sizes[0] > doc_freqs[0] * class_sizes[1])
            .cast("int")
            .alias("value")
        )
        associations.append(
            struct(
                lit(label).alias("label"),
                value,
                _g_statistic(doc_freqs, class_sizes).alias("association"),
            )
        )
    significant_terms = by_term.select("term", inline(array(*associations))).filter(
        col("association") >= MIN_G_STATISTIC
    )
    # Spark pushes the rank limit down into each task, before the shuffle.
    rank = row_number().over(
        Window.partitionBy("label").orderBy(desc("association"), "term")
    )
    top_terms = significant_terms.withColumn("rank", rank).filter(
        col("rank") <= terms_per_label
    )
    vocabulary = {}
    for term, label, value in sorted(
        top_terms.select("term", "label", "value").collect()
    ):
        vocabulary.setdefault(term, []).append((label, value))
    return vocabulary


def as_matrix(view: pa.Array, n_slots: int) -> np.ndarray:
    """Convert a view's rows to a feature matrix: the slot columns first, then the dense features."""
    slots, dense_features = view.flatten()
    dense_features = dense_features.flatten().to_numpy().reshape(len(view), -1)
    matrix = np.zeros((len(view), n_slots + dense_features.shape[1]), np.float32)
    np.add.at(
        matrix,
        (pc.list_parent_indices(slots).to_numpy(), slots.flatten().to_numpy()),
        1,
    )
    matrix[:, n_slots:] = dense_features
    return matrix


def _count_terms(batch: Texts, words: Words) -> _TermCounts:
    encoded_words = words.spelled(batch.data).dictionary_encode()
    stems = pc.utf8_replace_slice(
        encoded_words.dictionary, STEM_CHARS, len(batch.data) + STEM_CHARS, "-"
    ).dictionary_encode()
    word_codes = encoded_words.indices.to_numpy()
    stem_offset = len(encoded_words.dictionary)
    term_codes = np.stack(
        [word_codes, stem_offset + stems.indices.to_numpy()[word_codes]]
    )
    pairs, counts = np.unique(
        offsets_to_parent_indices(words.offsets) << 32 | term_codes, return_counts=True
    )
    text_indices = pairs >> 32
    codes = pairs & (2**32 - 1)
    is_term = (codes < stem_offset) | (counts > 1)
    dictionary = pa.concat_arrays([encoded_words.dictionary, stems.dictionary])
    return _TermCounts(
        text_indices[is_term],
        codes[is_term],
        counts[is_term],
        codes[is_term] < stem_offset,
        dictionary,
    )


def _g_statistic(doc_freqs: Sequence[Column], class_sizes: Sequence[int]) -> Column:
    rate = (doc_freqs[0] + doc_freqs[1]) / max(sum(class_sizes), 1)
    cells = [
        (count, rate * total)
        for count, total in zip(doc_freqs, class_sizes, strict=True)
    ]
    cells += [
        (total - count, (1 - rate) * total)
        for count, total in zip(doc_freqs, class_sizes, strict=True)
    ]
    return 2 * sum(
        coalesce(observed * log(try_divide(observed, expected)), lit(0.0))
        for observed, expected in cells
    )
