"""Small synthetic test corpora and plain Python reference implementations of the operators."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Covers null and empty text, whitespace variants, control characters, and wide and combining characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "a",
    "A b",
    "\x00 \x1f\x7f",
    "no break spaces\u0085here too",
    "ÉCOLE İstanbul STRASSE ΟΔΟΣ",
    "é ́x 😀😀 漢字 かな",
    "line\r\nline\r\n\n\nline\nline\n",
    "12 34.5 ### <|endoftext|> it's",
    "x" * 3_000,
    "la " * 500,
]
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "_key _entry _value _hot _matches _words _stays KEY place mark size count rank start row a.b".split()


def random_words(seed, n_words):
    """Generate random words. Calls with different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def join_word_runs(*runs):
    return " ".join(word for run in runs for word in run)


def document(doc_id, text, **overrides):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": len(text or ""),
    } | overrides


def make_edge_case_documents(first_id=1_000):
    """Build documents with edge-case texts, a duplicate row, a duplicate id, null ids and null metadata."""
    rows = [document(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = document(first_id + 100, join_word_runs(random_words("twice", 70)))
    same_id = [
        document(
            first_id + 101,
            join_word_runs(random_words(seed, 30), random_words("same id", 60)),
        )
        for seed in "ab"
    ]
    null_id = [
        document(None, join_word_runs(random_words("no id", 70))),
        document(None, duplicate["text"]),
        document(None, None),
    ]
    null_metadata = document(
        -(2**63),
        join_word_runs(random_words("blank", 30)),
        lang=None,
        source=None,
        n_chars=None,
    )
    return [
        *rows,
        duplicate,
        duplicate,
        *same_id,
        *null_id,
        null_metadata,
        document(2**63 - 1, "the last one"),
    ]


def make_documents_df(spark, rows, n_partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def assert_same_multiset(actual, expected):
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert actual == expected, (
        list(actual - expected)[:2],
        list(expected - actual)[:2],
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_benchmark_hits(text, items, ngram_size=13):
    """Return the word count, matched word positions and matched item ids, using brute-force n-gram matching."""
    words = split_normalised_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalised_words(item_text)
        n = min(ngram_size, len(item_words))
        ngrams = (
            {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            }
            if item_words
            else ()
        )
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def simhash(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
