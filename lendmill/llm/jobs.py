"""Corpus jobs. Each applies one operator to full tables in a data directory and returns per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    sort_array,
)

from lendmill.llm import columns
from lendmill.llm.chat import audit_conversations, format_conversations
from lendmill.llm.decontamination import decontaminate
from lendmill.llm.language_id import identify_languages, train_language_filters
from lendmill.llm.mixing import plan_mixture
from lendmill.llm.passage_dedup import remove_repeated_passages
from lendmill.llm.quality_classifier import co_train, score_quality
from lendmill.llm.quality_rules import apply_rules
from lendmill.llm.simhash import add_fingerprints, group_near_duplicates
from lendmill.llm.suffix_dedup import remove_repeated_bytes
from lendmill.llm.tables import read_corpus_table, tokenizer_path
from lendmill.llm.token_files import read_tokens, write_tokens
from lendmill.sources.workspace import unique_folder_path, pin_columnar

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
DOCUMENT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with a count and digest of the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontaminate(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    rule_results = apply_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return rule_results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and report whether it is kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = co_train(documents, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id", "quality_score", "toxic_score", "kept"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mixture the same size as the corpus."""
    return plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document exactly duplicate earlier text, with a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(columns.text_or_empty()).cast("bigint").alias("n_bytes"),
        columns.total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact or near duplicates of passages in earlier documents, and its deduplicated text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        size("passages").cast("bigint").alias("n_passages"),
        sort_array(array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "clean_text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first document in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    fingerprinted = pin_columnar(
        add_fingerprints(documents).select("doc_id", "fingerprint")
    )
    return group_near_duplicates(fingerprinted).withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    filters = train_language_filters(documents.filter(~col("held_out")))
    return identify_languages(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, store their token ids and loss masks, and hash the decoded output."""
    tokenizer_file = tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    return audit_conversations(
        pin_columnar(format_conversations(turns, tokenizer_file).drop("text")),
        tokenizer_file,
    )


def token_round_trip(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as token files, read them back, and report each document's offset, length and checksum."""
    spark = documents.sparkSession
    path = output_dir or unique_folder_path(spark, "tokens")
    write_tokens(
        documents,
        path,
        tokenizer_path(DOCUMENT_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        word_by_word=True,
    )
    stored_tokens = read_tokens(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files and return an index of their offsets, lengths and checksums."""
    return token_round_trip(read_corpus_table(spark, data_dir, "documents"), output_dir)
