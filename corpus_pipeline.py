"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing, encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lendmill.llm.decontamination import decontaminate
from lendmill.llm.jobs import SOURCE_WEIGHTS, token_round_trip
from lendmill.llm.mixing import plan_mixture
from lendmill.llm.quality_classifier import co_train, score_quality
from lendmill.llm.simhash import drop_near_duplicates
from lendmill.llm.tables import conform_to_schema, read_corpus_table
from lendmill.sources.workspace import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic."""
    docs = conform_to_schema(docs, "documents")
    model = co_train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("kept").select(docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first document of each near-duplicate cluster."""
    return drop_near_duplicates(conform_to_schema(docs, "documents"))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the contamination threshold."""
    docs = conform_to_schema(docs, "documents")
    clean_df = decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).filter(~col("contaminated"))
    n_chars = when(col("n_hit") > 0, length("clean_text")).otherwise(col("n_chars"))
    return clean_df.withColumns({"text": col("clean_text"), "n_chars": n_chars}).select(
        docs.columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the source weights. Repeated documents keep their ``doc_id``."""
    docs = conform_to_schema(docs, "documents")
    return (
        plan_mixture(docs, SOURCE_WEIGHTS)
        .documents(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's location, length and checksum."""
    return token_round_trip(docs, output_dir)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Token files are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with Scratch() as pipeline_scratch:
        for _, stage in transform_stages:
            with Scratch() as stage_scratch:
                stage_df = stage_scratch.keep(stage(spark, docs, sf_dir))
            pipeline_scratch.release(docs)
            docs = stage_df
        return pipeline_scratch.keep(write_stage(spark, docs, sf_dir, output_dir))
