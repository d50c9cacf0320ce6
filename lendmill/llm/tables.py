"""Text corpus tables, stored in a data directory as ``<table>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "string", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns in the schema of ``table`` and cast them to their declared types."""
    return df.select(
        *[col(name).cast(dtype) for name, dtype in TABLE_SCHEMAS[table].items()]
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS``, dropping any columns that are not in its schema."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
