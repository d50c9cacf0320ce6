"""Validate incoming records against the loan table's schema and primary key."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    nanvl,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

from lendmill.operators.ordering import with_row_number
from lendmill.schema import (
    LOAN_DATA,
    LOAN_INSERTS,
    MAX_TEXT_LENGTH,
    conform_to_schema,
    require_columns,
)


def _columns_of_type(*types: DataType) -> list[str]:
    return [field.name for field in LOAN_DATA if field.dataType in types]


def next_id(*tables: DataFrame) -> int:
    """Return the maximum ``id`` across the tables plus one, or 1 if they contain no ids."""
    max_id = (
        reduce(DataFrame.union, [table.select("id") for table in tables])
        .agg(F.max("id"))
        .first()[0]
    )
    return 1 if max_id is None else max_id + 1


def validate_records(records: DataFrame) -> DataFrame:
    """Replace NaN with null and add ``problem``: "too_long", "bad_integer", or null for a valid record."""
    require_columns(records, LOAN_INSERTS.names, "the delivery")
    numeric_cols = _columns_of_type(IntegerType(), DoubleType())
    without_nan = conform_to_schema(records, LOAN_INSERTS).withColumns(
        {name: nanvl(name, lit(None)) for name in numeric_cols}
    )
    too_long = [
        length(name) > MAX_TEXT_LENGTH for name in _columns_of_type(StringType())
    ]
    bad_integer = [
        ~col(name).eqNullSafe(col(name).try_cast("int"))
        for name in _columns_of_type(IntegerType())
    ]
    validation_error = when(reduce(operator.or_, too_long), "too_long").when(
        reduce(operator.or_, bad_integer), "bad_integer"
    )
    return without_nan.withColumn("problem", validation_error)


def batch_checksum(validated: DataFrame) -> tuple[int, int | None]:
    """Return the row count and hash of a validated batch, ignoring ids because they may be assigned later."""
    return tuple(
        validated.agg(
            count("*"), bit_xor(xxhash64("row_no", *LOAN_DATA.names[1:]))
        ).first()
    )


def classify_inserts(records: DataFrame, loans: DataFrame) -> DataFrame:
    """Add each record's ``outcome``: its validation error, "duplicate_id" or "inserted".

    For each id not in ``loans``, the first valid record is inserted. Valid records without an id are
    assigned sequential ids in input order, starting after the maximum id in either table.
    """
    validated = validate_records(records)
    valid = validated.filter(col("problem").isNull()).select("row_no", "id")
    first_per_id = (
        valid.dropna(subset=["id"]).groupBy("id").agg(F.min("row_no").alias("row_no"))
    )
    without_id = valid.filter(col("id").isNull()).drop("id")
    assigned_ids = (
        first_per_id.join(loans.select("id"), "id", "left_anti")
        .unionByName(
            with_row_number(
                without_id, "id", ["row_no"], start=next_id(loans, validated)
            )
        )
        .withColumnRenamed("id", "granted_id")
    )
    key_outcome = when(col("granted_id").isNull(), "duplicate_id").otherwise("inserted")
    return (
        validated.join(assigned_ids, "row_no", "left")
        .withColumns(
            {
                "outcome": coalesce("problem", key_outcome),
                "id": coalesce("id", "granted_id"),
            }
        )
        .drop("problem", "granted_id")
    )


def upsert_records(validated: DataFrame, loans: DataFrame) -> DataFrame:
    """Upsert validated records into ``loans`` by id and add each row's ``merge_action``.

    Valid records are deduplicated to the last one per id, which replaces the existing loan entirely.
    Existing loans are joined only to the batch's ids, so a small batch does not shuffle them.
    """
    valid = validated.filter(col("problem").isNull() & col("id").isNotNull())
    latest = valid.groupBy("id").agg(
        max_by(struct(*LOAN_DATA.names[1:]), "row_no").alias("loan")
    )
    existing_ids = loans.select("id", lit("updated").alias("merge_action"))
    upserts = conform_to_schema(latest.select("id", "loan.*"), LOAN_DATA).join(
        existing_ids, "id", "left"
    )
    unchanged = loans.join(valid.select("id").distinct(), "id", "left_anti").withColumn(
        "merge_action", lit("kept")
    )
    return unchanged.unionByName(upserts.fillna({"merge_action": "inserted"}))
