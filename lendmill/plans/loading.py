"""Jobs that load incoming records into the loan table. Invalid records are written to ``rejected``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lendmill.functions.loans import in_training_period
from lendmill.functions.numeric import float_to_double_via_string
from lendmill.functions.parsing import parse_month
from lendmill.operators.loading import (
    classify_inserts,
    batch_checksum,
    upsert_records,
    next_id,
    validate_records,
)
from lendmill.operators.ordering import with_row_number
from lendmill.plans.cleaning import build_export_cleaning
from lendmill.plans.working_copy import open_working_store
from lendmill.schema import (
    CLEANED_COLUMNS,
    LOAN_DATA,
    MAX_TEXT_LENGTH,
    conform_to_schema,
    single_row_df,
)
from lendmill.sources.definitions import (
    TABLES,
    column_definitions,
    create_table_statement,
)
from lendmill.sources.folders import (
    Folder,
    require_paths_absent,
    write_atomically,
    write_split_tables,
    write_table,
)
from lendmill.sources.stores import LoanStore
from lendmill.sources.tables import read_table, table_path
from lendmill.sources.workspace import unique_folder_path, pin, pin_columnar

_DEFINITIONS = (
    "table_name string, column_name string, sql_type string, primary_key boolean, nullable boolean, "
    "default_value string, next_id bigint, n_values bigint, longest_text int, n_too_long bigint"
)


def load_loan_batch(records: DataFrame, store: LoanStore, output_dir: str) -> DataFrame:
    """Append valid ``records`` to the store's loan table and return each record's ``row_no``, ``id`` and ``outcome``.

    Outcomes depend on the loan table, so they are written to ``inserted`` and ``rejected`` before it is modified.
    The load is idempotent: a retry with the same records and ``output_dir`` only completes the unfinished steps.
    """
    spark = records.sparkSession
    paths = {name: f"{output_dir}/{name}" for name in ("inserted", "rejected")}
    missing_paths = {
        name: path for name, path in paths.items() if not Folder(spark, path).exists()
    }
    split_key = when(col("outcome") == "inserted", "inserted").otherwise("rejected")
    written = {}
    if missing_paths:
        written = write_split_tables(
            classify_inserts(records, store.loans()).filter(
                split_key.isin(*missing_paths)
            ),
            split_key,
            missing_paths,
        )
    inserted, rejected = (
        written[name] if name in written else spark.read.parquet(paths[name])
        for name in paths
    )
    outcomes = inserted.union(rejected)
    if missing_paths != paths:
        if batch_checksum(outcomes) != batch_checksum(validate_records(records)):
            raise FileExistsError(
                f"{output_dir} holds the outcomes of another delivery"
            )
        inserted = _filter_new_loans(inserted, store)
    store.append_loans(inserted)
    return outcomes.select("row_no", "id", "outcome")


def _filter_new_loans(loans: DataFrame, store: LoanStore) -> DataFrame:
    return pin(loans.join(store.loans().select("id"), "id", "left_anti"))


def load_loan_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk-load ``loan_inserts`` into a copy of the loan table and return each record's outcome."""
    output_dir = output_dir or unique_folder_path(spark, "loan-load")
    store = open_working_store(spark, data_dir, output_dir, changing="loan_data")
    return load_loan_batch(
        read_table(spark, data_dir, "loan_inserts"), store, output_dir
    )


def merge_loan_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``loan_inserts`` into a copy of the loan table, replacing existing loans with their corrections."""
    output_dir = output_dir or unique_folder_path(spark, "loan-merge")
    merged_path = table_path(output_dir, "loan_data")
    rejected_path = f"{output_dir}/rejected"
    require_paths_absent(spark, merged_path, rejected_path)
    validated = validate_records(read_table(spark, data_dir, "loan_inserts"))
    rejection_reason = coalesce("problem", when(col("id").isNull(), "no_id"))
    write_table(
        validated.withColumn("outcome", rejection_reason)
        .drop("problem")
        .dropna(subset=["outcome"]),
        rejected_path,
    )
    return write_table(
        upsert_records(validated, read_table(spark, data_dir, "loan_data")), merged_path
    )


def load_cleaned_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the export's cleaned out-of-time loans to a copy of the loan table, making them available for scoring.

    Ids are assigned after the table's maximum id, ordered by issue date and then by the remaining columns. The loans
    are staged in ``added`` first, so a rerun with the same ``output_dir`` inserts no duplicates. Return the added
    loans as read back from the table.
    """
    output_dir = output_dir or unique_folder_path(spark, "cleaned-load")
    store = open_working_store(spark, data_dir, output_dir, changing="loan_data")
    staging_path = f"{output_dir}/added"
    if not Folder(spark, staging_path).exists():
        cleaned = (
            build_export_cleaning(spark, data_dir).cleaned().select(*CLEANED_COLUMNS)
        )
        double_casts = {
            name: float_to_double_via_string(col(name))
            for name, dtype in cleaned.dtypes
            if dtype == "float"
        }
        out_of_time = cleaned.withColumns(
            {"issue_d": parse_month(col("issue_d")), **double_casts}
        ).filter(~in_training_period())
        # Add a tiebreaker so that duplicate rows do not all have to be numbered by a single task.
        with_tiebreaker = pin_columnar(
            out_of_time.withColumn("serial", monotonically_increasing_id())
        )
        sort_columns = [
            "issue_d",
            *[name for name in with_tiebreaker.columns if name != "issue_d"],
        ]
        write_atomically(
            conform_to_schema(
                with_row_number(
                    with_tiebreaker, "id", sort_columns, start=next_id(store.loans())
                ),
                LOAN_DATA,
            ),
            staging_path,
        )
    staged = spark.read.schema(LOAN_DATA).parquet(staging_path)
    store.append_loans(_filter_new_loans(staged, store))
    return store.loans().filter(
        col("id").between(*staged.agg(F.min("id"), F.max("id")).first())
    )


def define_database_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the database DDL to ``create_tables`` and check the existing data against the column definitions.

    Return each column's definition and non-null count, plus the number of over-length values for string columns.
    """
    report_rows, statements = [], []
    for table in TABLES:
        df = read_table(spark, data_dir, table)
        lengths = [
            F.length(name) if dtype == "string" else None for name, dtype in df.dtypes
        ]
        *column_stats, max_id = df.agg(
            *map(_length_aggregates, df.columns, lengths), F.max("id")
        ).first()
        start_id = 1 if max_id is None else max_id + 1
        statements.append(create_table_statement(table, start_id) + ";")
        for column, stats in zip(column_definitions(table), column_stats, strict=True):
            report_rows.append(
                (table, *column, start_id if column.primary_key else None, *stats)
            )
    path = (
        f"{output_dir or unique_folder_path(spark, 'table-definitions')}/create_tables"
    )
    require_paths_absent(spark, path)
    single_row_df(spark).select(lit("\n\n".join(statements))).write.text(path)
    return spark.createDataFrame(report_rows, _DEFINITIONS).coalesce(1)


def _length_aggregates(name: str, length: Column | None) -> Column:
    if length is None:
        return struct(count(name), lit(None).cast("int"), lit(None).cast("bigint"))
    return struct(count(name), F.max(length), count_if(length > MAX_TEXT_LENGTH))
