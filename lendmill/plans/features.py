"""Jobs for feature encoding and correlation-based feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat, desc_nulls_last, lit

from lendmill.functions.loans import (
    in_training_period,
    is_bad,
    is_labelled,
    is_scorable,
)
from lendmill.functions.numeric import sum_or_zero
from lendmill.models.inputs import ModelInputs
from lendmill.operators.correlation import (
    correlation_matrix,
    label_correlations,
    select_top_features,
    target_correlations,
)
from lendmill.operators.encoding import (
    apply_binary_codes,
    apply_encoding,
    binary_codes,
    categories_per_column,
    category_counts,
    index_by_frequency,
    smoothed_rate,
    target_encode,
)
from lendmill.operators.profiling import fill_missing_column_summaries
from lendmill.plans.cleaning import build_export_cleaning
from lendmill.schema import (
    ATTRIBUTES,
    CATEGORY_COLUMNS,
    FEATURES,
    LABEL,
    LABEL_TEXT,
    MONTH_COLUMNS,
    NUMBER_TYPES,
    existing_columns,
)
from lendmill.sources.folders import write_csv_report, write_table
from lendmill.sources.tables import read_table
from lendmill.sources.workspace import unique_folder_path, pin, pin_columnar

# Number of top-ranked numeric and encoded features considered for the model.
TOP_NUMERIC, TOP_ENCODED = 15, 6

# Predictive columns that are redundant with another: the FICO lower bound, the loan amount or the account count.
REDUNDANT_NUMERIC = (
    "fico_range_high",
    "funded_amnt",
    "funded_amnt_inv",
    "num_rev_tl_bal_gt_0",
)

# Categorical columns excluded from target encoding: the outcome itself, state (represented by region) and months.
NOT_TARGET_ENCODED = (LABEL_TEXT, "loan_status", "addr_state", *MONTH_COLUMNS)

_NUMERIC_CANDIDATES = (*NUMBER_TYPES, "emp_length_int")


def _fit_encodings(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit codes for the cleaned loans' binary categorical columns and a target encoding for ``purpose``.

    The target is the minority class, which gets code 1. If there is only one class, no row matches the target.
    """
    counts = pin(
        category_counts(
            loans, existing_columns(loans, CATEGORY_COLUMNS), bad_loans=is_bad()
        )
    )
    purpose_counts = counts.filter(col("column_name") == "purpose")
    n_loans, n_bad = purpose_counts.agg(
        sum_or_zero("n_loans"), sum_or_zero("bad_loans")
    ).first()
    n_good = n_loans - n_bad
    n_minority = (
        col("bad_loans") if n_bad < n_good else col("n_loans") - col("bad_loans")
    )
    prior = min(n_good, n_bad) / n_loans if n_loans else None
    return pin(binary_codes(counts)), purpose_counts.withColumn(
        "code", smoothed_rate(n_minority, col("n_loans"), prior)
    )


def _apply_encodings(
    loans: DataFrame, codes: DataFrame, purpose_encoding: DataFrame
) -> DataFrame:
    return apply_binary_codes(
        apply_encoding(loans, purpose_encoding, "code", {"purpose": "purpose_encoded"}),
        codes,
    )


def _rank_encoded_features(codes: DataFrame, purpose_encoding: DataFrame) -> DataFrame:
    """Rank the encoded features by label correlation, computed from the counts used to fit the encodings."""
    binary_encoding = codes.withColumn(
        "column_name", concat("column_name", lit("_binary"))
    )
    features = sorted(
        {"purpose_encoded", *[row.column_name for row in binary_encoding.collect()]}
    )
    histogram = binary_encoding.unionByName(
        purpose_encoding.withColumn("column_name", lit("purpose_encoded"))
    )
    correlations = fill_missing_column_summaries(
        label_correlations(histogram.withColumnRenamed("code", "value")), features
    )
    return select_top_features(
        correlations.toDF("feature", "correlation"),
        TOP_ENCODED,
        [f"{LABEL_TEXT}_binary"],
    )


def _numeric_correlations(loans: DataFrame) -> DataFrame:
    return target_correlations(
        loans, existing_columns(loans, _NUMERIC_CANDIDATES), LABEL
    ).select("feature", "correlation")


def _materialize_cleaned_loans(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize the label and ``columns`` of the cleaned loans, since several steps read them."""
    cleaned = build_export_cleaning(spark, data_dir).cleaned()
    return pin_columnar(cleaned.select(LABEL, *existing_columns(cleaned, columns)))


def _collect_selected_features(ranking: DataFrame) -> list[str]:
    return [row.feature for row in ranking.filter("selected").collect()]


def materialize_candidate_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Materialize the label and all candidate feature columns of the cleaned loans."""
    return _materialize_cleaned_loans(
        spark, export_dir, [*_NUMERIC_CANDIDATES, *CATEGORY_COLUMNS]
    )


def select_model_inputs(cleaned: DataFrame) -> tuple[list[str], list[str]]:
    """Run feature selection on cleaned loans and return the sorted numeric and categorical column names."""
    numeric = _collect_selected_features(
        select_top_features(
            _numeric_correlations(cleaned), TOP_NUMERIC, REDUNDANT_NUMERIC
        )
    )
    encoded = _collect_selected_features(
        _rank_encoded_features(*_fit_encodings(cleaned))
    )
    return sorted(numeric), sorted(feature.rpartition("_")[0] for feature in encoded)


def select_numeric_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the cleaned loans' numeric columns by label correlation and select the top features.

    The correlations are saved to ``feature_correlations`` (CSV, in descending order). Features are selected
    from that file so that the selection can be audited later.
    """
    output_dir = output_dir or unique_folder_path(spark, "feature-selection")
    correlations = _numeric_correlations(
        build_export_cleaning(spark, data_dir).cleaned()
    )
    sort_order = [desc_nulls_last("correlation"), asc("feature")]
    saved_correlations = write_csv_report(
        correlations, sort_order, f"{output_dir}/feature_correlations"
    )
    return select_top_features(saved_correlations, TOP_NUMERIC, REDUNDANT_NUMERIC)


def select_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cleaned loans' categorical columns, rank them by label correlation and select the top features."""
    return _rank_encoded_features(
        *_fit_encodings(build_export_cleaning(spark, data_dir).cleaned())
    )


def selected_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate correlation matrices for the selected numeric and encoded features to reveal redundancy."""
    cleaned = materialize_candidate_features(spark, data_dir)
    encodings = _fit_encodings(cleaned)
    loans = _apply_encodings(cleaned, *encodings)

    def build_matrix(feature_set: str, ranking: DataFrame) -> DataFrame:
        correlations = correlation_matrix(
            loans, _collect_selected_features(ranking)
        ).drop("n_rows")
        return correlations.select(lit(feature_set), "*").toDF(
            "feature_set", "feature_a", "feature_b", "correlation"
        )

    numeric_ranking = select_top_features(
        _numeric_correlations(loans), TOP_NUMERIC, REDUNDANT_NUMERIC
    )
    return build_matrix("numeric", numeric_ranking).union(
        build_matrix("encoded", _rank_encoded_features(*encodings))
    )


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cleaned loans as 18 numeric columns: the label, features, binary attributes and purpose.

    A binary attribute without exactly two distinct values cannot be encoded, so its column is null.
    """
    cleaned = _materialize_cleaned_loans(spark, data_dir, [*FEATURES, *ATTRIBUTES])
    loans = _apply_encodings(cleaned, *_fit_encodings(cleaned))
    encoded_columns = [
        "purpose_encoded" if name == "purpose" else f"{name}_binary"
        for name in ATTRIBUTES
    ]
    missing_columns = {
        name: lit(None).cast("double")
        for name in encoded_columns
        if name not in loans.columns
    }
    return loans.withColumns(missing_columns).select(LABEL, *FEATURES, *encoded_columns)


def encode_binary_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned loans with binary categorical columns encoded as 0/1 by frequency, and return the codes."""
    output_dir = output_dir or unique_folder_path(spark, "binary-encoding")
    cleaned = build_export_cleaning(spark, data_dir).cleaned()
    codes = pin(
        binary_codes(
            category_counts(cleaned, existing_columns(cleaned, CATEGORY_COLUMNS))
        )
    )
    write_table(
        apply_binary_codes(cleaned, codes), f"{output_dir}/binary_encoded_loans"
    )
    return codes


def target_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned loans with multi-category columns encoded as smoothed bad rates, and return the rates."""
    output_dir = output_dir or unique_folder_path(spark, "target-encoding")
    cleaned = build_export_cleaning(spark, data_dir).cleaned()
    candidates = [
        name
        for name in existing_columns(cleaned, CATEGORY_COLUMNS)
        if name not in NOT_TARGET_ENCODED
    ]
    counts = pin(category_counts(cleaned, candidates, bad_loans=is_bad()))
    columns_to_encode = sorted(
        name
        for name, cardinality in categories_per_column(counts).items()
        if cardinality > 2
    )
    bad_rate = counts.agg(F.sum("bad_loans") / F.sum("n_loans")).first()[0]
    rates = counts.filter(col("column_name").isin(columns_to_encode)).withColumn(
        "encoded", smoothed_rate(col("bad_loans"), col("n_loans"), bad_rate)
    )
    encoded = apply_encoding(
        cleaned,
        rates,
        "encoded",
        {name: f"{name}_encoded" for name in columns_to_encode},
    )
    write_table(encoded.drop(*columns_to_encode), f"{output_dir}/target_encoded_loans")
    return rates


def target_encode_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored loan's purpose as its smoothed training-period bad rate to avoid leaking later outcomes."""
    loans = read_table(spark, data_dir, "loan_data")
    encoded = target_encode(
        loans, loans.filter(in_training_period() & is_labelled()), "purpose", is_bad()
    )
    return encoded.select("id", "purpose", "seen", "purpose_encoded")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored loans' categorical columns by category frequency in the training period."""
    loans = read_table(spark, data_dir, "loan_data")
    columns = (
        "region",
        "term",
        "purpose",
        "debt_settlement_flag",
        "hardship_flag",
        "pymnt_plan",
    )
    indexed = index_by_frequency(loans, loans.filter(in_training_period()), columns)
    return indexed.select("id", *[f"{name}_index" for name in columns])


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each scorable loan's vector: its features, then its term one-hot encoded over training-period terms."""
    loans = read_table(spark, data_dir, "loan_data")
    inputs = ModelInputs.learn(loans.filter(in_training_period()))
    return inputs.with_array(loans.filter(is_scorable())).select(
        "id", "features", LABEL
    )
