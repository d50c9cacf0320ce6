"""Schemas for the loan tables and column groups for the raw export."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The loan outcome as a numeric label (1 = good, 0 = bad) and as a string.
LABEL = "loan_describe_int"
LABEL_TEXT = "loan_describe"

# Numeric features used by every model, in feature vector order.
FEATURES = (
    "last_fico_range_high",
    "last_fico_range_low",
    "int_rate",
    "fico_range_low",
    "acc_open_past_24mths",
    "dti",
    "num_tl_op_past_12m",
    "loan_amnt",
    "mort_acc",
    "avg_cur_bal",
    "bc_open_to_buy",
    "num_actv_rev_tl",
)

# Categorical attributes retained alongside the features.
ATTRIBUTES = ("debt_settlement_flag", "term", "purpose", "hardship_flag", "pymnt_plan")

CLEANED_COLUMNS = ("region", "issue_d", LABEL, *FEATURES, *ATTRIBUTES)

# Export columns that store 32-bit floats as strings: loan details, balances and limits, percentages.
FLOAT_COLUMNS = (
    "loan_amnt",
    "funded_amnt",
    "funded_amnt_inv",
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "fico_range_low",
    "fico_range_high",
    "revol_bal",
    "tot_coll_amt",
    "tot_cur_bal",
    "total_rev_hi_lim",
    "tot_hi_cred_lim",
    "total_bal_ex_mort",
    "total_bc_limit",
    "total_il_high_credit_limit",
    "avg_cur_bal",
    "bc_open_to_buy",
    "revol_util",
    "bc_util",
    "pct_tl_nvr_dlq",
    "percent_bc_gt_75",
)

# Export columns that store 32-bit integers as strings: score bands and codes, account counts, inquiries and
# delinquencies, ages in months.
INT_COLUMNS = (
    "last_fico_range_low",
    "last_fico_range_high",
    "policy_code",
    "delinq_amnt",
    "open_acc",
    "total_acc",
    "mort_acc",
    "acc_open_past_24mths",
    "num_actv_bc_tl",
    "num_actv_rev_tl",
    "num_bc_sats",
    "num_bc_tl",
    "num_il_tl",
    "num_op_rev_tl",
    "num_rev_accts",
    "num_rev_tl_bal_gt_0",
    "num_sats",
    "num_tl_op_past_12m",
    "inq_last_6mths",
    "pub_rec",
    "pub_rec_bankruptcies",
    "tax_liens",
    "delinq_2yrs",
    "acc_now_delinq",
    "collections_12_mths_ex_med",
    "chargeoff_within_12_mths",
    "num_accts_ever_120_pd",
    "num_tl_120dpd_2m",
    "num_tl_30dpd",
    "num_tl_90g_dpd_24m",
    "mths_since_recent_bc",
    "mths_since_recent_inq",
    "mo_sin_old_il_acct",
    "mo_sin_old_rev_tl_op",
    "mo_sin_rcnt_rev_tl_op",
    "mo_sin_rcnt_tl",
)

NUMBER_TYPES = dict.fromkeys(FLOAT_COLUMNS, "float") | dict.fromkeys(INT_COLUMNS, "int")

# Export columns that store a month, such as "Dec-2015".
MONTH_COLUMNS = ("issue_d", "earliest_cr_line", "last_pymnt_d", "last_credit_pull_d")

# Export columns that remain strings.
TEXT_COLUMNS = (
    "term",
    "grade",
    "sub_grade",
    "home_ownership",
    "verification_status",
    "loan_status",
    "purpose",
    "addr_state",
    "pymnt_plan",
    "initial_list_status",
    "application_type",
    "hardship_flag",
    "disbursement_method",
    "debt_settlement_flag",
    *MONTH_COLUMNS,
)

# String columns of the wide cleaned table.
CATEGORY_COLUMNS = (*TEXT_COLUMNS, LABEL_TEXT, "region")

# Amounts known only after origination. They must be excluded from models to prevent target leakage.
OUTCOME_COLUMNS = (
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "total_pymnt",
    "total_pymnt_inv",
    "last_pymnt_amnt",
    "out_prncp",
    "out_prncp_inv",
    "recoveries",
    "collection_recovery_fee",
)

# Identifiers and free text, which are not useful as features.
DESCRIPTIVE_COLUMNS = ("id", "emp_length", "emp_title", "url", "title", "zip_code")

# Maximum string length, in code points, that the loan table accepts.
MAX_TEXT_LENGTH = 255


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOAN_DATA = _table(
    id=LongType(),
    region=StringType(),
    issue_d=DateType(),
    loan_describe_int=IntegerType(),
    last_fico_range_high=IntegerType(),
    last_fico_range_low=IntegerType(),
    int_rate=DoubleType(),
    fico_range_low=DoubleType(),
    acc_open_past_24mths=IntegerType(),
    dti=DoubleType(),
    num_tl_op_past_12m=IntegerType(),
    loan_amnt=DoubleType(),
    mort_acc=IntegerType(),
    avg_cur_bal=DoubleType(),
    bc_open_to_buy=DoubleType(),
    num_actv_rev_tl=IntegerType(),
    **dict.fromkeys(ATTRIBUTES, StringType()),
)

# Insert batches store the loan table's integer columns as doubles; row_no is the row's position in the batch.
LOAN_INSERTS = _table(
    row_no=LongType(),
    **{
        field.name: DoubleType() if field.dataType == IntegerType() else field.dataType
        for field in LOAN_DATA
    },
)

PREDICTION_LOG = _table(
    id=LongType(),
    loan_data_id=LongType(),
    prediction=StringType(),
    created_at=TimestampType(),
)

LOAN_REQUESTS = _table(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    sent_at=TimestampType(),
    payload=StringType(),
)

# Deduplication key for redelivered messages.
MESSAGE_KEY = ("msg_partition", "msg_offset")

POLLED_IDS = _table(loan_id=LongType(), run_at=TimestampType())

# A model's first two loan terms have dedicated columns. Registries with no additional terms may omit further_terms.
SAVED_MODELS = _table(
    model_id=LongType(),
    saved_at=TimestampType(),
    threshold=DoubleType(),
    intercept=DoubleType(),
    **{f"w_{feature}": DoubleType() for feature in FEATURES},
    term_a=StringType(),
    term_a_weight=DoubleType(),
    term_b=StringType(),
    term_b_weight=DoubleType(),
    further_terms=ArrayType(_table(term=StringType(), weight=DoubleType())),
)

STATE_REGIONS = _table(addr_state=StringType(), region=StringType())


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` present in ``df``, in the given order."""
    available = set(df.columns)
    return [column for column in columns if column in available]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``."""
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )
