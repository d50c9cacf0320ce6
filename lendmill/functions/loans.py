"""Column expressions for lending business rules: outcomes, employment length, periods and decisions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from lendmill.functions.mapping import map_lookup
from lendmill.schema import FEATURES, LABEL

# Statuses without an outcome: the loan is still active, or a misaligned export row put a month in the status column.
UNFINISHED_STATUSES = ("Current", "Oct-2015")

# Statuses of loans that were not repaid as agreed.
BAD_STATUSES = (
    "Charged Off",
    "Default",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Does not meet the credit policy. Status:Charged Off",
)

# Maps the export's employment length strings to years.
EMPLOYMENT_YEARS = {
    "< 1 year": 0.5,
    "1 year": 1.0,
    **{f"{years} years": float(years) for years in range(2, 10)},
    "10+ years": 10.0,
}

# Models train on loans issued on or before this date; later loans form the out-of-time holdout.
TRAINING_CUTOFF = date(2017, 12, 1)
TRAINING_PERIOD = "before_2018"
LATER_PERIOD = "after_2018"

# Decision values in the prediction log. Any other value is treated as undecided.
APPROVED, DECLINED = "1.0", "0.0"


def is_finished() -> Column:
    """Return whether an export row has a known outcome. Statuses are matched exactly."""
    return col("loan_status").isNotNull() & ~col("loan_status").isin(
        *UNFINISHED_STATUSES
    )


def has_bad_status() -> Column:
    """Return whether a finished loan's status is in ``BAD_STATUSES``."""
    return col("loan_status").isin(*BAD_STATUSES)


def label() -> Column:
    """Return the binary label of a finished loan: 1 for good, 0 for bad."""
    return (~has_bad_status()).cast("int")


def label_text() -> Column:
    """Return the label of a finished loan as "good loan" or "bad loan"."""
    return when(has_bad_status(), "bad loan").otherwise("good loan")


def employment_years() -> Column:
    """Convert ``emp_length`` to years; null for unrecognized values."""
    return map_lookup(col("emp_length"), EMPLOYMENT_YEARS)


def whole_employment_years() -> Column:
    """Convert ``emp_length`` to whole years, truncating less than one year to 0."""
    return employment_years().cast("int")


def in_training_period(
    cutoff: date = TRAINING_CUTOFF, issued: Column | None = None
) -> Column:
    """Return whether ``issued`` (default: ``issue_d``) is on or before ``cutoff``; null if the date is null."""
    return (col("issue_d") if issued is None else issued) <= lit(cutoff)


def period(cutoff: date = TRAINING_CUTOFF, issued: Column | None = None) -> Column:
    """Return the loan's period name; null if the issue date is null."""
    is_training = in_training_period(cutoff, issued)
    return when(is_training, TRAINING_PERIOD).when(~is_training, LATER_PERIOD)


def is_labelled() -> Column:
    """Return whether a stored loan is labelled good or bad."""
    return col(LABEL).isin(0, 1)


def is_good() -> Column:
    """Return whether a stored loan is labelled good."""
    return col(LABEL) == 1


def is_bad() -> Column:
    """Return whether a stored loan is labelled bad."""
    return col(LABEL) == 0


def is_scorable() -> Column:
    """Return true if every model feature is finite; otherwise false or null."""
    return expr(
        " AND ".join(f"abs(double({feature})) < double('inf')" for feature in FEATURES)
    )


def decision() -> Column:
    """Map a logged ``prediction`` to "approved" or "declined"; null or unrecognized values become "undecided"."""
    prediction = col("prediction")
    return (
        when(prediction == APPROVED, "approved")
        .when(prediction == DECLINED, "declined")
        .otherwise("undecided")
    )
