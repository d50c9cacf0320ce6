"""Join requests to stored loans. Each loan is fetched and scored once, however often it is requested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from lendmill.models.scorecard import Scorecard
from lendmill.operators.joins import id_filter, join_lookup
from lendmill.sources.workspace import pin


def filter_requested_loans(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the loans whose id matches a ``loan_id`` in ``requests``."""
    return loans.transform(id_filter(requests.select("loan_id")))


def with_loan_columns(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Left-join requests to loans on ``loan_id``. Loan columns are null for unmatched requests."""
    requests = pin(requests)
    matched_loans = filter_requested_loans(requests, loans).withColumnRenamed(
        "id", "loan_id"
    )
    return join_lookup(requests, pin(matched_loans), "loan_id")


def score_requests(
    requests: DataFrame,
    loans: DataFrame,
    scorecard: Scorecard,
    columns: Sequence[str] = ("region",),
) -> DataFrame:
    """Add each request's ``outcome`` and its loan's ``probability``, ``prediction`` and ``columns``.

    Outcomes, in order of precedence, are "no_id", "unknown_loan", "unscorable" and "scored".
    """
    matched_outcome = when(col("prediction").isNull(), "unscorable").otherwise("scored")
    unmatched_outcome = when(col("loan_id").isNull(), "no_id").otherwise("unknown_loan")
    scored_loans = scorecard.score(loans).select(
        "id", *columns, "probability", "prediction", matched_outcome.alias("outcome")
    )
    return with_loan_columns(requests, scored_loans).withColumn(
        "outcome", coalesce("outcome", unmatched_outcome)
    )
