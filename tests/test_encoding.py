"""Edge-case tests for encoding and imputation: too many categories to inline, and tied class counts."""

import random

import pytest

from lendmill.operators.joins import MAX_INLINED_ROWS
from lendmill.plans import cleaning, cleaning_sql, features, features_sql
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    export_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    rng = random.Random(1)
    tables = make_edge_case_tables()
    categories = [str(i) for i in range(3 * MAX_INLINED_ROWS)]
    tables["state_regions"] = [
        {"addr_state": state, "region": str(int(state) // 2)}
        for state in categories[5:]
    ]
    for row in tables["accepted_loans"] + tables["loan_data"]:
        row |= {
            column: rng.choice([*categories, None])
            for column in ("addr_state", "region", "purpose")
        }
    return write_tables(tmp_path_factory.mktemp("varied"), **tables)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (cleaning.fill_last_payment_mode, cleaning_sql.FILL_LAST_PAYMENT_MODE),
        (features.index_categories, features_sql.INDEX_CATEGORIES),
        (features.target_encode_out_of_time, features_sql.TARGET_ENCODE_OUT_OF_TIME),
        (features.encode_model_features, features_sql.ENCODE_MODEL_FEATURES),
    ],
    ids=["fill", "index", "target", "model"],
)
def test_job_matches_sql_with_high_cardinality_categories(spark, varied_dir, job, sql):
    assert_same_rows(job(spark, varied_dir), run_sql(varied_dir, sql))


def test_target_encoding_uses_good_loans_when_class_counts_tie(spark, tmp_path):
    loans = [
        export_row(purpose="repaid"),
        export_row(purpose="lost", loan_status="Default"),
    ]
    data_dir = write_tables(
        tmp_path,
        accepted_loans=loans,
        state_regions=[{"addr_state": "CA", "region": "west"}],
    )
    encoded_df = features.encode_model_features(spark, data_dir).select(
        "loan_describe_int", "purpose_encoded"
    )
    assert dict(collect_sorted_rows(encoded_df)) == pytest.approx(
        {0: 0.1 / 1.2, 1: 1.1 / 1.2}
    )
