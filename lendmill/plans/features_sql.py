"""DuckDB SQL equivalents of the jobs in ``features``."""

from lendmill.plans.common_sql import (
    CLEANING_CTES,
    SCORABLE,
    TYPED_FEATURES,
    format_each,
    pearson,
    texts,
)
from lendmill.schema import CATEGORY_COLUMNS, FEATURES, MONTH_COLUMNS, NUMBER_TYPES

_ENCODING_CTES = f"""{CLEANING_CTES},
    categories AS (
        SELECT column_name, value AS category, count(*) AS n_loans,
            count(*) FILTER (loan_describe_int = 0) AS bad_loans, count(*) OVER (PARTITION BY column_name) AS n_values
        FROM cleaned_cells WHERE column_name IN ({texts(CATEGORY_COLUMNS)}) GROUP BY column_name, value),
    codes AS (
        SELECT column_name, category, n_loans,
            (row_number() OVER (PARTITION BY column_name ORDER BY n_loans DESC, category) - 1)::double AS code
        FROM categories WHERE n_values = 2),
    targets AS (
        SELECT rid, purpose, loan_describe_int, coalesce(code, 0) AS target
        FROM cleaned LEFT JOIN codes ON column_name = 'loan_describe' AND category = loan_describe),
    encoded_cells AS MATERIALIZED (
        SELECT rid, c.column_name || '_binary' AS feature, code AS number, loan_describe_int
        FROM cleaned_cells c JOIN codes ON codes.column_name = c.column_name AND category = value
        UNION ALL
        SELECT rid, 'purpose_encoded', (sum(target) OVER (PARTITION BY purpose) + 0.2 * avg(target) OVER ())
            / (count(*) OVER (PARTITION BY purpose) + 0.2), loan_describe_int
        FROM targets),
    numeric_cells AS (SELECT rid, column_name AS feature, number, loan_describe_int FROM cleaned_cells)"""


def _rank_features(
    features_query: str, values_table: str, top_n: int, excluded_features: str
) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::int
                AS strength_rank,
            strength_rank <= {top_n} AND correlation IS NOT NULL AND feature NOT IN ({excluded_features}) AS selected
        FROM (SELECT feature, {pearson("number", "loan_describe_int")} AS correlation
            FROM ({features_query}) LEFT JOIN {values_table} USING (feature) GROUP BY feature))"""


_NUMERIC_RANKING = _rank_features(
    f"SELECT column_name AS feature FROM remaining WHERE column_name IN ({texts(NUMBER_TYPES)}, 'emp_length_int')",
    "numeric_cells",
    15,
    "'fico_range_high', 'funded_amnt', 'funded_amnt_inv', 'num_rev_tl_bal_gt_0'",
)
_ENCODED_RANKING = _rank_features(
    "SELECT feature FROM encoded_cells UNION SELECT 'purpose_encoded'",
    "encoded_cells",
    6,
    "'loan_describe_binary'",
)

SELECT_NUMERIC_FEATURES = f"WITH {_ENCODING_CTES} SELECT * FROM {_NUMERIC_RANKING}"

SELECT_ENCODED_FEATURES = f"WITH {_ENCODING_CTES} SELECT * FROM {_ENCODED_RANKING}"

SELECTED_FEATURE_CORRELATIONS = f"""
    WITH {_ENCODING_CTES},
    chosen AS MATERIALIZED (
        SELECT 'numeric' AS feature_set, * FROM numeric_cells
        WHERE feature IN (SELECT feature FROM {_NUMERIC_RANKING} WHERE selected)
        UNION ALL
        SELECT 'encoded', * FROM encoded_cells
        WHERE feature IN (SELECT feature FROM {_ENCODED_RANKING} WHERE selected))
    SELECT feature_set, a.feature AS feature_a, b.feature AS feature_b, corr(a.number, b.number) AS correlation
    FROM chosen a JOIN chosen b USING (feature_set, rid) GROUP BY feature_set, a.feature, b.feature"""

_ENCODED = (
    "debt_settlement_flag_binary",
    "term_binary",
    "purpose_encoded",
    "hardship_flag_binary",
    "pymnt_plan_binary",
)

ENCODE_MODEL_FEATURES = f"""
    WITH {_ENCODING_CTES}
    SELECT loan_describe_int, {TYPED_FEATURES}, {", ".join(_ENCODED)}
    FROM cleaned JOIN (
        SELECT rid, {format_each("max(number) FILTER (feature = '{0}') AS {0}", _ENCODED)} FROM encoded_cells GROUP BY rid
    ) USING (rid)"""

ENCODE_BINARY_COLUMNS = f"WITH {_ENCODING_CTES} SELECT * FROM codes"

TARGET_ENCODE_CATEGORIES = f"""
    WITH {_ENCODING_CTES}
    SELECT column_name, category, n_loans, bad_loans,
        (bad_loans + 0.2 * (SELECT avg(1 - loan_describe_int) FROM cleaned)) / (n_loans + 0.2) AS encoded
    FROM categories WHERE n_values > 2 AND column_name NOT IN ('loan_status', 'addr_state', {texts(MONTH_COLUMNS)})"""

TARGET_ENCODE_OUT_OF_TIME = """
    WITH training AS (
        SELECT purpose, 1 - loan_describe_int AS bad FROM loan_data
        WHERE issue_d <= DATE '2017-12-01' AND loan_describe_int IN (0, 1))
    SELECT id, purpose, n IS NOT NULL AS seen,
        (coalesce(n_bad, 0) + 0.2 * (SELECT avg(bad) FROM training)) / (coalesce(n, 0) + 0.2) AS purpose_encoded
    FROM loan_data
    LEFT JOIN (SELECT purpose, count(*) AS n, sum(bad)::bigint AS n_bad FROM training GROUP BY purpose)
        USING (purpose)"""


def _categories_by_frequency(column: str) -> str:
    return f"""(
        SELECT coalesce(list(value ORDER BY n DESC, value), []) FROM (
            SELECT t.{column} AS value, count(*) AS n FROM loan_data t
            WHERE t.issue_d <= DATE '2017-12-01' AND t.{column} IS NOT NULL GROUP BY value))"""


_INDEXES = ", ".join(
    f"coalesce(list_position({_categories_by_frequency(name)}, {name}) - 1, len({_categories_by_frequency(name)}))::int AS {name}_index"
    for name in (
        "region",
        "term",
        "purpose",
        "debt_settlement_flag",
        "hardship_flag",
        "pymnt_plan",
    )
)

INDEX_CATEGORIES = f"SELECT id, {_INDEXES} FROM loan_data"

ASSEMBLE_FEATURE_VECTORS = f"""
    SELECT id, [{format_each("{0}::double", FEATURES)}] || [(slot IS NOT DISTINCT FROM term)::double FOR slot IN slots]
        AS features, loan_describe_int
    FROM (SELECT *, {_categories_by_frequency("term")} AS slots FROM loan_data WHERE {SCORABLE})"""
