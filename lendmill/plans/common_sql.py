"""DuckDB SQL fragments shared by the ``*_sql`` modules, written to be easy to verify rather than fast."""

from collections.abc import Iterable

from lendmill.schema import (
    ATTRIBUTES,
    DESCRIPTIVE_COLUMNS,
    FEATURES,
    FLOAT_COLUMNS,
    INT_COLUMNS,
    NUMBER_TYPES,
    OUTCOME_COLUMNS,
)


def texts(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def number(expr: str, data_type: str = "double") -> str:
    """Build SQL that parses a string as a "double", "float" or "int", yielding null for invalid values."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast = f"TRY_CAST({expr} AS {'double' if data_type == 'int' else data_type})"
    value = f"TRY_CAST(trunc({cast}) AS int)" if data_type == "int" else cast
    return f"CASE WHEN regexp_full_match({expr}, ' *{pattern} *') AND isfinite({cast}) THEN {value} END"


def month(expr: str) -> str:
    """Build SQL that parses a string such as "Dec-2015" as a date."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[A-Za-z]{{3}}-[0-9]{{4}}') AND right({expr}, 4) <> '0000' "
        f"THEN try_strptime({expr}, '%b-%Y')::date END"
    )


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two columns, yielding null if either is constant."""
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


def unpivot(table: str, columns: str = "COLUMNS(*)") -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``value``, retaining the other columns."""
    return f"(SELECT * FROM {table} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns})))"


def unpivot_features(table: str, id_columns: str) -> str:
    """Build SQL that unpivots a loan table's features, retaining ``id_columns`` and nulling non-finite values."""
    finite_features = format_each(
        "CASE WHEN isfinite({0}::double) THEN {0}::double END AS {0}", FEATURES
    )
    return unpivot(
        f"(SELECT {id_columns}, {finite_features} FROM {table})", ", ".join(FEATURES)
    )


IS_BAD = """loan_status IN ('Charged Off', 'Default', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)',
    'Does not meet the credit policy. Status:Charged Off')"""

EMP_YEARS = """CASE WHEN emp_length = '< 1 year' THEN 0.5 WHEN emp_length = '1 year' THEN 1
    WHEN emp_length = '10+ years' THEN 10
    WHEN regexp_full_match(emp_length, '[2-9] years') THEN left(emp_length, 1)::int END::double"""

PERIOD = "CASE WHEN issue_d <= DATE '2017-12-01' THEN 'before_2018' WHEN issue_d IS NOT NULL THEN 'after_2018' END"

SCORABLE = f"coalesce({format_each('isfinite({0}::double)', FEATURES, ' AND ')}, false)"

FINISHED = (
    "(SELECT * FROM accepted_loans WHERE loan_status NOT IN ('Current', 'Oct-2015'))"
)

LABELLED = f"""(
    SELECT f.*, r.region, trunc({EMP_YEARS})::int AS own_years,
        CASE WHEN {IS_BAD} THEN 0 ELSE 1 END AS loan_describe_int,
        CASE WHEN {IS_BAD} THEN 'bad loan' ELSE 'good loan' END AS loan_describe
    FROM {FINISHED} f LEFT JOIN state_regions r USING (addr_state))"""

FILLED = f"""(
    WITH labelled AS {LABELLED},
    medians AS (SELECT region, quantile_disc(own_years, 0.5) AS median FROM labelled GROUP BY region),
    modes AS (
        SELECT region, last_pymnt_d AS mode FROM labelled GROUP BY region, last_pymnt_d
        QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, last_pymnt_d NULLS LAST) = 1)
    SELECT l.* REPLACE (coalesce(last_pymnt_d, mode) AS last_pymnt_d), last_pymnt_d AS own_last_pymnt_d,
        coalesce(own_years, median) AS emp_length_int
    FROM labelled l LEFT JOIN medians USING (region) LEFT JOIN modes USING (region))"""

OUTLIER_LIMITS = {
    "annual_inc": 270000,
    "dti": 60,
    "open_acc": 50,
    "total_acc": 100,
    "revol_util": 120,
    "revol_bal": 270000,
}
LIMIT_PREDICATES = [
    f"{number(name, NUMBER_TYPES[name])} <= {limit}"
    for name, limit in OUTLIER_LIMITS.items()
]

# "complete" and "cleaned" hold full rows, still as strings; "cleaned_cells" holds the retained columns in long format.
CLEANING_CTES = f"""
    filled AS MATERIALIZED (SELECT row_number() OVER () AS rid, * EXCLUDE (own_years, own_last_pymnt_d) FROM {FILLED}),
    remaining AS (
        SELECT column_name FROM (DESCRIBE accepted_loans)
        UNION SELECT unnest(['region', 'loan_describe', 'loan_describe_int', 'emp_length_int'])
        EXCEPT SELECT unnest([{texts(OUTCOME_COLUMNS + DESCRIPTIVE_COLUMNS)}])
        EXCEPT SELECT column_name FROM {unpivot(FINISHED)}
        WHERE column_name NOT IN ('addr_state', 'last_pymnt_d', 'issue_d', {texts([*FEATURES, *ATTRIBUTES, *OUTLIER_LIMITS])})
        GROUP BY column_name HAVING 5 * count(*) FILTER (value IS NULL) > count(*)),
    typed_cells AS MATERIALIZED (
        SELECT rid, column_name, value, column_name IN ({texts(NUMBER_TYPES)}, 'loan_describe_int', 'emp_length_int')
                AS is_numeric,
            CASE WHEN column_name IN ({texts(FLOAT_COLUMNS)}) THEN ({number("value", "float")})::double
                WHEN column_name IN ({texts(INT_COLUMNS)}, 'loan_describe_int', 'emp_length_int')
                THEN ({number("value", "int")})::double END AS number
        FROM {unpivot("(SELECT rid, COLUMNS(* EXCLUDE (rid))::varchar FROM filled)", "COLUMNS(* EXCLUDE (rid))")}
        WHERE column_name IN (FROM remaining)),
    complete AS (
        SELECT * FROM filled
        WHERE rid NOT IN (SELECT rid FROM typed_cells WHERE value IS NULL OR (is_numeric AND number IS NULL))),
    cleaned AS MATERIALIZED (SELECT * FROM complete WHERE {" AND ".join(LIMIT_PREDICATES)}),
    cleaned_cells AS (SELECT c.*, loan_describe_int FROM typed_cells c JOIN cleaned USING (rid))"""

TYPED_FEATURES = ", ".join(
    f"{number(name, NUMBER_TYPES[name])} AS {name}" for name in FEATURES
)

CLEANED_TABLE = f"(SELECT region, issue_d, loan_describe_int, {TYPED_FEATURES}, {', '.join(ATTRIBUTES)} FROM cleaned)"

CURRENT_MODEL = "(SELECT * FROM saved_models WHERE model_id = (SELECT max(model_id) FROM saved_models))"

# Every stored loan scored by each saved model.
SCORES_BY_MODEL = f"""(
    SELECT * EXCLUDE (m), m.model_id, CASE WHEN {SCORABLE} THEN m.intercept + {format_each("m.w_{0} * {0}", FEATURES, " + ")}
            + CASE WHEN term = m.term_a THEN m.term_a_weight ELSE 0 END
            + CASE WHEN term = m.term_b THEN m.term_b_weight ELSE 0 END END AS margin,
        1 / (1 + exp(-margin)) AS probability, (probability > m.threshold)::double AS prediction
    FROM (SELECT *, unnest((SELECT list(saved_models) FROM saved_models)) AS m FROM loan_data))"""

SCORES = f"(SELECT * FROM {SCORES_BY_MODEL} WHERE model_id = (SELECT max(model_id) FROM saved_models))"

LATEST_PREDICTIONS = """(
    SELECT loan_data_id AS id, p.id AS prediction_id, prediction, created_at FROM pred_loan_data p
    QUALIFY row_number() OVER (PARTITION BY loan_data_id ORDER BY created_at DESC NULLS LAST, p.id DESC) = 1)"""

# DuckDB uses the first value of a duplicate JSON key and accepts trailing commas and NaN, so the tests
# check such payloads against a strict parser instead.
MESSAGES = """(
    SELECT msg_partition, msg_offset, sent_at,
        CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.id' AS bigint) END
            AS loan_id,
        CASE WHEN json_type(body, '$.loan_amnt') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.loan_amnt' AS bigint) END AS loan_amnt,
        CASE WHEN json_type(body, '$.purpose') = 'VARCHAR' THEN body ->> '$.purpose' END AS purpose,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(body, '$.id'), 'NULL') = 'NULL' THEN 'no_id'
            WHEN loan_id IS NULL THEN 'bad_id' ELSE 'ok' END AS parse_status
    FROM (SELECT DISTINCT msg_partition, msg_offset, sent_at, CASE WHEN json_valid(payload) THEN payload END AS body
        FROM loan_requests))"""
