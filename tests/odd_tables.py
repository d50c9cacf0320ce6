"""Small test tables with many ties, duplicates and boundary values. All data, including corrupt text, is synthetic."""

import json
import math
import random
from datetime import date

from lendmill import schema
from lendmill.functions.loans import BAD_STATUSES
from tests.support import (
    EXPORT_COLUMNS,
    LONG_TERM,
    SHORT_TERM,
    at,
    export_row,
    loan,
    log_row,
    message_row,
    saved_model_row,
)

EDGE_CASE_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "Infinity",
    "13.5%",
    "52,000",
    "12d",
    "3f",
    "0x1p3",
    "1_0",
    "7\n",
    "\t7",
    "1;2",
    "٣",
    ".",
    "-",
    "1e",
    "1e39",
    "1e400",
    "2147483648",
    "-2147483649",
    " 7 ",
    "+7",
    "-0.9",
    "7.",
    ".5",
    "1.2E1",
    "2147483647.5",
    "-2147483648",
    "000000000012",
]
EDGE_CASE_AMOUNTS = [1000, 999.9, -2.5, 2.0**63, -(2.0**31)]
EDGE_CASE_MONTHS = [
    "DEC-2017",
    "jan-2018",
    "Jan-0001",
    "Jan-0000",
    "Dec-15",
    "2015-06-01",
    " Dec-2015",
    "Dec-2015\n",
    "Sept-2015",
    "Xyz-2015",
    "Dec-20155",
    "",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "car",
    "Car",
    "car ",
    "é",
    "é",
    "￮",
    "😀",
    'say "hi"\\',
    "line\nbreak",
    "${x}",
]
EDGE_CASE_STATUSES = [
    None,
    "Current",
    "Oct-2015",
    "Current ",
    "charged off",
    "Oct-2014",
    "",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "ping",
    "[1, 2]",
    '[{"id": 1}]',
    "{}",
    '{"id": null}',
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 1e0}',
    '{"ID": 1}',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}{"id": 2}',
    '{"id": 9223372036854775808}',
    '{"id": -9223372036854775808}',
    '{"a": {"id": 1}}',
    ' {\n"id": 2}\n',
    '{"id": 3, "purpose": 5}',
    '{"id": 3, "loan_amnt": 2147483648}',
    '{"id": 3, "loan_amnt": "7", "purpose": "\\u00e9"}',
]
N_LOANS = 200
HOT_LOAN_ID = 3


def _make_export_rows(rng):
    rows = []
    for i in range(500):
        row = export_row(id=str(i % 450), member_id=None)
        row |= {
            name: f"{rng.uniform(0, 45):.2f}"
            for name in (*schema.NUMBER_TYPES, *schema.OUTCOME_COLUMNS)
        }
        row |= {name: rng.choice("AB") for name in schema.TEXT_COLUMNS}
        row |= {
            name: rng.choice(["Dec-2017", "Jan-2018", "Mar-2012"])
            for name in schema.MONTH_COLUMNS
        }
        row |= {
            "loan_status": rng.choice(
                [*["Fully Paid"] * 20, *BAD_STATUSES, *EDGE_CASE_STATUSES]
            ),
            "addr_state": rng.choice(
                ["CA", "CA", "OR", "TX", "TX", "NY", "NY", "FL", "PR", "ca", None]
            ),
            "emp_length": rng.choice(
                ["< 1 year", "1 year", "4 years", "10+ years", "1 years", "n/a", None]
            ),
            "purpose": rng.choice(EDGE_CASE_TEXTS),
            "grade": rng.choice("ABC"),
            "hardship_flag": rng.choice("NYy"),
            "pymnt_plan": "n",
            "policy_code": "1.0",
            "bc_util": "0.1",
            "funded_amnt": row["loan_amnt"],
            "total_rec_prncp": rng.choice([row["loan_amnt"], "0"]),
            "recoveries": None,
        }
        if row["addr_state"] == "FL":
            row["emp_length"] = None
        if rng.random() < (0.6 if row["addr_state"] == "TX" else 0.1):
            row["last_pymnt_d"] = None
        if rng.random() < 0.3:
            row |= dict.fromkeys(["tax_liens", "sub_grade", "mort_acc"])
        if rng.random() < 0.3:
            row |= {"tax_liens": "n/a", "sub_grade": None}
        if rng.random() < 0.4:
            row[
                rng.choice(["loan_amnt", "dti", "open_acc", "num_sats", "tot_cur_bal"])
            ] = rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.3:
            row[rng.choice(schema.MONTH_COLUMNS)] = rng.choice(EDGE_CASE_MONTHS)
        if rng.random() < 0.2:
            row |= rng.choice(
                [
                    {"annual_inc": "270000"},
                    {"annual_inc": "270000.01"},
                    {"annual_inc": "2.8e5"},
                    {"dti": "60.01"},
                ]
                + [
                    {"open_acc": "50.9"},
                    {"total_acc": "101"},
                    {"revol_util": "121"},
                    {"revol_bal": "270001"},
                ]
            )
        if rng.random() < 0.1:
            row[rng.choice(EXPORT_COLUMNS)] = None
        rows.append(row)
    return (
        rows
        + rows[:20]
        + [dict.fromkeys(EXPORT_COLUMNS) | {"id": "Total amount funded"}]
    )


def _make_loan_row(rng, loan_id):
    row = loan(loan_id) | {name: rng.randint(0, 3) for name in schema.FEATURES}
    row |= {
        "region": rng.choice(["west", "west", "West", "", None]),
        "issue_d": rng.choice(
            [
                date(2012, 1, 1),
                date(2017, 12, 1),
                date(2017, 12, 2),
                date(2018, 3, 9),
                None,
            ]
        ),
        schema.LABEL: rng.choice([1, 1, 1, 0, 0, 2, None]),
        "dti": rng.choice([0, 10, 10, 20, 20, 30, 1e5, -1e5]),
        "int_rate": 0.1,
        "loan_amnt": (
            rng.choice(EDGE_CASE_AMOUNTS) if loan_id == 1 else rng.randint(1, 9) * 500.5
        ),
        "term": rng.choice(
            [SHORT_TERM, SHORT_TERM, LONG_TERM, LONG_TERM, "36 months", "", None]
        ),
        "purpose": rng.choice([*EDGE_CASE_TEXTS, None]),
        "pymnt_plan": None if rng.random() < 0.1 else "n",
    }
    if rng.random() < 0.15 and loan_id != HOT_LOAN_ID:
        row[rng.choice(["dti", "loan_amnt", "avg_cur_bal"])] = rng.choice(
            [None, math.nan, math.inf, -math.inf]
        )
    if row["issue_d"] == date(2018, 3, 9) and rng.random() < 0.3:
        row |= {"term": " 84 months", "purpose": "new"}
    return row


def _random_loan_id(rng):
    return HOT_LOAN_ID if rng.random() < 1 / 3 else rng.randint(-2, N_LOANS + 10)


def _make_insert_rows(rng):
    overrides = [{}] * 8 + [
        {"purpose": "😀" * 255},
        {"purpose": "x" * 256},
        {"region": "x" * 256, "mort_acc": 0.5},
        {"mort_acc": 1.5},
        {"mort_acc": math.nan},
        {"mort_acc": math.inf},
        {"mort_acc": 2.0**31},
        {"mort_acc": -(2.0**31)},
    ]
    loan_ids = [None, None, None, HOT_LOAN_ID, N_LOANS + 1, N_LOANS + 1]
    return [
        _make_loan_row(
            rng,
            rng.choice(
                [*loan_ids, rng.randint(1, 2 * N_LOANS), rng.randint(1, 2 * N_LOANS)]
            ),
        )
        | rng.choice(overrides)
        | {"row_no": row_no}
        for row_no in rng.sample(range(-50, 1000), 150)
    ]


def _random_timestamp(rng):
    return at(
        5 * rng.randint(0, 30), microseconds=rng.choice([0, 0, -1, 1, 90_000_000])
    )


def _make_request_rows(rng):
    rows = []
    for partition in range(3):
        for offset in rng.sample(range(-5, 200), 120):
            request = {
                "id": _random_loan_id(rng),
                "loan_amnt": rng.randint(-5, 50),
                "purpose": rng.choice(EDGE_CASE_TEXTS),
            }
            payload = (
                rng.choice(EDGE_CASE_PAYLOADS)
                if rng.random() < 0.3
                else json.dumps(request)
            )
            rows.append(message_row(offset, payload, _random_timestamp(rng), partition))
    rows += rng.choices(rows, k=60) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed=7):
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    region_by_state = {
        "CA": "west",
        "OR": "west",
        "TX": "south west",
        "NY": "north east",
        "FL": "south east",
    }
    return {
        "accepted_loans": _make_export_rows(rng),
        "loan_data": [
            _make_loan_row(rng, loan_id) for loan_id in range(1, N_LOANS + 1)
        ],
        "loan_inserts": _make_insert_rows(rng),
        "loan_requests": _make_request_rows(rng),
        "polled_ids": [
            {"loan_id": _random_loan_id(rng), "run_at": at(5 * rng.randint(-20, 60))}
            for _ in range(400)
        ],
        "pred_loan_data": [
            log_row(
                row_id,
                None if rng.random() < 0.05 else _random_loan_id(rng) % 60,
                rng.choice(["1.0", "1.0", "1.0", "0.0", "0.0", "1", "NaN", None]),
                None if rng.random() < 0.15 else _random_timestamp(rng),
            )
            for row_id in rng.sample(range(1, 2000), 500)
        ],
        "saved_models": [
            saved_model_row(9, w_mort_acc=0.25),
            saved_model_row(2, term_a=LONG_TERM, term_b=SHORT_TERM, threshold=0.7),
            saved_model_row(5, term_b=SHORT_TERM, w_loan_amnt=-0.001),
        ],
        "state_regions": [
            {"addr_state": state, "region": region}
            for state, region in region_by_state.items()
        ],
    }
