"""Small synthetic input tables covering ties, boundary values, nulls, infinities and confusable strings."""

import datetime as dt
import json
import random
from pathlib import Path

from lapsewise.schemas import (
    AMOUNT_COLUMNS,
    CATEGORICAL_FEATURES,
    MONITORED_FEATURES,
    TABLE_SCHEMAS,
)
from tests.support import INF, NAN, parquet

PARTNERS = ["P"] * 4 + ["p", "P ", "", "007", "é", "é", "\U0001f600", "Ａ", None]
STATES = ["S"] * 4 + ["T", "T", "", " ", None]
CATEGORIES = ["A", "a", "", "null", "two\nlines", "\U0001f600", "Ａ", None]
ACCOUNTS = [*range(-20, 600), 2**62, -(2**63)]
SPECIAL_FLOATS = [None, NAN, INF, -INF, -0.0]
METRICS = [
    None,
    "0.5",
    '{"auc_roc": 1}',
    '{"auc_roc": "0.5"}',
    '{"auc_roc": 0.55, "n_train": 3, "brier": [1]}',
    '{"auc_roc": 0.6123, "n_train": 3.5, "auc_pr": 1e-2}',
]
METADATA = [
    None,
    "{",
    '{"numeric_cols": ["a"], "categorical_cols": "b", "xgb_params": {"max_depth": 3}}',
    '{"numeric_cols": [1], "categorical_cols": [], "xgb_params": 7}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write every standard table to `data_dir`, and return the directory path."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def make_segment():
        return {"partner_id": choice(PARTNERS), "state": choice(STATES)}

    def make_feature_value():
        return choice([0, 0, 2.5, round(rng.gauss(2, 2), 1), rng.random()])

    def make_activity_row(account_id, month_offset=0):
        first_month_index = account_id * 31 % 76
        first_month, activity_month = (
            dt.date(2018 + m // 12, m % 12 + 1, 1)
            for m in (first_month_index, min(first_month_index + month_offset, 77))
        )
        dates = [
            first_month + dt.timedelta(days)
            for days in (0, 0, 3, 3, 27, 40, -1, -400, -3000)
        ] + [None]
        edge_case_amount = choice([*SPECIAL_FLOATS, -10, -1, -0.5, 1e6])
        return {
            **{
                "account_id": maybe_null(account_id),
                "activity_month": maybe_null(activity_month),
                **make_segment(),
            },
            **{name: choice(CATEGORIES) for name in CATEGORICAL_FEATURES},
            **{name: choice(dates) for name in ("reg_date", "ftd_date", "qp_date")},
            **{
                name: choice(
                    [
                        0,
                        0,
                        10,
                        10,
                        edge_case_amount,
                        *[round(rng.expovariate(0.01), 2)] * 4,
                    ]
                )
                for name in AMOUNT_COLUMNS
            },
        }

    def make_prediction_row():
        days_ago = choice(
            [0, 7, 60, 67, 470, 471, rng.randrange(-9, 90), rng.randrange(70)]
        )
        return {
            **make_segment(),
            "account_id": choice(ACCOUNTS) + choice([0, 0, 50]),
            "run_id": maybe_null(rng.randrange(90)),
            "score_ts": dt.datetime(2024, 4, 15)
            - dt.timedelta(days_ago, microseconds=choice([0, 0, 1, -1])),
            "score": choice(
                [
                    0,
                    0.07,
                    0.29,
                    0.5,
                    1,
                    rng.random(),
                    rng.random(),
                    choice([*SPECIAL_FLOATS, -0.1, 1.1]),
                ]
            ),
            "label": choice([0, 0, 1, 1, None, None, choice([-1, 0, 2])]),
            **{
                f"feature_{name}": choice(
                    [*[make_feature_value()] * 6, choice(SPECIAL_FLOATS)]
                )
                for name in MONITORED_FEATURES
            },
        }

    def make_reference_json():
        feature_names = rng.sample(["total_deposit_log", "abs_ngr_log", "x.y", ""], 2)
        valid_json = json.dumps(
            {
                name: [
                    maybe_null(make_feature_value()) for _ in range(rng.randrange(5))
                ]
                for name in feature_names
            }
        )
        return choice([valid_json] * 6 + ["", "{}", "[1]", '{"a": 1}', valid_json[:-1]])

    timestamps = [dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 2)]
    activity_rows = [
        make_activity_row(a, offset)
        for a in ACCOUNTS
        for offset in {0, *rng.sample(range(12), choice([0, 0, 1, 2, 6]))}
    ]
    tables = {
        "player_activity": activity_rows + rng.sample(activity_rows, 200),
        "activity_feed": [
            {
                **make_activity_row(
                    choice(ACCOUNTS) + choice([0, 0, 500]), choice([0, 1, 80])
                ),
                "record_id": i,
                "sent_at": choice(timestamps),
            }
            for i in range(500)
        ]
        * 2,
        "new_players": [
            {
                **make_activity_row(choice(ACCOUNTS)),
                "batch_date": choice(timestamps).date(),
            }
            for _ in range(400)
        ]
        * 2,
        "predictions": [make_prediction_row() for _ in range(2000)],
        "ref_sample": [
            (
                choice(["total_deposit_log", "abs_ngr_log"]),
                maybe_null(make_feature_value()),
            )
            for _ in range(300)
        ],
        "reference_files": [
            (i, choice("abc"), make_reference_json()) for i in range(120)
        ],
        "segment_config": [
            (
                *make_segment().values(),
                choice(["q"] * 9 + [" ", "\t", None]),
                choice(["quick_churn"] * 9 + ["x"]),
                choice("abcd"),
            )
            for _ in range(30)
        ],
        "model_runs": [
            dict(
                make_segment(),
                run_id=i,
                trained_at=choice(timestamps),
                meta_json=choice(METADATA),
                metrics_json=choice(METRICS),
            )
            for i in range(80)
        ],
    }
    for table_name, schema in TABLE_SCHEMAS.items():
        parquet(data_dir / f"{table_name}.parquet", tables.get(table_name, []), schema)
    return str(data_dir)
