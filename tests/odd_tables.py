"""Small edge-case tables for the tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta
from math import inf, nan

from tests.builders import (
    day,
    make_forecast_row,
    instant,
    model,
    make_sale,
    make_upload,
)

MAX_ID = 2**63 - 1
HEADER = "date,store,item,sales"

REQUEST_DATES = [
    *(
        "2018-01-05",
        " 2017-12-30  ",
        "2018-01-05T23:00:00-08:00",
        "2018-01-05 x\ny",
        "2016-02-29",
    ),
    *(
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "0000-01-01",
        "2018-02-30",
        "2018-1-5",
        "20180105",
    ),
    *(
        "2018-01-05x",
        "2018-01-05\n",
        "\t2018-01-05",
        "٢٠١٨-٠١-٠٥",
        "",
        None,
        "9" * 5000,
    ),
]

FORM_BODIES = [
    *(None, "", "&&=&", "date&store&item", "date=2018-01-05&store=1&item=1"),
    "item=1&store=1&date=2018-01-05+10%3A00&date=2019-01-01",
    "d%61te=2018%2d01%2D05&st%6Fre=%31&ite%6d=1",
    "Date=2018-01-05&STORE=2&store=1&item=1",
    "store=&store=1&item=1&date=2018-01-05",
    "store&store=1&item=1&date=2018-01-05",
    "xstore=9&store2=9&note=store=9&store=1&item=2&date=2018-01-05",
    "store=1&item=1&date=2018-01-05+100%&x=%",
    "store=1&item=1&date=2018-01-05T%FF%C3",
    "store=1&item=1&date=2018-01-05%2B1",
    "store=1%26item=1&date=2018-01-05",
    "store=%2531&item=1=1",
    "store=1\n&item=1\n",
    f"note={'x' * 50_000}&store=-5&item={MAX_ID}&date=2018-01-05",
    *(
        f"store={text}&item=1"
        for text in ("01", "%2B1", "+1", "1.0", "-0", "0", "%3", "9" * 25)
    ),
]

MALFORMED_LINES = [
    *(
        HEADER,
        "2017-12-01,1",
        "2017-12-01,1,1",
        ",,,",
        "2017-12-01,,1,1",
        "2017-12-01,1,x,1",
    ),
    *(
        "2017-12-01,1,1, 5",
        "2017-12-01,1,1,5.0",
        '2017-12-01,1,1,"1,000"',
        "2017-02-30,1,1,1",
    ),
    *(
        "2017-12-1,1,1,1",
        "0000-01-01,1,1,1",
        "2017-12-01,1,1,2147483648",
        "2017-12-01,٣,1,1",
    ),
    *(
        f"2017-12-01,{2**63},1,1",
        '2017-12-01,"1,1,1',
        '2017-12-01,a"b,c"d,2,3',
        "x" * 70_000,
    ),
    *(
        "2017-12-01,1,1,1\r2017-12-02,1,1,1",
        '"",1,""1"",1',
        "#2017-12-01,1,1,1",
        "\\,1,1,1",
    ),
]


def build_tables() -> dict[str, list[dict]]:
    return {
        "sales_records": _build_sales(),
        "csv_uploads": _build_uploads(),
        "saved_forecasts": _build_forecasts(),
        "saved_models": _build_models(),
        "scoring_requests": _build_requests(),
        "form_posts": [
            {"post_id": n, "received_at": instant("2018-01-01"), "body": body}
            for n, body in enumerate(FORM_BODIES)
        ],
        "tracked_runs": _build_tracked_runs(),
        **_build_warehouse_tables(),
    }


def _build_sales() -> list[dict]:
    days = [day("2017-03-01", n) for n in range(313)]
    last_day = days[-1]
    late_arrival = instant("2018-01-09")
    return [
        *(
            make_sale(d, 1, 1, 20 + 3 * d.weekday() + n * 7 % 5)
            for n, d in enumerate(days)
        ),
        *[make_sale(day("2017-12-25"), 1, 1, 1)] * 400,
        make_sale(days[5], 1, 1, -4, received_at=late_arrival),
        *(make_sale(d, 1, 2, 7) for d in days[::3]),
        make_sale(days[3], 1, 2, 5, received_at=late_arrival),
        make_sale(days[3], 1, 2, -5, received_at=late_arrival),
        *(make_sale(d, 1, 3, 0) for d in days[200:]),
        make_sale(days[0], 1, 3, 0, received_at=late_arrival),
        *(make_sale(d, 2, 1, -1 - n % 4) for n, d in enumerate(days[:60])),
        *(make_sale(d, 2, 2, 10 + n % 3) for n, d in enumerate(days[100:])),
        *[make_sale(day("2017-12-10"), 2, 2, 2**31 - 1)] * 3,
        make_sale(day("2017-12-11"), 2, 2, 100_000),
        make_sale(day("2017-12-03"), 3, 1, 9),
        make_sale(last_day, 3, 2, 4),
        make_sale(days[-2], 3, 2, 6, received_at=late_arrival),
        *(make_sale(d, 3, 9, 5) for d in days[260:]),
        make_sale(
            day("0001-01-01"), -5, MAX_ID, 1, received_at=instant("2017-12-01 12:00")
        ),
        make_sale(day("1969-12-31"), -5, MAX_ID, 2),
        make_sale(last_day, -5, MAX_ID, 3, received_at=instant("2018-01-01 12:00")),
        *(
            make_sale(last_day, 4, 4, None),
            make_sale(None, 4, 5, 1),
            make_sale(None, 1, 1, 50),
        ),
        *[
            make_sale(last_day, None, 1, 1),
            make_sale(last_day, 1, None, 1),
            make_sale(None, None, None, None),
        ]
        * 2,
        make_sale(day("2018-03-01"), 1, 1, None),
    ]


def _build_uploads() -> list[dict]:
    def make_csv(store: int, start_offset: int, n_days: int) -> str:
        offsets = range(start_offset, start_offset + n_days)
        lines = (f"{day('2017-11-01', n)},{store},1,{n % 7 + 5}" for n in offsets)
        return "\n".join([HEADER, *lines])

    edge_case_names = [
        "_a.csv",
        ".b",
        "../c.csv",
        "50%+a%20b.csv",
        "d:e[1]*.csv",
        "ñ" * 120,
        "",
        "x=1",
    ]
    valid_lines = [
        '"2017-12-02","1","1","8"',
        "2017-12-02,+001,01,-3,extra",
        "0001-01-01,7,7,0",
    ]
    test_csv = "id,date,store,item\n1,2018-02-01,1,1\n1,2018-02-02,1,1\n2,soon,1,1\n3,2018-02-01,7,7\n"
    return [
        make_upload(2, "a.csv", make_csv(1, 0, 40)),
        make_upload(3, "a.csv", make_csv(9, 0, 5)),
        make_upload(
            1, "a.csv", make_csv(9, 0, 6), uploaded_at=instant("2018-01-08 07:00")
        ),
        make_upload(
            4, "A.csv", "\ufeff" + make_csv(1, 40, 30).replace("\n", "\r\n") + "\r\n"
        ),
        make_upload(
            5,
            "bad lines.csv",
            "\n".join(["", "  \r", HEADER, *MALFORMED_LINES, " ", *valid_lines]),
        ),
        make_upload(
            6, "no header.csv", "2017-12-05,5,5,1\n2018-01-05,5,5,2\n2018-01-06,5,5,3\n"
        ),
        make_upload(7, "empty.csv", ""),
        make_upload(8, "header only.csv", HEADER),
        make_upload(9, "a.csv", make_csv(9, 0, 5), "Train"),
        make_upload(
            10, "b.csv", test_csv + ",2018-02-01,1,1\n5,2018-03-01,1,1\n6,,,\n", "test"
        ),
        make_upload(
            11,
            "B.csv",
            "id,date,store,item\n5,2018-04-01,2,1\n9,2018-04-01,2,1",
            "test",
        ),
        make_upload(
            12,
            "s.csv",
            "id,sales\n1,0\n1,0\n2,0\n3,\n4,0\n5,0\n6\nsum,0",
            "sample_submission",
        ),
        *(
            make_upload(20 + n, name, make_csv(2, 3 * n, 3))
            for n, name in enumerate(edge_case_names)
        ),
    ]


def _build_forecasts() -> list[dict]:
    run_dates = [day("2017-11-01"), day("2017-12-01"), day("2018-01-08")]
    overrides = itertools.cycle(
        [
            *(
                {"yhat": None},
                {"yhat": nan},
                {"yhat": -inf},
                {"y": nan},
                {"y": inf},
                {"y": None},
            ),
            *(
                {"yhat_lower": None},
                {"yhat_upper": inf},
                {"yhat_lower": 99.0},
                {"y": 0.0},
            ),
            {
                "interval_width": 0.8,
                "seasonality_mode": "additive",
                "yearly_seasonality": False,
            },
            *[{}] * 8,
        ]
    )
    rows = []
    for run_no, run_date in enumerate(run_dates):
        for n in range(-30, 90):
            ds, is_history = run_date + timedelta(n), n < 0
            y = 20.0 + n * 7 % 13 if is_history else None
            rows.append(make_forecast_row(run_date, 1, 1, ds, y, 26.5 + run_no))
            rows.append(
                make_forecast_row(run_date, 2, 2, ds, y, 12.0 - run_no)
                | next(overrides)
            )
            rows.append(
                make_forecast_row(run_date, 1, 3, ds, 0.0 if is_history else None, 0.0)
            )
            if run_no != 1:
                rows.append(
                    make_forecast_row(
                        run_date, 1, 2, ds, 7.0 if is_history else None, 4.0
                    )
                )
            if not is_history and (run_no != 1 or n < 3):
                rows.append(make_forecast_row(run_date, 3, 9, ds, None, 5.25 * run_no))
    return rows


def _build_models() -> list[dict]:
    newer = {"training_date": day("2018-01-02")}
    invalid_overrides = [
        *(
            {name: None}
            for name in ("k", "ds_min", "weekly", "growth", "daily_seasonality")
        ),
        *({"k": nan}, {"m": -inf}, {"weekly": [0.1, None]}, {"yearly": [nan, 0.0]}),
        *(
            {"y_scale": 0.0},
            {"sigma": -0.1},
            {"interval_width": 1.0},
            {"interval_width": nan},
        ),
        *({"ds_min": day("2017-11-30")}, {"deltas": [0.1]}, {"weekly": [0.1]}),
        *({"growth": "logistic"}, {"seasonality_mode": "Additive"}),
    ]
    trend_only = {
        "changepoints": [],
        "deltas": [],
        "weekly": [],
        "yearly": [],
        "sigma": 0.0,
    }
    return [
        model(50, 1, 1),
        model(7, 1, 1, k=-0.9, **newer),
        model(6, 1, 1, k=0.9, **newer),
        *(
            model(100 + n, 1, 1, **newer, **override)
            for n, override in enumerate(invalid_overrides)
        ),
        model(8, 1, 2, seasonality_mode="additive", interval_width=0.8),
        model(9, 1, 3, **trend_only),
        model(10, 2, 1, sigma=nan),
        model(
            11,
            2,
            2,
            changepoints=[1.2, -0.5, 0.4],
            deltas=[0.3, 0.1, -2.0],
            weekly=[0.05] * 12,
        ),
        model(12, -5, MAX_ID, ds_min=day("2017-11-29"), interval_width=0.5),
    ]


def _build_requests() -> list[dict]:
    series = [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (-5, MAX_ID),
        (None, 1),
        (1, None),
    ]
    times = ["2017-12-01 23:59:59", "2017-12-02", "2018-01-02 12:00", "2018-01-03"]
    arrivals = itertools.cycle(map(instant, [*times, "1969-12-31 23:30"]))
    rows = [
        {
            "request_id": n,
            "received_at": next(arrivals),
            "date": text,
            "store": store,
            "item": item,
        }
        for n, (text, (store, item)) in enumerate(
            itertools.product(REQUEST_DATES, series)
        )
    ]
    return rows + rows[::4] + rows[:1] * 50


def _build_tracked_runs() -> list[dict]:
    def make_entries(*pairs: tuple) -> list[dict]:
        return [{"name": name, "value": value} for name, value in pairs]

    metrics = [
        make_entries(("rmse", 2.0), ("mae", 1.0), ("mse", 4.0)),
        make_entries(("rmse", 0.5), ("rmse", 3.0), ("RMSE", 0.1)),
        make_entries(("rmse", 0.5), ("rmse", None), ("mae", inf)),
        [None, *make_entries((None, 1.0), ("rmse", 2.0))],
        *(make_entries(("rmse", nan)), [], None),
    ]
    params = [
        make_entries(
            ("store", "004"),
            ("item", "17"),
            ("interval_width", "0.95"),
            ("growth", "linear"),
        ),
        make_entries(("store", "-4"), ("item", "9" * 25), ("interval_width", ".5")),
        make_entries(
            ("seasonality_mode", "additive"),
            ("yearly_seasonality", "True"),
            ("item", "1\n"),
        ),
        make_entries(
            ("weekly_seasonality", "true"),
            ("daily_seasonality", "False"),
            ("store", None),
        ),
        *(
            make_entries(("interval_width", "1e-1"), ("interval_width", "1")),
            [],
            None,
            [None],
        ),
    ]
    times = [
        "2017-03-01 00:00",
        "2017-03-01 23:59:59",
        "2017-03-01 23:59:59",
        "2017-03-02 00:00",
    ]
    combinations = itertools.product(
        ["base", "Base", "año 2"],
        ["store=4_item17", "Store=4_item17", "solo", None],
        times,
    )
    return [
        {
            "run_id": n * 37 % 101,
            "experiment": experiment,
            "run_name": run_name,
            "started_at": instant(started_at),
            "status": ("FINISHED", "FINISHED", "FINISHED", "FAILED", "finished")[n % 5],
            "metrics": metrics[n % len(metrics)],
            "params": params[n % len(params)],
        }
        for n, (experiment, run_name, started_at) in enumerate(combinations)
    ]


def _build_warehouse_tables() -> dict[str, list[dict]]:
    quantities = itertools.cycle(
        [3.0, 1.5, 8.0, nan, 2.0, None, 4.0, inf, -1.0, 6.0, 5.0]
    )
    ship_dates = [datetime(1999, 1, 1, 23, 30) + timedelta(n) for n in range(20)]
    line_items = [
        {
            "l_suppkey": s,
            "l_partkey": p,
            "l_shipdate": ship_date,
            "l_quantity": next(quantities),
        }
        for s, p, ship_date in itertools.product(
            [1, 2, 3, 9, None], [1, 2, 3], [*ship_dates, None]
        )
    ]
    return {
        "lineitem": line_items + line_items[:30],
        "supplier": [
            {"s_suppkey": k, "s_nationkey": n} for k, n in [(1, 0), (2, 0), (3, None)]
        ],
        "nation": [{"n_nationkey": 0, "n_regionkey": 4}],
        "part": [
            {"p_partkey": k, "p_type": t}
            for k, t in [(1, "BIG"), (2, "big "), (3, None)]
        ],
    }
