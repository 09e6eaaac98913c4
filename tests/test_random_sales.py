"""Randomised tests that no days are dropped at week, bitmask or table period boundaries."""

from __future__ import annotations

import random

import pytest

from shelfcast.queries import modelling, sales
from tests.builders import day, instant, make_sale, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.test_queries_match_sql import REFERENCE_SQL

# Cover the minimum date, the Gregorian calendar cutover, the Unix epoch and recent dates.
START_DATES = ("0001-01-01", "1582-08-01", "1969-10-01", "2017-08-01")


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory) -> str:
    rng, records = random.Random(0), []
    arrival_times = [
        instant(text) for text in ("2017-11-01", "2017-12-15", "2018-01-05")
    ]
    for item in range(120):
        start = rng.choice(START_DATES)
        density = rng.choice([0.02, 0.5, 0.95, 1])
        for offset in range(rng.randrange(70), rng.randrange(60, 260)):
            for _ in range(rng.choice([1, 1, 3]) if rng.random() < density else 0):
                units = rng.choice([None, 0, -(2**31), *range(-3, 60)])
                received_at = rng.choice(arrival_times)
                records.append(
                    make_sale(
                        day(start, offset),
                        item % 3,
                        item,
                        units,
                        received_at=received_at,
                    )
                )
    rng.shuffle(records)
    return write_tables(tmp_path_factory.mktemp("random"), {"sales_records": records})


@pytest.mark.parametrize(
    "query",
    [
        sales.series_stats,
        sales.history_gaps,
        sales.place_changepoints,
        sales.model_features,
        sales.merge_new_sales,
        modelling.weekday_mean_baseline,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, random_dir, query):
    assert_same_rows(
        query(spark, random_dir), run_sql(REFERENCE_SQL[query], random_dir)
    )
