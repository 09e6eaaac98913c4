"""Tests for importing pickled forecasters as model rows without executing any embedded code.

All test files, including the malicious and corrupt ones, are synthetic.
"""

from __future__ import annotations

import os
import pickle
from collections import Counter, OrderedDict, defaultdict, deque
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfcast.operators.models import filter_usable_models
from shelfcast.queries import serving
from tests.builders import model

MODEL = model(0, 4, 17)


class FakeForecaster:
    """Test double for a fitted forecaster, including attributes that the importer ignores."""

    def __init__(self, **overrides) -> None:
        self.growth = "linear"
        self.seasonality_mode = "multiplicative"
        self.interval_width = 0.95
        self.history = pd.DataFrame(
            {"ds": pd.date_range(MODEL["ds_min"], MODEL["ds_max"]), "y": 1}
        )
        self.daily_seasonality = False
        self.weekly_seasonality = True
        self.yearly_seasonality = "auto"
        self.unused = [
            defaultdict(list, a=[1]),
            deque([self]),
            Counter("ab"),
            partial(max, 1),
            {1},
        ]
        self.history_dates = self.history.ds
        self.train_component_cols = pd.crosstab([0, 1], ["weekly", "yearly"])
        self.start = self.history.ds.min()
        self.t_scale = self.history.ds.max() - self.start
        self.y_scale = np.int64(MODEL["y_scale"])
        self.changepoints_t = np.array(MODEL["changepoints"])
        self.seasonalities = OrderedDict(yearly=season(365.25, 10), weekly=season(7, 3))
        self.params = {
            "k": np.array([[MODEL["k"]]]),
            "m": np.array([[MODEL["m"]]]),
            "sigma_obs": np.array([[MODEL["sigma"]]]),
            "delta": np.asfortranarray([MODEL["deltas"]] * 2),
            "beta": np.array([MODEL["yearly"] + MODEL["weekly"]]),
        }
        vars(self).update(overrides)


def season(period: float, order: int) -> dict:
    return {"period": period, "fourier_order": order, "mode": "multiplicative"}


def test_import_returns_one_row_per_file_and_most_models_are_usable(spark, data_dir):
    imported = serving.import_model_files(spark, data_dir)
    file_ids = pq.read_table(f"{data_dir}/model_files.parquet")["file_id"].to_pylist()
    assert sorted(row.model_id for row in imported.collect()) == sorted(file_ids)
    n_valid = imported.where("problem IS NULL").count()
    assert n_valid == filter_usable_models(imported).count() > 0.75 * len(file_ids)
