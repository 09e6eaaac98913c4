"""Model settings and constants shared by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

SERIES_KEYS = ("store", "item")
DAY_KEYS = (*SERIES_KEYS, "ds")
RUN_KEYS = ("training_date", *SERIES_KEYS)

HORIZON_DAYS = 90
MIN_DAYS_TO_FIT = 2

# The experiment that evaluation runs are logged under, unless a job overrides it.
DEFAULT_EXPERIMENT = "ev_modelosv4"

ADDITIVE = "additive"
MULTIPLICATIVE = "multiplicative"
LINEAR = "linear"

MAX_CHANGEPOINTS = 25
CHANGEPOINT_PERCENT = 80

# Settings saved with every model, forecast row and logged run, in schema order.
SETTING_COLUMNS = (
    "interval_width",
    "growth",
    "daily_seasonality",
    "weekly_seasonality",
    "seasonality_mode",
    "yearly_seasonality",
)


@dataclass(frozen=True)
class Season:
    """A seasonal component, modelled as a Fourier series with ``harmonics`` sine and cosine pairs.

    ``cycle_days`` is the smallest whole number of days after which the pattern repeats exactly.
    """

    name: str
    period_days: float
    harmonics: int
    cycle_days: int

    @property
    def n_terms(self) -> int:
        return 2 * self.harmonics


WEEKLY = Season("weekly", period_days=7.0, harmonics=3, cycle_days=7)
YEARLY = Season("yearly", period_days=365.25, harmonics=10, cycle_days=1461)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters, used both for fitting and to populate ``SETTING_COLUMNS``.

    ``trim_outliers`` excludes days flagged by ``detect_history_outliers`` from the fit and its noise
    estimate, except for nonzero sales that are not outliers among the series' nonzero days.
    """

    interval_width: float = 0.95
    growth: str = LINEAR
    daily_seasonality: bool = False
    weekly_seasonality: bool = True
    seasonality_mode: str = MULTIPLICATIVE
    yearly_seasonality: bool = True
    max_changepoints: int = MAX_CHANGEPOINTS
    trim_outliers: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.interval_width < 1:
            raise ValueError(
                f"interval_width must lie between 0 and 1, not {self.interval_width}"
            )
        if self.growth != LINEAR:
            raise ValueError(
                f"only {LINEAR!r} growth is supported, not {self.growth!r}"
            )
        if self.daily_seasonality:
            raise ValueError("daily totals hold no pattern within the day to fit")
        if self.seasonality_mode not in (ADDITIVE, MULTIPLICATIVE):
            raise ValueError(f"unknown seasonality_mode {self.seasonality_mode!r}")
        if self.max_changepoints < 0:
            raise ValueError("max_changepoints cannot be negative")

    @property
    def seasons(self) -> tuple[Season, ...]:
        season_flags = (
            (WEEKLY, self.weekly_seasonality),
            (YEARLY, self.yearly_seasonality),
        )
        return tuple(season for season, is_enabled in season_flags if is_enabled)


DEFAULT_SETTINGS = ModelSettings()
