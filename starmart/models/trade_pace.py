"""Forecast daily sales counts from a time series with one value per trading day.

The baseline is the day-of-week mean. It is adjusted by three signals: the recent sales level, the
same weeks in prior years, and the same date in prior years, which captures holidays. The signal
weights are learned from rolling-origin backtests over the same history.
"""

from __future__ import annotations

import numpy as np

_HALF_LIFE_DAYS = 10

# Regularisation strength for signal weights and weekday factors, in pseudo-days with no effect.
_SIGNAL_PRIOR_DAYS = 2.0
_WEEKDAY_PRIOR_DAYS = 0.5

# Use this low quantile of the per-backtest calibration slopes as a conservative shrinkage factor.
_CONSERVATIVE_QUANTILE = 0.1


def forecast_sales(
    days: np.ndarray, sales: np.ndarray, revenue: np.ndarray, forecast_days: np.ndarray
) -> np.ndarray:
    """Forecast sales counts for consecutive `forecast_days` from the sorted historical `days`.

    Revenue is only loosely correlated with sales counts, so the forecast is shrunk towards the
    overall mean by a factor estimated from backtests against `revenue`.
    """
    weekdays = _weekday(days)
    dow_factors = np.bincount(weekdays, sales / sales.mean(), 7) + _WEEKDAY_PRIOR_DAYS
    dow_factors /= np.bincount(weekdays, minlength=7) + _WEEKDAY_PRIOR_DAYS
    adjusted_sales = sales / dow_factors[weekdays]
    history = _DeseasonalisedHistory(days, adjusted_sales)

    origins = np.append(days, forecast_days[0] - 1)[:, None]
    targets = origins + np.arange(1, len(forecast_days) + 1)
    means, signals = history.signals(origins, targets)
    is_past = targets < forecast_days[0]
    x_train = signals[is_past]
    y_train = (history.on(targets, adjusted_sales) / means - 1)[is_past]
    penalty = _SIGNAL_PRIOR_DAYS * np.eye(signals.shape[-1])
    weights = np.linalg.solve(x_train.T @ x_train + penalty, x_train.T @ y_train).clip(
        0, 1
    )
    deviations = (means * (1 + signals @ weights)).clip(0) * dow_factors[
        _weekday(targets)
    ] - means

    scaled_revenue = (
        revenue * sales.sum() / revenue.sum() if revenue.sum() > 0 else sales
    )
    sum_xy = (deviations * (history.on(targets, scaled_revenue) - means) * is_past).sum(
        axis=1
    )
    sum_xx = (deviations**2 * is_past).sum(axis=1)
    shrinkage_factor = np.quantile(
        (sum_xy + 1) / (sum_xx + 1), _CONSERVATIVE_QUANTILE
    ).clip(0.5, 1)
    return means[-1] + shrinkage_factor * deviations[-1]


class _DeseasonalisedHistory:
    """Sales counts per trading day with the day-of-week effect removed."""

    def __init__(self, days: np.ndarray, sales: np.ndarray):
        self._days, self._pace = days, sales
        self._mean = np.cumsum(sales) / np.arange(1, len(sales) + 1)
        log_weights = (days - days[0]).astype(int) * np.log(2) / _HALF_LIFE_DAYS
        log_sum, log_norm = np.logaddexp.accumulate(
            [log_weights + np.log(sales), log_weights], axis=1
        )
        self._recent = np.exp(log_sum - log_norm)

    def on(self, days: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Look up `days` in `values` (one per trading day), returning 0 for non-trading days."""
        indices = self._last_by(days)
        return np.where(self._days[indices] == days, values[indices], 0)

    def signals(
        self, origins: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expanding mean at each origin and three signals per target, relative to it."""
        means = self._mean[self._last_by(origins)]
        ewma = self._recent[self._last_by(origins)]
        lag_ewma = np.zeros(origins.shape)
        lag_sales = np.zeros(targets.shape)
        years = np.unique(origins.astype("M8[Y]")).astype(int)
        for lag in np.unique(abs(years[:, None] - years))[1:]:
            lag_origins = _years_before(origins, lag)
            has_history = lag_origins >= self._days[0] + _HALF_LIFE_DAYS
            lag_ewma += has_history * self._recent[self._last_by(lag_origins)]
            lag_sales += has_history * self.on(_years_before(targets, lag), self._pace)
        by_date = ewma * np.divide(
            lag_sales, lag_ewma, out=np.ones(targets.shape), where=lag_ewma > 0
        )
        by_season = by_date.mean(axis=1, keepdims=True)
        adjustments = np.broadcast_arrays(
            ewma - means, by_season - ewma, by_date - by_season
        )
        return means, np.stack(adjustments, axis=-1) / means[..., None]

    def _last_by(self, days: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._days, days, side="right") - 1


def _weekday(days: np.ndarray) -> np.ndarray:
    return days.astype(int) % 7


def _years_before(days: np.ndarray, years: int) -> np.ndarray:
    months = days.astype("M8[M]")
    return (months - 12 * years).astype("M8[D]") + (days - months)
