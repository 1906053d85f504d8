"""Repeat purchase probability using the MBG/NBD model.

Each customer has an individual purchase rate and may churn after any purchase day. Rates are gamma
distributed and churn probabilities are beta distributed (Batislam, Denizel and Filiztekin,
"Empirical validation and comparison of models for customer base analysis", 2007). The model is
fitted to all purchases up to the cutoff, so it needs no horizon-length label window for training.
"""

from __future__ import annotations

from collections.abc import Callable
from math import lgamma

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, datediff, isnull

from starmart.functions.measures import log_bucket
from starmart.operators.joins import lookup_join
from starmart.reports.sales import daily_customer_revenue
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize

_HISTORY_COLUMNS = ("repeats", "recency", "tenure")
_BUCKETS_PER_LOG_UNIT = 5
_DAYS_PER_YEAR = 365

# Priors for the gamma shape and scale (in days), and the beta churn and retention parameters.
_PRIOR = np.array([1.0, 60.0, 1.0, 10.0])
_NEWTON_STEPS = 50


def predict_returns(star: SalesStar, horizon: int = 90) -> DataFrame:
    """Predict the repeat purchase probability of each customer known at the cutoff.

    The cutoff is `horizon` days before the last sale. `returned` is the holdout label and is not
    used for fitting.
    """
    visits = materialize(
        daily_customer_revenue(star).select("customer_id", "full_date"), "days"
    )
    customers = (
        lookup_join(
            visits,
            materialize(_compute_sales_weighted_time(visits, horizon), "clock"),
            ["full_date"],
            "left",
        )
        .groupBy("customer_id")
        .agg(
            (count("age") - 1).alias("repeats"),
            F.min("age").alias("recency_days"),
            F.min("trade_since").alias("recency"),
            F.max("trade_since").alias("tenure"),
            bool_or(isnull("age")).alias("returned"),
        )
    )
    customers = materialize(customers.dropna(subset="recency_days"), "customers")
    probability = _return_probability(_fit_parameters(customers), horizon).alias(
        "probability"
    )
    return customers.select("customer_id", "recency_days", "returned", probability)


def _compute_sales_weighted_time(visits: DataFrame, horizon: int) -> DataFrame:
    """Return each trading day's age at the cutoff, in calendar days and in sales-weighted days.

    The weighted age is the number of later visits divided by the last year's daily mean, so
    inactivity counts for more in peak season than in the off-season.
    """
    daily_counts = materialize(visits.groupBy("full_date").count(), "calendar")
    age = datediff(daily_counts.agg(F.max("full_date")).scalar(), "full_date") - horizon
    history = daily_counts.withColumn("age", age).filter("age >= 0")
    last_year = history.filter(
        col("age") < history.agg(F.min("age")).scalar() + _DAYS_PER_YEAR
    )
    daily_mean = last_year.agg(F.sum("count") / (F.max("age") + 1)).scalar()
    visits_since = F.sum("count").over(Window.orderBy("age")) - col("count")
    return history.select(
        "full_date", "age", (visits_since / daily_mean).alias("trade_since")
    )


def _fit_parameters(customers: DataFrame) -> list[float]:
    """Fit maximum a posteriori (MAP) parameters to the bucketed histories of all customers."""
    buckets = (log_bucket(name, _BUCKETS_PER_LOG_UNIT) for name in _HISTORY_COLUMNS)
    cells = (
        customers.groupBy(*buckets)
        .agg(count("*"), *map(avg, _HISTORY_COLUMNS))
        .collect()
    )
    counts, repeats, recency, tenure = np.array(sorted(cells)).reshape(-1, 7).T[3:]
    unique_repeats, inverse = np.unique(repeats, return_inverse=True)

    def log_pochhammer(x: float) -> np.ndarray:
        return np.array([lgamma(x + n) - lgamma(x) for n in unique_repeats])[inverse]

    def log_posterior(log_ratios: np.ndarray) -> float:
        shape, scale, churn_a, churn_b = _PRIOR * np.exp(log_ratios)
        log_active = np.log(churn_b + repeats) - (shape + repeats) * np.log(
            scale + tenure
        )
        log_churned = np.log(churn_a) - (shape + repeats) * np.log(
            scale + tenure - recency
        )
        log_mix = np.logaddexp(log_active, log_churned) - np.log(
            churn_a + churn_b + repeats
        )
        log_coef = (
            log_pochhammer(shape)
            + log_pochhammer(churn_b)
            - log_pochhammer(churn_a + churn_b)
        )
        return (
            counts @ (shape * np.log(scale) + log_coef + log_mix)
            - log_ratios @ log_ratios / 2
        )

    return (_PRIOR * np.exp(_maximise(log_posterior, len(_PRIOR)))).tolist()


def _return_probability(parameters: list[float], horizon: int) -> Column:
    shape, scale, churn_a, churn_b = parameters
    events = shape + col("repeats")
    exposure = scale + col("tenure")
    active_weight = (churn_b + col("repeats")) * F.pow(
        1 - col("recency") / exposure, events
    )
    p_active = active_weight / (active_weight + churn_a)
    return p_active * (1 - F.pow(exposure / (exposure + horizon), events))


def _maximise(objective: Callable[[np.ndarray], float], num_params: int) -> np.ndarray:
    """Maximise `objective` using Newton's method with finite differences, starting from 0.

    Each step follows an ascent direction and is clipped to a norm of at most 1.
    """
    deltas = 1e-3 * np.eye(num_params)

    def gradient(func: Callable, x: np.ndarray) -> np.ndarray:
        return np.array([func(x + delta) - func(x - delta) for delta in deltas]) / (
            2 * deltas[0, 0]
        )

    point = np.zeros(num_params)
    for _ in range(_NEWTON_STEPS):
        eigvals, eigvecs = np.linalg.eigh(
            gradient(lambda x: gradient(objective, x), point)
        )
        step = eigvecs @ (
            eigvecs.T @ gradient(objective, point) / np.maximum(abs(eigvals), 1)
        )
        point += step / max(np.linalg.norm(step), 1)
        if np.linalg.norm(step) < 1e-4:
            break
    return point
