"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    var_pop,
)

from starmart.reports.customers import rfm_measures
from starmart.session import run_in_parallel
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize, temporary_tables

_RFM_COLUMNS = ("recency_days", "purchase_days", "revenue")
_KMEANS_RUNS = 4
_MAX_ITERATIONS = 100
_CENTRE_TOLERANCE = 0.005

# Grid cell widths in standard deviations, from coarse to practically exact.
_CELL_WIDTHS = (0.05, 1e-3, 1e-5, 1e-12)

# Maximum acceptable within-cell sum of squares, as a fraction of the clustering cost.
_MAX_GRID_ERROR = 0.01


def segment_customers(star: SalesStar, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM measures and segment, numbered from 0 by ascending spend.

    The three measures are log-transformed and standardised before clustering.
    """
    customers = rfm_measures(star)
    log_rfm = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    moments = customers.agg(*(struct(avg(x), stddev_pop(x)) for x in log_rfm)).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", lit(0))
    features = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_rfm, moments)
    ]
    with temporary_tables(customers.sparkSession):
        model = _fit_kmeans(customers, features, num_segments)
    centres = sorted(model.clusterCenters(), key=lambda centre: centre[-1])
    distances = array(
        *(
            sum((x - float(coord)) ** 2 for x, coord in zip(features, centre))
            for centre in centres
        )
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest.cast("int"))


def _fit_kmeans(
    customers: DataFrame, features: list[Column], num_segments: int
) -> KMeansModel:
    """Run k-means with several seeds on weighted grid cell means and return the lowest-cost model.

    Customers are scanned once per grid. Iterations run on the cells, whose count levels off as the
    number of customers grows. A finer grid is only tried if the quantisation error is too high.
    """
    for width in _CELL_WIDTHS:
        cells = customers.groupBy(*(floor(x / width) for x in features)).agg(
            array(*map(avg, features)).alias("mean"),
            count("*").alias("weight"),
            (sum(map(var_pop, features)) * count("*")).alias("spread"),
        )
        cells = materialize(cells.select("mean", "weight", "spread"), "cells")
        train_df = cells.select(array_to_vector("mean").alias("features"), "weight")
        make_kmeans = partial(
            KMeans,
            k=num_segments,
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
            tol=min(_CENTRE_TOLERANCE, width),
            solver="row",  # The block solver fails with fewer distinct points than clusters.
        )
        runs = [make_kmeans(seed=seed) for seed in range(_KMEANS_RUNS)]
        models = run_in_parallel(
            cells.sparkSession, *(partial(run.fit, train_df) for run in runs)
        )
        best = min(models, key=lambda model: model.summary.trainingCost)
        if (
            cells.agg(F.sum("spread")).first()[0]
            <= _MAX_GRID_ERROR * best.summary.trainingCost
        ):
            break
    return best
