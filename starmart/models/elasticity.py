"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, log, try_divide, var_pop, when

from starmart.reports.sales import sales
from starmart.retail import PRODUCT
from starmart.sources.datasets import SalesStar


def fit_elasticities(star: SalesStar) -> DataFrame:
    """Fit an OLS regression of ln(quantity) on ln(price) per category in a single aggregation.

    A constant price yields null estimates. A constant quantity yields a zero slope and a null
    r_squared. Both cases are detected by comparing min and max, because floating-point error can
    leave the variance slightly off zero.
    """
    valid_sales = sales(star, PRODUCT).filter("quantity > 0 AND price_per_unit > 0")
    x, y = log("price_per_unit"), log("quantity")
    moments = valid_sales.groupBy("product_category").agg(
        count("*").alias("fact_count"),
        (F.min("price_per_unit") < F.max("price_per_unit")).alias("prices_vary"),
        (F.min("quantity") < F.max("quantity")).alias("quantities_vary"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop(x).alias("variance_x"),
        var_pop(y).alias("variance_y"),
        covar_pop(x, y).alias("covariance"),
    )
    ols_slope = try_divide(moments.covariance, moments.variance_x)
    slope = when(
        moments.prices_vary, when(moments.quantities_vary, ols_slope).otherwise(0.0)
    )
    r_squared = try_divide(slope * moments.covariance, moments.variance_y)
    return moments.select(
        "product_category",
        "fact_count",
        slope.alias("elasticity"),
        (moments.mean_y - slope * moments.mean_x).alias("intercept"),
        when(moments.quantities_vary, r_squared).alias("r_squared"),
    )
