"""Job entry points that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.models.elasticity import fit_elasticities
from starmart.models.forecast import backtest_forecast
from starmart.models.imputation import backtest_imputation
from starmart.models.recommendations import backtest_recommendations
from starmart.models.repeat_purchase import predict_returns
from starmart.models.segments import segment_customers
from starmart.sources.datasets import read_staging, read_star


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return fit_elasticities(read_star(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_star(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers buy again within 90 days, backtested on the last 90 days of data."""
    return predict_returns(read_star(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per category four weeks ahead, backtested on the latest weeks."""
    return backtest_forecast(read_star(spark, data_dir))


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new categories per customer, backtested on the last 90 days of data."""
    return backtest_recommendations(read_star(spark, data_dir))


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories so those sales are not dropped, backtested on the last month."""
    return backtest_imputation(read_staging(spark, data_dir))
