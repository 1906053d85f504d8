"""The model that has a closed form, restated in DuckDB SQL. The tests compare the two."""

from starmart.functions.duckdb_sql import DENORMALIZED_FACTS

PRICE_ELASTICITY = f"""
WITH {DENORMALIZED_FACTS},
points AS (
    SELECT product_category, ln(price_per_unit::DOUBLE) AS x, ln(quantity) AS y FROM facts
    WHERE quantity > 0 AND price_per_unit > 0 AND product_category IS NOT NULL
)
SELECT product_category, count(*) AS fact_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY product_category"""
