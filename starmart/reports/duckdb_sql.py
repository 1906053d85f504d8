"""What the reports return, restated in DuckDB SQL. The tests compare the two."""

from starmart.functions.duckdb_sql import (
    DATED_STAGING,
    DENORMALIZED_FACTS,
    LATEST_FIRST,
)

_BY_DAY_AND_CATEGORY = f"""{DENORMALIZED_FACTS},
sales AS (SELECT * FROM facts WHERE full_date IS NOT NULL AND product_category IS NOT NULL)"""

_BY_DAY_AND_CUSTOMER = f"""{DENORMALIZED_FACTS},
sales AS (SELECT * FROM facts WHERE full_date IS NOT NULL AND customer_id IS NOT NULL)"""

REVENUE_ROLLUP = f"""
WITH {_BY_DAY_AND_CATEGORY}
SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year'
        WHEN product_category IS NULL THEN 'month' ELSE 'category' END AS level,
    year, month, product_category, count(*) AS fact_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, year(full_date)::INT AS year, month(full_date)::INT AS month FROM sales)
GROUP BY ROLLUP (year, month, product_category)"""

DEMOGRAPHIC_CUBE = """
SELECT grouping(gender, age_band, product_category)::INT AS rolled_up, gender, age_band,
    product_category, count(*) AS fact_count, count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_amount), 0) AS revenue
FROM (
    SELECT *, age - (age % 10 + 10) % 10 AS age_band FROM stored_fact_sales
    JOIN stored_dim_customer USING (customer_key) JOIN stored_dim_product USING (product_key)
)
GROUP BY CUBE (gender, age_band, product_category) HAVING count(*) > 0"""

WEEKDAY_REVENUE = f"""
WITH {_BY_DAY_AND_CATEGORY}
SELECT product_category, upper(dayname(full_date)) AS weekday,
    count(DISTINCT full_date) AS trading_days, count(*) AS fact_count, sum(amount) AS revenue,
    revenue::DOUBLE / trading_days AS revenue_per_day,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY product_category), 0) AS revenue_share
FROM sales GROUP BY 1, 2"""

MONTHLY_GROWTH = f"""
WITH {_BY_DAY_AND_CATEGORY},
months AS (
    SELECT product_category, date_trunc('month', full_date)::DATE AS month_start,
        sum(amount) AS revenue
    FROM sales GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_month, y.revenue AS previous_year,
    CASE WHEN y.revenue > 0 THEN (m.revenue - y.revenue)::DOUBLE / y.revenue END AS yearly_growth,
    sum(m.revenue) OVER (PARTITION BY m.product_category, year(m.month_start)
        ORDER BY m.month_start) AS year_to_date
FROM months m
LEFT JOIN months p
    ON p.product_category = m.product_category AND p.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months y
    ON y.product_category = m.product_category AND y.month_start + INTERVAL 1 YEAR = m.month_start
"""

TRAILING_REVENUE = f"""
WITH {_BY_DAY_AND_CATEGORY},
grid AS (
    SELECT product_category, unnest((SELECT list(DISTINCT full_date) FROM stored_dim_date))
        AS full_date
    FROM (SELECT DISTINCT product_category FROM sales)
),
days AS (
    SELECT product_category, full_date, coalesce(sum(amount), 0) AS revenue
    FROM grid LEFT JOIN sales USING (product_category, full_date)
    WHERE full_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (w RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d
FROM days WINDOW w AS (PARTITION BY product_category ORDER BY full_date)"""

CALENDAR_GAPS = f"""
WITH {_BY_DAY_AND_CATEGORY},
days AS (
    SELECT *, lead(full_date) OVER (PARTITION BY product_category ORDER BY full_date) AS next_date
    FROM (SELECT DISTINCT product_category, full_date FROM sales)
)
SELECT product_category, full_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - full_date - 1)::INT AS gap_days
FROM days WHERE gap_days > 0"""

TOP_CUSTOMERS_BY_CATEGORY = f"""
WITH {_BY_DAY_AND_CATEGORY}
SELECT year(full_date)::INT AS year, product_category,
    (row_number() OVER (PARTITION BY year, product_category
        ORDER BY sum(amount) DESC, customer_id))::INT AS place,
    customer_id, count(*) AS fact_count, sum(amount) AS revenue
FROM sales WHERE customer_id IS NOT NULL GROUP BY 1, 2, 4 QUALIFY place <= 10"""

CUSTOMER_LIFETIME = f"""
WITH {_BY_DAY_AND_CUSTOMER},
paced AS (
    SELECT *, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap
    FROM sales
),
favourites AS (
    SELECT customer_id, product_category AS top_category
    FROM sales WHERE product_category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_category) = 1
)
SELECT customer_id, min(full_date) AS first_date, max(full_date) AS last_date,
    count(DISTINCT full_date) AS purchase_days, count(*) AS fact_count, sum(amount) AS revenue,
    nullif(max(gap), 0)::INT AS longest_gap, top_category
FROM paced LEFT JOIN favourites USING (customer_id) GROUP BY ALL"""

CUSTOMER_RFM = f"""
WITH {_BY_DAY_AND_CUSTOMER},
customers AS (
    SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
        count(DISTINCT full_date) AS purchase_days, sum(amount) AS revenue
    FROM sales GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customers"""

CUSTOMER_ABC = f"""
WITH {DENORMALIZED_FACTS},
customers AS (
    SELECT customer_id, sum(amount) AS revenue FROM facts WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING revenue > 0
)
SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS running_revenue,
    CASE WHEN (running_revenue - revenue) * 5 < sum(revenue) OVER () * 4 THEN 'A'
        WHEN (running_revenue - revenue) * 20 < sum(revenue) OVER () * 19 THEN 'B'
        ELSE 'C' END AS abc_class
FROM customers WINDOW w AS (ORDER BY revenue DESC, customer_id)"""

COHORT_RETENTION = f"""
WITH {_BY_DAY_AND_CUSTOMER},
cohorts AS (
    SELECT customer_id, date_trunc('month', min(full_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(amount) AS revenue
FROM sales JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH {_BY_DAY_AND_CUSTOMER},
visits AS (
    SELECT DISTINCT customer_id, full_date AS visited,
        min(full_date) OVER (PARTITION BY customer_id) AS first_date
    FROM sales
)
SELECT full_date, count(*) FILTER (first_date = full_date) AS new_customers,
    count(*) FILTER (visited = full_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (visited > full_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT full_date FROM sales)
JOIN visits ON visited BETWEEN full_date - 29 AND full_date
GROUP BY full_date"""

CATEGORY_PAIRS = f"""
WITH {_BY_DAY_AND_CATEGORY},
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_category) AS baskets
    FROM (SELECT DISTINCT customer_id, full_date, product_category FROM sales)
    WHERE customer_id IS NOT NULL
)
SELECT a.product_category AS category_a, b.product_category AS category_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    baskets_both::DOUBLE * (SELECT count(DISTINCT (customer_id, full_date)) FROM items)
        / (baskets_a::DOUBLE * baskets_b) AS lift
FROM items a JOIN items b USING (customer_id, full_date)
WHERE category_a < category_b GROUP BY 1, 2, 4, 5"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE {DENORMALIZED_FACTS},
items AS (
    SELECT DISTINCT customer_id, product_category, count(DISTINCT customer_id) OVER () AS n
    FROM facts WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
),
holders(customer_id, n, categories) AS (
    SELECT DISTINCT customer_id, n, []::VARCHAR[] FROM items
    UNION ALL
    SELECT customer_id, n, list_append(categories, product_category) AS larger
    FROM holders JOIN items USING (customer_id, n)
    WHERE coalesce(product_category > categories[-1], true)
    QUALIFY 50 * count(*) OVER (PARTITION BY larger) >= greatest(n, 250)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS customers, customers / n AS support
FROM holders WHERE len(categories) > 0 GROUP BY categories, n"""

RETURNS_WITH_PURCHASES = f"""
WITH {DENORMALIZED_FACTS}
SELECT r.sales_key, r.customer_id, r.product_category, r.full_date AS return_date, r.total_amount,
    p.sales_key AS purchase_key, (r.full_date - p.full_date)::INT AS days_since,
    (r.price_per_unit - p.price_per_unit)::DECIMAL(12,2) AS price_difference
FROM facts r LEFT JOIN (FROM facts WHERE quantity > 0) p ON p.customer_id = r.customer_id
    AND p.product_category = r.product_category AND p.full_date <= r.full_date
WHERE r.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY r.sales_key ORDER BY p.full_date DESC, p.sales_key DESC) = 1"""

REVENUE_RESTATEMENTS = f"""
WITH {DATED_STAGING},
received AS (
    SELECT *, date_trunc('month', received_at)::DATE AS arrival,
        date_trunc('month', full_date)::DATE AS sales_month
    FROM dated WHERE transaction_id IS NOT NULL
),
closes AS (SELECT DISTINCT arrival AS close_month FROM received),
standing AS (
    FROM received JOIN closes ON arrival <= close_month
    QUALIFY row_number() OVER (PARTITION BY transaction_id, close_month ORDER BY {LATEST_FIRST}) = 1
),
known AS (
    SELECT sales_month, close_month, count(transaction_id) AS transactions,
        coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT DISTINCT sales_month FROM received WHERE sales_month IS NOT NULL)
    CROSS JOIN closes LEFT JOIN standing USING (sales_month, close_month) GROUP BY ALL
)
SELECT *, transactions - lag(transactions, 1, 0) OVER months AS transactions_change,
    revenue - lag(revenue, 1, 0) OVER months AS revenue_change
FROM known WINDOW months AS (PARTITION BY sales_month ORDER BY close_month)
QUALIFY transactions_change <> 0 OR revenue_change <> 0"""
