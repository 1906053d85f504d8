"""What the quality jobs return, restated in DuckDB SQL. The tests compare the two."""

from starmart.functions.duckdb_sql import DATED_STAGING, csv_fields_sql
from starmart.retail import WIDE_LAYOUT, WIDE_STAR

STAGING_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{field.column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count, coalesce(max(n), 0) AS top_count,
    {"max(strlen(v))" if field.data_type == "string" else "NULL"}::INT AS max_bytes,
    {"NULL" if field.data_type == "string" else "min(v)"}::DECIMAL(38, 2) AS min_value,
    {"NULL" if field.data_type == "string" else "max(v)"}::DECIMAL(38, 2) AS max_value
FROM (SELECT {field.column} AS v, count(v) OVER (PARTITION BY v) AS n FROM staged_transactions)"""
    for field in WIDE_LAYOUT.fields
)

STRICT_SCHEMA_MISFITS = f"""
WITH {DATED_STAGING},
problems AS (
    SELECT transaction_id AS id, received_at,
        CASE WHEN strlen(transaction_id) > 50 THEN 'too_long' END AS transaction_id,
        CASE WHEN transaction_date IS NULL THEN 'missing'
            WHEN full_date IS NULL THEN 'invalid' END AS transaction_date,
        CASE WHEN strlen(customer_id) > 50 THEN 'too_long' END AS customer_id,
        CASE WHEN strlen(gender) > 10 THEN 'too_long' END AS gender,
        CASE WHEN age IS NULL THEN 'missing' END AS age,
        CASE WHEN strlen(product_category) > 50 THEN 'too_long' END AS product_category,
        CASE WHEN quantity IS NULL THEN 'missing' END AS quantity,
        CASE WHEN price_per_unit IS NULL THEN 'missing' END AS price_per_unit,
        CASE WHEN total_amount IS NULL THEN 'missing'
            WHEN abs(total_amount) >= 100000000 THEN 'too_large' END AS total_amount
    FROM dated
)
SELECT id AS transaction_id, received_at, column_name, problem
FROM (UNPIVOT problems ON COLUMNS(* EXCLUDE (id, received_at)) INTO NAME column_name VALUE problem)
"""

DATE_TEXT_AUDIT = f"""
WITH {DATED_STAGING}
SELECT transaction_date,
    CASE WHEN transaction_date IS NULL THEN 'missing' WHEN full_date IS NULL THEN 'invalid'
        ELSE 'collision' END AS problem,
    full_date, count(*) AS row_count
FROM dated GROUP BY transaction_date, full_date
QUALIFY full_date IS NULL OR count(*) OVER (PARTITION BY full_date) > 1"""

AMOUNT_MISMATCHES = """
SELECT transaction_id, received_at, quantity, price_per_unit, total_amount,
    (quantity::DECIMAL(20, 0) * price_per_unit)::DECIMAL(38, 2) AS expected_amount,
    total_amount - expected_amount AS difference
FROM staged_transactions WHERE difference <> 0"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT transaction_id, received_at, product_category, price_per_unit FROM staged_transactions
    WHERE product_category IS NOT NULL AND price_per_unit IS NOT NULL
), quartiles AS (
    SELECT product_category,
        list_sort(list(price_per_unit))[(count(*) + 3) // 4] AS q1,
        list_sort(list(price_per_unit))[(3 * count(*) + 3) // 4] AS q3
    FROM priced GROUP BY product_category
)
SELECT *, CASE WHEN price_per_unit < q1 THEN 'low' ELSE 'high' END AS side
FROM priced JOIN quartiles USING (product_category)
WHERE price_per_unit NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)"""

CATEGORY_SPELLINGS = """
SELECT product_category, count(*) AS row_count,
    first_value(product_category) OVER (w ORDER BY count(*) DESC, product_category)
        AS canonical_category,
    count(*) OVER w AS spellings
FROM staged_transactions WHERE product_category IS NOT NULL GROUP BY product_category
WINDOW w AS (PARTITION BY lower(regexp_replace(trim(product_category, ' '), ' +', ' ', 'g')))"""

LOST_TRANSACTIONS = f"""
WITH {DATED_STAGING}
SELECT * EXCLUDE (received_at, full_date, date_key, loadable), customer_id IS NULL AS no_customer,
    product_category IS NULL AS no_category, full_date IS NULL AS no_date
FROM dated WHERE NOT loadable"""

CUSTOMER_FANOUT = f"""
WITH {DATED_STAGING}
SELECT customer_id, count(DISTINCT (gender, age)) AS members, count(*) AS staged_rows,
    count(*) FILTER (loadable) * (members - 1) AS extra_facts,
    coalesce(sum(total_amount) FILTER (loadable), 0) * (members - 1) AS extra_amount
FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING members > 1"""

REVENUE_BRIDGE = f"""
WITH {DATED_STAGING},
weighted AS (
    SELECT *, coalesce(total_amount, 0)::DECIMAL(24, 2) AS amount,
        count(DISTINCT (gender, age)) OVER (PARTITION BY customer_id) AS k
    FROM dated
)
SELECT date_trunc('month', full_date)::DATE AS month_start, count(*) AS staged_rows,
    count(*) FILTER (NOT loadable) AS lost_rows, sum(if(loadable, k - 1, 0))::BIGINT AS extra_rows,
    sum(if(loadable, k, 0))::BIGINT AS fact_rows, sum(amount) AS staged_amount,
    sum(if(loadable, 0, amount)) AS lost_amount,
    sum(if(loadable, amount * (k - 1), 0)) AS extra_amount,
    sum(if(loadable, amount * k, 0)) AS fact_amount
FROM weighted GROUP BY ALL"""

FEED_COLUMN_ORDER = f"""
WITH first_lines AS (
    SELECT file_name, regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') AS line
    FROM feed_lines WHERE trim(line_text, ' ') <> '' GROUP BY file_name
), fields AS (
    SELECT file_name, unnest(range(1, 10)) AS expected, unnest({WIDE_LAYOUT.columns}) AS name,
        len(names) + 1 - list_position(list_reverse(names), unnest({WIDE_LAYOUT.headers})) AS found
    FROM (SELECT *, {csv_fields_sql("line", skip_spaces=True)} AS names FROM first_lines)
)
SELECT file_name,
    CASE WHEN count(found) = 0 THEN 'absent' WHEN count(found) < 9 THEN 'incomplete'
        WHEN bool_and(found = expected) THEN 'in_order' ELSE 'reordered' END AS header,
    coalesce(string_agg(name, ',' ORDER BY expected) FILTER (found <> expected), '') AS misplaced
FROM fields GROUP BY file_name"""

ARRIVAL_DELAYS = f"""
WITH {DATED_STAGING},
months AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start, count(*) AS n,
        list_sort(list((received_at::DATE - full_date)::INT)) AS days
    FROM dated WHERE full_date IS NOT NULL GROUP BY 1
)
SELECT month_start, days[(n + 1) // 2] AS median_days, days[(95 * n + 99) // 100] AS p95_days,
    days[(99 * n + 99) // 100] AS p99_days, days[n] AS max_days
FROM months"""

REDELIVERED_FILES = """
SELECT file_name, len(lines) AS line_count,
    min(file_name) OVER (PARTITION BY lines) AS original_file, original_file <> file_name AS is_copy
FROM (SELECT file_name, list(line_text ORDER BY line_no) AS lines FROM feed_lines GROUP BY ALL)"""

REPEATED_TRANSACTION_IDS = """
SELECT transaction_id, count(*) AS row_count,
    count(DISTINCT (transaction_date, customer_id, gender, age, product_category, quantity,
        price_per_unit, total_amount)) AS versions,
    count(DISTINCT customer_id) AS customer_ids,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM staged_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

STAGING_WAREHOUSE_DIFF = """
WITH staged AS (
    SELECT transaction_id, count(*) AS n,
        list_sort(list(DISTINCT (quantity, price_per_unit, total_amount)::VARCHAR)) AS measures
    FROM staged_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), warehoused AS (
    SELECT transaction_id, count(*) AS n,
        list_sort(list(DISTINCT (quantity, price_per_unit, total_amount)::VARCHAR)) AS measures
    FROM stored_fact_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT transaction_id,
    CASE WHEN w.n IS NULL THEN 'staged_only' WHEN s.n IS NULL THEN 'stored_only'
        WHEN s.measures = w.measures THEN 'same' ELSE 'changed' END AS status,
    coalesce(s.n, 0) AS staged_rows, coalesce(w.n, 0) AS stored_rows
FROM staged s FULL JOIN warehoused w USING (transaction_id)"""

LINKED_CUSTOMERS = """
WITH RECURSIVE claims AS (
    SELECT DISTINCT transaction_id, customer_id FROM staged_transactions
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS near, b.customer_id AS far
    FROM claims a JOIN claims b USING (transaction_id) WHERE near <> far
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM claims
    UNION SELECT customer_id, far FROM reach JOIN links ON reached = near
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

NULL_KEY_FACTS = """
SELECT sales_key, transaction_id, date_key, customer_key, product_key, total_amount
FROM stored_fact_sales WHERE date_key IS NULL OR customer_key IS NULL OR product_key IS NULL"""

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL".join(f"""
SELECT sales_key, 'fk_{name}' AS constraint_name, {name}_key AS missing_key
FROM stored_fact_sales ANTI JOIN stored_dim_{name} USING ({name}_key)
WHERE {name}_key IS NOT NULL""" for name in ("date", "customer", "product"))

REDUNDANT_MEMBERS = "\nUNION ALL".join(
    f"""
SELECT '{dimension.table}' AS table_name, {dimension.key} AS member_key,
    (SELECT count(*) FROM stored_fact_sales f WHERE f.{dimension.key} = d.{dimension.key})
        AS fact_count,
    nullif(min(member_key) OVER (PARTITION BY {", ".join(dimension.columns)}), member_key)
        AS same_as
FROM stored_{dimension.table} d QUALIFY fact_count = 0 OR same_as IS NOT NULL"""
    for dimension in WIDE_STAR.dimensions
)

PRIMARY_KEY_VIOLATIONS = """
SELECT customer_key, if(customer_key IS NULL, 'missing', 'repeated') AS problem,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS insert_rows
FROM (
    SELECT customer_key, true AS is_stored FROM stored_dim_customer
    UNION ALL SELECT customer_key, false FROM customer_inserts
)
GROUP BY customer_key HAVING count(*) > 1 OR customer_key IS NULL"""
