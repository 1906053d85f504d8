"""DuckDB reference queries that the tests compare with the output of the load plans.

The constants named `..._CONTENT` omit surrogate keys whose assignment order is unspecified.
"""

from starmart.functions.duckdb_sql import (
    DATED_STAGING,
    DENORMALIZED_FACTS,
    LATEST_FIRST,
    csv_fields_sql,
    typed_columns_sql,
    valid_date_sql,
)
from starmart.retail import STRICT_LAYOUT, WIDE_LAYOUT

CHECKED_LINES = f"""
checked AS (
    SELECT file_name, line_no, line_text, {typed_columns_sql(WIDE_LAYOUT, "fields")}
    FROM (SELECT *, {csv_fields_sql("line_text", skip_spaces=True)} AS fields FROM feed_lines)
    WHERE trim(line_text, ' ') <> ''
)"""

CHECKED_RECORDS = f"""
records AS (SELECT * FROM export_records WHERE trim(record_text, ' ') <> ''),
first_records AS (
    SELECT file_name, min(record_no) AS header_no,
        regexp_replace(arg_min(record_text, record_no), '^' || chr(65279), '') AS header_text
    FROM records GROUP BY file_name
),
headers AS (
    SELECT file_name, header_no,
        list_transform({STRICT_LAYOUT.headers},
            lambda h: len(names) + 1 - list_position(list_reverse(names), h)) AS positions
    FROM (SELECT *, {csv_fields_sql("header_text", skip_spaces=False)} AS names FROM first_records)
),
bound AS (
    SELECT file_name, record_no,
        CASE WHEN texts IS NOT NULL THEN list_transform(positions, lambda p: texts[p]) END AS fields
    FROM (SELECT *, {csv_fields_sql("record_text", skip_spaces=False)} AS texts FROM records)
    JOIN headers USING (file_name)
    WHERE record_no > header_no
),
checked AS (SELECT file_name, record_no, {typed_columns_sql(STRICT_LAYOUT, "fields")} FROM bound),
faults AS (
    SELECT file_name, record_no, bad_field FROM checked WHERE bad_field IS NOT NULL
    UNION ALL
    SELECT file_name, header_no, 'header' FROM headers WHERE list_count(positions) < len(positions)
)"""

LOAD_REJECTS = f"""
WITH {CHECKED_LINES}
SELECT file_name, line_no, line_text, bad_field FROM checked WHERE bad_field IS NOT NULL"""

LOAD_LOG = f"""
WITH {CHECKED_LINES}
SELECT file_name, count(*) - count(c.line_text) AS blank_lines, count(c.line_text) AS records_read,
    count(c.line_text) - count(bad_field) AS records_loaded, count(bad_field) AS records_rejected,
    (list(line_no ORDER BY line_no) FILTER (bad_field IS NOT NULL))[51] AS limit_line_no
FROM feed_lines LEFT JOIN checked c USING (file_name, line_no)
GROUP BY file_name"""

STRICT_LOAD_VERDICTS = f"""
WITH {CHECKED_RECORDS},
first_faults AS (
    SELECT * FROM faults QUALIFY record_no = min(record_no) OVER (PARTITION BY file_name)
)
SELECT file_name, bad_field IS NULL AS accepted,
    CASE WHEN accepted THEN coalesce(n, 0) ELSE 0 END AS rows_loaded,
    record_no AS bad_record_no, bad_field
FROM (SELECT DISTINCT file_name FROM export_records)
LEFT JOIN (SELECT file_name, count(*) AS n FROM checked GROUP BY ALL) USING (file_name)
LEFT JOIN first_faults USING (file_name)"""

CUSTOMER_DIMENSION = """
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, gender NULLS LAST, age NULLS LAST)
    AS customer_key, *
FROM (SELECT DISTINCT customer_id, gender, age FROM staged_transactions)"""

PRODUCT_DIMENSION = """
SELECT row_number() OVER (ORDER BY product_category NULLS LAST) AS product_key, *
FROM (SELECT DISTINCT product_category FROM staged_transactions)"""

DATE_DIMENSION = f"""
WITH {DATED_STAGING}
SELECT DISTINCT date_key, full_date, year(full_date)::INT AS year, month(full_date)::INT AS month,
    day(full_date)::INT AS day, rpad(upper(dayname(full_date)), 9, ' ') AS weekday
FROM dated WHERE full_date IS NOT NULL"""

SALES_FACT_CONTENT = f"""
WITH {DATED_STAGING}
SELECT transaction_id, customer_key, product_key, date_key, customer_id, c.gender, c.age,
    product_category, quantity, price_per_unit, total_amount
FROM dated
JOIN ({CUSTOMER_DIMENSION}) c USING (customer_id)
JOIN ({PRODUCT_DIMENSION}) USING (product_category)
WHERE loadable"""

LOSSLESS_FACT_CONTENT = f"""
WITH {DATED_STAGING}
SELECT transaction_id, coalesce(date_key, -1) AS date_key, customer_id,
    CASE WHEN customer_id IS NOT NULL THEN gender END AS gender,
    CASE WHEN customer_id IS NOT NULL THEN age END AS age,
    product_category, quantity, price_per_unit, total_amount
FROM dated"""

ORDERS_FACT = """
WITH customers AS (
    SELECT row_number() OVER (ORDER BY o_custkey NULLS LAST) AS customer_key, *
    FROM (SELECT DISTINCT o_custkey FROM orders)
), states AS (
    SELECT row_number() OVER (ORDER BY o_orderstatus NULLS LAST, o_orderpriority NULLS LAST)
        AS state_key, *
    FROM (SELECT DISTINCT o_orderstatus, o_orderpriority FROM orders)
)
SELECT o_orderkey, customer_key, state_key, strftime(o_orderdate, '%Y%m%d')::BIGINT AS date_key,
    o_custkey, o_orderstatus, o_orderpriority, o_totalprice
FROM orders JOIN customers USING (o_custkey) JOIN states USING (o_orderstatus, o_orderpriority)
WHERE o_orderdate IS NOT NULL"""

VALIDATION_REPORT = f"""
WITH fact AS ({SALES_FACT_CONTENT}),
figures(metric, value, counterpart) AS (
    SELECT 'STAGING', count(*)::DECIMAL(38, 2), NULL FROM staged_transactions
    UNION ALL SELECT 'STAGING_TOTAL', sum(total_amount), NULL FROM staged_transactions
    UNION ALL SELECT 'DISTINCT_CUSTOMERS', count(DISTINCT customer_id), NULL
        FROM staged_transactions
    UNION ALL SELECT 'DISTINCT_PRODUCTS', count(DISTINCT product_category), NULL
        FROM staged_transactions
    UNION ALL SELECT 'DIM_CUSTOMER', count(*), NULL FROM ({CUSTOMER_DIMENSION})
    UNION ALL SELECT 'DIM_CUSTOMER_ROWS', count(*), 'DISTINCT_CUSTOMERS' FROM ({CUSTOMER_DIMENSION})
    UNION ALL SELECT 'DIM_PRODUCT', count(*), NULL FROM ({PRODUCT_DIMENSION})
    UNION ALL SELECT 'DIM_PRODUCT_ROWS', count(*), 'DISTINCT_PRODUCTS' FROM ({PRODUCT_DIMENSION})
    UNION ALL SELECT 'DIM_DATE', count(*), NULL FROM ({DATE_DIMENSION})
    UNION ALL SELECT 'FACT_SALES', count(*), 'STAGING' FROM fact
    UNION ALL SELECT 'FACT_TOTAL', sum(total_amount), 'STAGING_TOTAL' FROM fact
    UNION ALL SELECT 'NULL_FK_COUNT', count(*), NULL FROM fact
        WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL
)
SELECT a.metric, a.value,
    CASE WHEN a.metric = 'NULL_FK_COUNT' THEN a.value = 0
        WHEN b.metric IS NOT NULL THEN a.value IS NOT DISTINCT FROM b.value END AS ok
FROM figures a LEFT JOIN figures b ON a.counterpart = b.metric"""

APPENDED_CUSTOMERS_CONTENT = """
SELECT customer_key AS given_key, 'stored' AS origin, customer_id, gender, age
FROM stored_dim_customer
UNION ALL
SELECT customer_key, 'supplied', customer_id, gender, age
FROM customer_inserts ANTI JOIN stored_dim_customer USING (customer_key)
WHERE customer_key IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_key) = 1
UNION ALL
SELECT NULL, 'generated', customer_id, gender, age FROM customer_inserts WHERE customer_key IS NULL
"""

EXTENDED_DIMENSIONS_CONTENT = f"""
WITH {DATED_STAGING}
SELECT 'customer' AS dimension, customer_key AS stored_key, customer_id, gender, age
FROM stored_dim_customer
UNION ALL BY NAME SELECT 'customer' AS dimension, * FROM (
    SELECT customer_id, gender, age FROM dated
    EXCEPT SELECT customer_id, gender, age FROM stored_dim_customer)
UNION ALL BY NAME
SELECT 'product' AS dimension, product_key AS stored_key, product_category FROM stored_dim_product
UNION ALL BY NAME SELECT 'product' AS dimension, * FROM (
    SELECT product_category FROM dated EXCEPT SELECT product_category FROM stored_dim_product)
UNION ALL BY NAME SELECT 'date' AS dimension, date_key AS stored_key, full_date FROM stored_dim_date
UNION ALL BY NAME SELECT DISTINCT 'date' AS dimension, full_date
FROM dated ANTI JOIN stored_dim_date USING (date_key) WHERE full_date IS NOT NULL"""

APPENDED_FACTS_CONTENT = f"""
WITH {DATED_STAGING}
SELECT transaction_id, date_key,
    (SELECT min(customer_key) FROM stored_dim_customer c
        WHERE c.customer_id = s.customer_id AND c.gender IS NOT DISTINCT FROM s.gender
        AND c.age IS NOT DISTINCT FROM s.age) AS stored_customer_key,
    (SELECT min(product_key) FROM stored_dim_product p
        WHERE p.product_category = s.product_category) AS stored_product_key,
    customer_id, gender, age, product_category, quantity, price_per_unit, total_amount
FROM dated s ANTI JOIN stored_fact_sales USING (transaction_id)
WHERE loadable AND transaction_id IS NOT NULL"""

MERGED_FACT_CONTENT = f"""
WITH {DATED_STAGING},
newest AS (
    SELECT * FROM dated WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {LATEST_FIRST}) = 1
)
SELECT sales_key AS stored_key, transaction_id,
    CASE WHEN f.quantity IS DISTINCT FROM n.quantity
        OR f.price_per_unit IS DISTINCT FROM n.price_per_unit
        OR f.total_amount IS DISTINCT FROM n.total_amount THEN 'updated' ELSE 'kept' END AS action,
    f.date_key, n.quantity, n.price_per_unit, n.total_amount
FROM stored_fact_sales f JOIN newest n USING (transaction_id)
UNION ALL
SELECT sales_key, transaction_id, 'kept', date_key, quantity, price_per_unit, total_amount
FROM stored_fact_sales ANTI JOIN newest USING (transaction_id)
UNION ALL
SELECT NULL, transaction_id, 'inserted', date_key, quantity, price_per_unit, total_amount
FROM newest ANTI JOIN stored_fact_sales USING (transaction_id) WHERE loadable"""

OVERWRITTEN_CUSTOMERS_CONTENT = f"""
WITH newest AS (
    SELECT customer_id, gender, age FROM staged_transactions WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1
)
SELECT customer_key AS stored_key, customer_id, n.gender, n.age,
    CASE WHEN c.gender IS DISTINCT FROM n.gender OR c.age IS DISTINCT FROM n.age
        THEN 'updated' ELSE 'kept' END AS action
FROM stored_dim_customer c JOIN newest n USING (customer_id)
UNION ALL SELECT *, 'kept' FROM stored_dim_customer ANTI JOIN newest USING (customer_id)
UNION ALL SELECT NULL, *, 'inserted' FROM newest ANTI JOIN stored_dim_customer USING (customer_id)
"""

CUSTOMER_HISTORY_CONTENT = f"""
WITH {DATED_STAGING},
days AS (
    SELECT * FROM dated WHERE customer_id IS NOT NULL AND full_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, full_date ORDER BY {LATEST_FIRST}) = 1
),
changes AS (
    SELECT * FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY full_date)
    QUALIFY row_number() OVER w = 1 OR gender IS DISTINCT FROM lag(gender) OVER w
        OR age IS DISTINCT FROM lag(age) OVER w
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no, gender, age, full_date AS valid_from,
    lead(full_date) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY full_date)"""

POINT_IN_TIME_FACT_CONTENT = f"""
WITH {DATED_STAGING}
SELECT transaction_id, full_date, s.customer_id, valid_from, v.gender, v.age, product_category,
    total_amount
FROM dated s ASOF JOIN ({CUSTOMER_HISTORY_CONTENT}) v
    ON s.customer_id = v.customer_id AND s.full_date >= v.valid_from
WHERE loadable"""

REPAIRED_FACT = """
WITH survivors AS (
    SELECT customer_key, min(customer_key) OVER (PARTITION BY customer_id) AS surviving_key
    FROM stored_dim_customer WHERE customer_id IS NOT NULL
), moved AS (
    SELECT f.* REPLACE (coalesce(surviving_key, f.customer_key) AS customer_key)
    FROM stored_fact_sales f LEFT JOIN survivors USING (customer_key)
)
SELECT min(sales_key) AS sales_key, * EXCLUDE (sales_key), count(*) AS copies
FROM moved WHERE transaction_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT *, 1 FROM moved WHERE transaction_id IS NULL"""

PLACEHOLDER_MEMBERS = "\nUNION ALL".join(f"""
SELECT DISTINCT 'dim_{name}' AS table_name, {name}_key AS member_key
FROM stored_fact_sales ANTI JOIN stored_dim_{name} USING ({name}_key)
WHERE {name}_key IS NOT NULL""" for name in ("date", "customer", "product"))

MONTHLY_SUMMARY = f"""
WITH {DATED_STAGING}, {DENORMALIZED_FACTS},
both_sources AS (
    SELECT full_date, product_category, total_amount, false AS added FROM facts
    UNION ALL
    SELECT full_date, product_category, total_amount, true
    FROM dated ANTI JOIN stored_fact_sales USING (transaction_id) WHERE transaction_id IS NOT NULL
)
SELECT date_trunc('month', full_date)::DATE AS month_start, product_category, count(*) AS row_count,
    count(*) FILTER (added) AS added_rows, coalesce(sum(total_amount), 0) AS revenue
FROM both_sources WHERE full_date IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL"""

FLAT_SALES = """
SELECT sales_key, transaction_id, full_date, customer_id, gender, age, product_category, quantity,
    price_per_unit, total_amount
FROM stored_fact_sales
JOIN stored_dim_date USING (date_key)
JOIN stored_dim_customer USING (customer_key)
JOIN stored_dim_product USING (product_key)"""

EXPORTED_RECORDS = f"""
WITH {DENORMALIZED_FACTS}
SELECT nullif(transaction_id, '') AS transaction_id, full_date::VARCHAR AS transaction_date,
    nullif(customer_id, '') AS customer_id, nullif(gender, '') AS gender, age,
    nullif(product_category, '') AS product_category, quantity, price_per_unit, total_amount
FROM facts"""

CATALOG_LISTING = """
SELECT 'stg_retail_transactions' AS table_name,
    'transaction_id,transaction_date,customer_id,gender,age,product_category,'
        || 'quantity,price_per_unit,total_amount' AS column_names,
    count(*) AS row_count
FROM staged_transactions
UNION ALL
SELECT 'dim_customer', 'customer_key,customer_id,gender,age', count(*) FROM stored_dim_customer
UNION ALL SELECT 'dim_product', 'product_key,product_category', count(*) FROM stored_dim_product
UNION ALL
SELECT 'dim_date', 'date_key,full_date,year,month,day,weekday', count(*) FROM stored_dim_date
UNION ALL
SELECT 'fact_sales', 'sales_key,transaction_id,customer_key,product_key,date_key,'
    || 'quantity,price_per_unit,total_amount', count(*)
FROM stored_fact_sales"""

DATABASE_ROWS = """
SELECT nullif(transaction_id, '') AS transaction_id,
    nullif(transaction_date, '') AS transaction_date, nullif(customer_id, '') AS customer_id,
    nullif(gender, '') AS gender, age, nullif(product_category, '') AS product_category,
    quantity, price_per_unit, total_amount
FROM staged_transactions"""

FACTS_WITH_MERGED_CATEGORIES = """
WITH names AS (
    SELECT lower(regexp_replace(trim(product_category, ' '), ' +', ' ', 'g')) AS folded,
        first(product_category ORDER BY n DESC, product_category) AS name
    FROM (SELECT product_category, count(*) AS n FROM staged_transactions GROUP BY 1) GROUP BY 1
),
members AS (
    SELECT product_key, lower(regexp_replace(trim(product_category, ' '), ' +', ' ', 'g')) folded,
        first(product_key) OVER alike AS survivor, first(product_category) OVER alike AS own
    FROM stored_dim_product WHERE product_category IS NOT NULL
    WINDOW alike AS (PARTITION BY folded ORDER BY product_key)
)
SELECT sales_key, transaction_id, customer_key, product_key AS old_product_key,
    coalesce(survivor, product_key) AS product_key, date_key,
    coalesce(name, own) AS product_category, quantity, price_per_unit, total_amount
FROM stored_fact_sales LEFT JOIN members USING (product_key) LEFT JOIN names USING (folded)"""

_MEMBERS_BY_STORE = " UNION ALL ".join(
    f"""SELECT DISTINCT coalesce(store, 'live'), 'dim_{name}', {name}_key, NULL, NULL
    FROM stored_dim_{name} LEFT JOIN placed USING ({name}_key)"""
    for name in ("customer", "product", "date")
)

LIVE_AND_ARCHIVED_ROWS = f"""
WITH {DENORMALIZED_FACTS},
placed AS (
    SELECT *, date_trunc('month', full_date)::DATE AS month_start,
        if(date_diff('month', full_date, max(full_date) OVER ()) >= 24, 'archive', 'live') AS store
    FROM facts
)
SELECT store, 'fact_sales' AS table_name, sales_key AS row_key, month_start, total_amount
FROM placed UNION ALL {_MEMBERS_BY_STORE}"""


def _valid_members_sql(category_bytes: int) -> str:
    return f"""
dates AS (FROM stored_dim_date WHERE (strlen(weekday_name) > 20) IS NOT TRUE),
customers AS (
    FROM stored_dim_customer WHERE (strlen(customer_id) > 50 OR strlen(gender) > 10) IS NOT TRUE
),
products AS (
    FROM stored_dim_product WHERE (strlen(product_category) > {category_bytes}) IS NOT TRUE
),
linked AS (
    SELECT *, CASE WHEN f.date_key IS DISTINCT FROM d.date_key THEN 'fk_date'
        WHEN f.customer_key IS DISTINCT FROM c.customer_key THEN 'fk_customer'
        WHEN f.product_key IS DISTINCT FROM p.product_key THEN 'fk_product' END AS broken_key
    FROM stored_fact_sales f LEFT JOIN dates d USING (date_key)
    LEFT JOIN customers c USING (customer_key) LEFT JOIN products p USING (product_key)
)"""


PUBLISHED_STAR = f"""
WITH {_valid_members_sql(100)}
SELECT sales_key, nullif(transaction_id, '') AS transaction_id, customer_key, product_key, date_key,
    full_date, cal_year AS year, cal_month AS month, cal_day AS day,
    nullif(weekday_name, '') AS weekday, nullif(customer_id, '') AS customer_id,
    nullif(gender, '') AS gender, age, nullif(product_category, '') AS product_category,
    quantity, price_per_unit, total_amount
FROM linked WHERE broken_key IS NULL AND (strlen(transaction_id) > 50) IS NOT TRUE"""

CONSTRAINED_FACTS_CONTENT = f"""
WITH {DATED_STAGING}, {_valid_members_sql(50)},
offered AS (
    FROM linked UNION ALL BY NAME
    SELECT *, CASE WHEN strlen(customer_id) > 50 OR strlen(gender) > 10 THEN 'fk_customer'
        WHEN strlen(product_category) > 50 THEN 'fk_product' END AS broken_key
    FROM dated WHERE loadable
)
SELECT sales_key AS given_key,
    CASE WHEN strlen(transaction_id) > 50 THEN 'too_long'
        WHEN abs(total_amount) >= 100000000 THEN 'too_large' ELSE broken_key END AS problem,
    transaction_id, date_key, quantity, price_per_unit, total_amount
FROM offered"""

RELOADED_FACT_CONTENT = f"""
WITH {CHECKED_LINES},
loaded AS (FROM checked WHERE bad_field IS NULL),
corrections AS (
    SELECT file_name, line_no, round_no, {typed_columns_sql(WIDE_LAYOUT, "fields")}
    FROM (SELECT *, {csv_fields_sql("line_text", skip_spaces=True)} AS fields FROM corrected_lines)
    WHERE trim(line_text, ' ') <> ''
),
sales AS (
    SELECT false AS reloaded, loaded.* EXCLUDE (gender, age), member.gender, member.age
    FROM loaded JOIN (SELECT DISTINCT customer_id, gender, age FROM loaded) member
        USING (customer_id)
    UNION ALL BY NAME
    SELECT true AS reloaded, * FROM corrections
    SEMI JOIN (FROM checked WHERE bad_field IS NOT NULL) USING (file_name, line_no)
    WHERE bad_field IS NULL QUALIFY round_no = min(round_no) OVER (PARTITION BY file_name, line_no)
)
SELECT reloaded, transaction_id,
    strftime({valid_date_sql("transaction_date")}, '%Y%m%d')::BIGINT AS date_key,
    customer_id, gender, age, product_category, quantity, price_per_unit, total_amount
FROM sales WHERE customer_id IS NOT NULL AND product_category IS NOT NULL AND date_key > 0"""

FACTS_WITHOUT_INACTIVE_CUSTOMERS = """
WITH facts AS (
    SELECT *, date_trunc('month', full_date) AS month_start FROM stored_fact_sales
    LEFT JOIN stored_dim_date USING (date_key) LEFT JOIN stored_dim_customer USING (customer_key)
),
aged AS (
    SELECT *, date_diff('month', month_start,
        max(month_start) FILTER (month_start <= current_date) OVER ()) AS months_ago
    FROM facts
),
lapsed AS (
    SELECT customer_id, true AS forgotten
    FROM aged ANTI JOIN staged_transactions USING (customer_id)
    GROUP BY customer_id HAVING min(coalesce(months_ago, 0)) >= 24
)
SELECT sales_key, date_key, if(forgotten, NULL, customer_id) AS customer_id,
    if(forgotten, NULL, gender) AS gender, if(forgotten, NULL, age) AS age, total_amount
FROM facts LEFT JOIN lapsed USING (customer_id)"""
