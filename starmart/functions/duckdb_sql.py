"""DuckDB SQL equivalents of the column functions, used to verify results independently."""

from starmart.specs import Field, Layout


def valid_date_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a yyyy-M-d date, or yields NULL if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def csv_fields_sql(expr: str, skip_spaces: bool) -> str:
    """Return SQL that splits the CSV record `expr` into a list, or NULL if quoting is malformed."""
    space = " " if skip_spaces else ""
    leading_spaces = " *" if skip_spaces else ""
    field = f"""{leading_spaces}("(?:[^"]|"")*"|[^",{space}][^,]*|)"""
    return f"""CASE WHEN regexp_full_match({expr} || ',', '(?:{field},)+') THEN list_transform(
        regexp_extract_all({expr} || ',', '{field},', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END"""


def typed_columns_sql(layout: Layout, fields: str) -> str:
    """Build a SELECT list of the layout's columns and bad_field from the string list `fields`."""
    columns, checks = [], []
    for position, field in enumerate(layout.fields, start=1):
        expr = f"{fields}[{position}]"
        expects_value = "true" if field.required else f"{expr} IS NOT NULL"
        columns.append(f"{_value_sql(expr, field)} AS {field.column}")
        checks.append(
            f"WHEN {expects_value} AND {field.column} IS NULL THEN '{field.column}'"
        )
    bad_field = (
        f"CASE WHEN {fields} IS NULL THEN 'quoting' {' '.join(checks)} END AS bad_field"
    )
    return ",\n".join([*columns, bad_field])


def _value_sql(expr: str, field: Field) -> str:
    if field.data_type == "string":
        return f"CASE WHEN strlen({expr}) <= {field.max_bytes} THEN {expr} END"
    if field.data_type == "date":
        return valid_date_sql(expr)
    number_pattern = "[0-9]+"
    if field.data_type != "bigint":
        number_pattern = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?{number_pattern} *')
        THEN try_cast(trim({expr}) AS {field.data_type}) END"""


DATED_STAGING = f"""
dated AS (
    SELECT *, {valid_date_sql("transaction_date")} AS full_date,
        CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_key,
        customer_id IS NOT NULL AND product_category IS NOT NULL AND full_date IS NOT NULL
            AS loadable
    FROM staged_transactions
)"""

DENORMALIZED_FACTS = """
facts AS (
    SELECT f.*, d.full_date, c.customer_id, c.gender, c.age, p.product_category,
        coalesce(f.total_amount, 0) AS amount
    FROM stored_fact_sales f
    LEFT JOIN stored_dim_date d USING (date_key)
    LEFT JOIN stored_dim_customer c USING (customer_key)
    LEFT JOIN stored_dim_product p USING (product_key)
)"""

LATEST_FIRST = """received_at DESC, transaction_id DESC NULLS LAST,
    transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST,
    age DESC NULLS LAST, product_category DESC NULLS LAST, quantity DESC NULLS LAST,
    price_per_unit DESC NULLS LAST, total_amount DESC NULLS LAST"""
