"""Retail sales warehouse definitions: two CSV layouts and their target star schemas."""

from dataclasses import replace

from starmart.specs import DateDimension, Dimension, Field, Layout, Star

STAGING = "stg_retail_transactions"
FACT = "fact_sales"
QUARANTINE = "quarantined_transactions"

# Column names, header names, types and byte limits of the point-of-sale feeds. Dates stay strings
# and every field is nullable, so that as many lines as possible reach staging.
WIDE_LAYOUT = Layout(
    (
        Field("transaction_id", "Transaction ID", max_bytes=50),
        Field("transaction_date", "Date", max_bytes=50),
        Field("customer_id", "Customer ID", max_bytes=50),
        Field("gender", "Gender", max_bytes=10),
        Field("age", "Age", "bigint"),
        Field("product_category", "Product Category", max_bytes=100),
        Field("quantity", "Quantity", "bigint"),
        Field("price_per_unit", "Price per Unit", "decimal(10,2)"),
        Field("total_amount", "Total Amount", "decimal(12,2)"),
    )
)

# The same fields for CSV exports with headers: tighter limits, with dates and numbers required.
STRICT_LAYOUT = Layout(
    (
        Field("transaction_id", "Transaction ID", max_bytes=50),
        Field("transaction_date", "Date", "date", required=True),
        Field("customer_id", "Customer ID", max_bytes=50),
        Field("gender", "Gender", max_bytes=10),
        Field("age", "Age", "bigint", required=True),
        Field("product_category", "Product Category", max_bytes=50),
        Field("quantity", "Quantity", "bigint", required=True),
        Field("price_per_unit", "Price per Unit", "decimal(10,2)", required=True),
        Field("total_amount", "Total Amount", "decimal(10,2)", required=True),
    )
)

# Byte limits of all string columns in each layout's target star schema.
WIDE_WIDTHS, STRICT_WIDTHS = (
    {"weekday": 20}
    | {field.column: field.max_bytes for field in layout.fields if field.max_bytes}
    for layout in (WIDE_LAYOUT, STRICT_LAYOUT)
)

TRANSACTION_COLUMNS = tuple(WIDE_LAYOUT.columns)
MEASURES = ("quantity", "price_per_unit", "total_amount")

# Sort order for selecting the latest staged row: arrival time, then row values as tie-breakers.
VERSION_ORDER = ("received_at", *TRANSACTION_COLUMNS)

# The prefix of VERSION_ORDER needed to determine a customer's latest gender and age.
CUSTOMER_VERSION_ORDER = VERSION_ORDER[: VERSION_ORDER.index("age") + 1]

CUSTOMER = Dimension(
    "dim_customer", "customer_key", ("customer_id",), ("gender", "age")
)
PRODUCT = Dimension("dim_product", "product_key", ("product_category",))
DATE = DateDimension("dim_date", "date_key", source="transaction_date")
NUMBERED_DATE = replace(DATE, calendar_key=False, weekday=False)

WIDE_STAR = Star(
    FACT, "sales_key", (CUSTOMER, PRODUCT, DATE), MEASURES, kept=("transaction_id",)
)
STRICT_STAR = Star(FACT, "sales_key", (NUMBERED_DATE, CUSTOMER, PRODUCT), MEASURES)
