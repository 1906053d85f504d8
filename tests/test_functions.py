"""Test parsing of dates, numbers and CSV fields."""

from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, size, struct, transform
from starmart.functions.csv_fields import Dialect
from starmart.functions.dates import date_key, parse_date, weekday_name
from tests.support import collect_tuples


def evaluate_expression(spark, texts, expression):
    """Evaluate a column expression and return a mapping of each input string to its result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(collect_tuples(df.select("text", expression(col("text")))))


def reference_parse_record(record, dialect):
    """Parse a CSV record with a state machine, returning its fields or a failure reason."""
    values, value, state = [], "", "start"
    for char in record:
        if state == "quoted":
            if char == dialect.quote:
                state = "closed"
            else:
                value += char
        elif char == dialect.separator:
            values = [*values, value or None]
            value = ""
            state = "start"
        elif state == "closed":
            if char != dialect.quote:
                return "broken"
            value, state = value + char, "quoted"
        elif state == "start" and char == dialect.quote:
            state = "quoted"
        elif not (state == "start" and char == " " and dialect.skip_spaces):
            value, state = value + char, "plain"
    return "unclosed" if state == "quoted" else [*values, value or None]


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-3-1": date(2024, 3, 1),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [None, "", "2024", "2024-03", "2023-02-29", "0000-01-01", "12024-01-01"]
        ),
        **dict.fromkeys(
            [" 2024-03-01", "2024-03-01\n", "2024-03-01T", "+2024-03-01", "1/3/2024"]
        ),
    }
    assert evaluate_expression(spark, expected, parse_date) == expected


def test_strict_date_parsing_raises_on_invalid_date_but_allows_null(spark):
    def parse_strict(text):
        return parse_date(text, strict=True)

    valid_cases = {"2024-3-1": date(2024, 3, 1), None: None}
    assert evaluate_expression(spark, valid_cases, parse_strict) == valid_cases
    with pytest.raises(SparkRuntimeException, match="not a valid date: 2023-02-30"):
        evaluate_expression(spark, ["2023-02-30"], parse_strict)


def test_calendar_attributes(spark):
    def get_date_attributes(text):
        date_col = parse_date(text)
        weekday_names = weekday_name(date_col), weekday_name(date_col, pad=False)
        return array(date_key(date_col).cast("string"), *weekday_names)

    assert evaluate_expression(
        spark, ["2024-02-28", "2024-3-1", "0001-01-01"], get_date_attributes
    ) == {
        "2024-02-28": ["20240228", "WEDNESDAY", "WEDNESDAY"],
        "2024-3-1": ["20240301", "FRIDAY   ", "FRIDAY"],
        "0001-01-01": ["10101", "MONDAY   ", "MONDAY"],
    }


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect(skip_spaces=True), Dialect("|", "'")]
)
def test_all_short_records_match_reference_parser(spark, dialect):
    alphabet = f"a {dialect.separator}{dialect.quote}"
    records = [
        "".join(chars)
        for length in range(8)
        for chars in product(alphabet, repeat=length)
    ]

    def parse_record(text):
        return struct(
            transform(dialect.split(text), dialect.value).alias("values"),
            dialect.opens_quote(text).alias("opens"),
            dialect.closes_quote(text).alias("closes"),
            dialect.keeps_quote_open(text).alias("keeps_open"),
        )

    for record, result in evaluate_expression(spark, records, parse_record).items():
        standalone, continuation = (
            reference_parse_record(prefix + record, dialect)
            for prefix in ("", dialect.quote)
        )
        assert result == {
            "values": standalone if isinstance(standalone, list) else None,
            "opens": standalone == "unclosed",
            "closes": isinstance(continuation, list),
            "keeps_open": continuation == "unclosed",
        }, record


def test_very_long_records_do_not_overflow_the_stack(spark):
    records = ['"' + 'a""' * 100_000 + '",b', '"a",' * 100_000]
    field_counts = evaluate_expression(
        spark, records, lambda text: size(Dialect().split(text))
    )
    assert list(field_counts.values()) == [2, 100_001]
