"""Small synthetic test tables with many nulls, ties, duplicates and edge-case strings."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import CSV_HEADER

BYTE_ORDER_MARK = "\ufeff"

CUSTOMERS = [None, "", " ", "a", "A", "A ", "é", "\uff5e", "\U0001f600", "x" * 51]
CUSTOMERS += ["WALKIN"] * 12 + [f"C{number}" for number in range(16)]
GENDERS = [None, "", "Female", "Female", "Female", "Male", "ééééé", "éééééé"]
AGES = [None, -11, -1, 0, 30, 30, 30, 999, 2**62]
CATEGORIES = [
    None,
    "",
    " ",
    "Books",
    "Books",
    "BOOKS",
    " books",
    "Café",
    "Cafe\u0301",
    "CAFÉ",
]
CATEGORIES += [
    "Rugs,  Mats",
    "rugs, mats ",
    '27" "TV"',
    "two\nlines",
    "cr\r\nlf",
    "é" * 26,
]
DATES = [
    None,
    "",
    "N/A",
    "2024",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "24-1-1",
    "01/02/2024",
]
DATES += [
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01 10:00:00",
    "٢٠٢٤-03-01",
    "2024-003-01",
]
DATES += [
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-3-1",
    "2024-03-1",
    "2023-12-31",
]
DATES += [
    f"2024-{month:02}-{day:02}" for month in (2, 3) for day in (1, 2, 3, 9, 29)
] * 3
QUANTITIES = [None, -2, 0, 1, 1, 1, 2, 3, 10**15]
PRICES = [
    None,
    "0",
    "-5",
    "99999999.99",
    "9.99",
    "9.99",
    "10",
    "10",
    "10",
    "10.01",
    "10.50",
    "11",
]
TOTALS = [
    None,
    "0",
    "-20",
    "9999999999.99",
    "-100000000",
    "99999999.99",
    "10",
    "10",
    "20",
    "9.99",
]

# Timestamps around midnight and the DST gap, at 30-minute intervals with 1-microsecond offsets.
ARRIVALS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(1970, 1, 1, 0, 10),
    datetime(2024, 1, 2),
]
ARRIVALS += [
    datetime(2024, 3, 9, 23) + timedelta(minutes=30 * step, microseconds=micros)
    for step in range(10)
    for micros in (0, 1)
]
DAYS = [
    date(2022, 11, 28) + timedelta(offset)
    for offset in (0, 1, 2, 6, 7, 27, 28, 29, 30, 36, 64)
]
DAYS += [date(2023, 6, 1), date(2023, 11, 30), date(2023, 12, 31), date(2024, 2, 29)]

VALID_FIELDS = ["t1", "2025-1-2", "C1", "Male", "41", "Toys", "2", "1.50", "3.00"]
TEXT_VARIANTS = ["", '""', '" "', "  x ", "\tx", '"a,b"', '"a""b"', '27" TV', 'TV 27"']
TEXT_VARIANTS += ["a\rb", "C2"]
NUMBER_VARIANTS = ["+7", " 7 ", '"7"', "007", "-0"]
MONEY_VARIANTS = ["1.005", "-1.005", ".5", "5.", "1e2", "1.5E-2", "99999999.994", "0e9"]
INVALID_VARIANTS = [
    '"open',
    '"a"b',
    '"a" ',
    ' "a"',
    "abc",
    "1.5",
    "1_000",
    "٣",
    "\t7",
    "NaN",
]
INVALID_VARIANTS += ["1e9", ""]
INVALID_VARIANTS += [
    str(2**63),
    "99999999.995",
    "é" * 6,
    "x" * 51,
    "x" * 101,
    "2023-02-30",
    " ",
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    choice = random.choice

    def make_transaction_id(low, high):
        return choice(
            [None, "", "x" * 51, "hot", *[f"t{random.randrange(low, high)}"] * 20]
        )

    def make_measures():
        price, amount = choice(PRICES), choice(TOTALS)
        return choice(QUANTITIES), price and Decimal(price), amount and Decimal(amount)

    def make_customer():
        return choice(CUSTOMERS), choice(GENDERS), choice(AGES)

    def make_transaction():
        return (
            make_transaction_id(0, 900),
            choice(DATES),
            *make_customer(),
            choice(CATEGORIES),
            *make_measures(),
        )

    def choose_foreign_key(dim_rows):
        return choice([None, 9999, *(row[0] for row in dim_rows)])

    def make_order():
        leading_fields = choice([None, 1, 2, 3]), choice([None, "O", "o", ""])
        return (
            *leading_fields,
            choice([None, 1.5]),
            choice([None, *ARRIVALS]),
            choice([None, "1", "1 "]),
        )

    staging = [(*make_transaction(), choice(ARRIVALS)) for _ in range(400)]
    staging += random.sample(staging, 30)
    staging += [(*row[:-1], choice(ARRIVALS)) for row in random.sample(staging, 30)]
    staging += [
        (*row[:6], *make_measures(), row[-1]) for row in random.sample(staging, 30)
    ]

    dates = [
        (int(f"{day:%Y%m%d}"), day, day.year, day.month, day.day, "ANY") for day in DAYS
    ]
    dates += [
        (7, DAYS[0], None, None, None, None),
        (20240301, None, 2024, 3, 1, "FRIDAY   "),
    ]
    customers = [(key, *make_customer()) for key in range(-3, 120, 2)]
    customers += [(key + 200, *values) for key, *values in customers[:10]]
    products = list(enumerate(CATEGORIES, start=-1))

    def make_fact():
        foreign_keys = map(choose_foreign_key, (customers, products, dates))
        return make_transaction_id(700, 1600), *foreign_keys, *make_measures()

    facts = [make_fact() for _ in range(700)]
    facts += random.sample(facts, 40)
    facts += [
        (row[0], *make_fact()[1:4], *row[6:9]) for row in random.sample(staging, 30)
    ]
    return {
        "staged_transactions": staging,
        "stored_fact_sales": [(3 * index - 5, *row) for index, row in enumerate(facts)],
        "stored_dim_customer": customers,
        "stored_dim_product": products,
        "stored_dim_date": dates,
        "customer_inserts": [
            (*make_customer(), choice([None, random.randrange(300)])) for _ in range(90)
        ]
        + [("A", None, None, None), ("A", None, None, 900)] * 2,
        "feed_lines": _make_feed_lines(random),
        "export_records": _make_export_records(random),
        "orders": [(key, *make_order()) for key in range(60)],
        "corrected_lines": _make_corrected_lines(random),
    }


def _make_valid_fields(random, texts=TEXT_VARIANTS):
    """Return nine CSV fields that are valid in both the feed and export formats."""
    fields = list(VALID_FIELDS)
    for positions, variants in [
        ((0, 2, 3, 5), texts),
        ((4, 6), NUMBER_VARIANTS),
        ((7, 8), MONEY_VARIANTS),
    ]:
        fields[random.choice(positions)] = random.choice(variants)
    return fields


def _make_malformed_fields(random):
    fields = _make_valid_fields(random)
    fields[random.randrange(9)] = random.choice(INVALID_VARIANTS)
    return fields


def _number_lines(lines_by_file):
    """Return (file name, line number, text) rows, using a different numbering step per file."""
    return [
        (file_name, step * index - 2, line)
        for step, (file_name, lines) in enumerate(lines_by_file.items(), start=1)
        for index, line in enumerate(lines)
    ]


def _make_feed_lines(random):
    lines = [
        ",".join(random.choice([_make_valid_fields, _make_malformed_fields])(random))
        for _ in range(400)
    ]
    lines += [
        "",
        "  ",
        "\t",
        ",",
        "t9,2025-01-03",
        lines[0] + ',"extra',
        "t8,2025-01-03,C1\r",
    ]
    return _number_lines(
        {
            "big feed.csv": [BYTE_ORDER_MARK + CSV_HEADER, *lines],
            "a+b%20=c.csv": [BYTE_ORDER_MARK + ",".join(VALID_FIELDS), *lines[:5]],
            "001": lines[:20],
            "copy.csv": lines[:20],
            "reversed.csv": lines[19::-1],
            "padded.csv": [*lines[:20], ""],
            "header.csv": [CSV_HEADER],
            "blank.csv": ["", " "],
        }
    )


def _make_corrected_lines(random):
    return [
        (
            file_name,
            line_no,
            round_no,
            ",".join(
                random.choice(
                    [_make_valid_fields(random), _make_malformed_fields(random), " "]
                )
            ),
        )
        for file_name in ("big feed.csv", "unknown.csv")
        for line_no in range(-2, 150)
        for round_no in random.sample([-1, 2, 7], random.randrange(4))
    ]


def _make_export_records(random):
    texts = [*TEXT_VARIANTS, '"a\nb"', '"a\r\n\nb"', '"\n"', '"a\n""\n,b"', '"a,\n"']
    header = CSV_HEADER.split(",")
    quoted_header = [f'"{name}"' for name in header]

    def make_records(count):
        return [_make_valid_fields(random, texts) for _ in range(count)]

    rows_by_file = {
        "plain.csv": [
            [BYTE_ORDER_MARK + header[0], *header[1:]],
            *make_records(120),
            [""],
            [" "],
        ],
        "reversed.csv": [
            [""],
            *(fields[::-1] for fields in [quoted_header, *make_records(40)]),
        ],
        "twice.csv": [
            ["Age", *header, "Note"],
            *(["junk", *fields] for fields in make_records(20)),
        ],
        "unnamed.csv": [header[:-1], *make_records(3)],
        "broken header.csv": [[*header, '"Note'], *make_records(3)],
        "unclosed.csv": [
            [*header, "Note"],
            [*VALID_FIELDS, '"a'],
            [*VALID_FIELDS, 'b"'],
        ],
        "short.csv": [header, *make_records(3), VALID_FIELDS[:7]],
        "header.csv": [header],
        "blank.csv": [[""], ["  "]],
        "mark.csv": [[BYTE_ORDER_MARK], header],
    }
    for index in range(20):
        rows_by_file[f"damaged{index}.csv"] = [
            header,
            *make_records(2),
            _make_malformed_fields(random),
            _make_malformed_fields(random),
        ]
    return _number_lines(
        {name: list(map(",".join, rows)) for name, rows in rows_by_file.items()}
    )
