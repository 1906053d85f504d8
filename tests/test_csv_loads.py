"""Test strict and lenient CSV loads. All records, including malformed ones, are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starmart.errors import LoadRejected
from starmart.operators.facts import Match
from starmart.plans import scripted
from starmart.plans.corrections import UNUSED_CORRECTIONS, reload_corrections
from starmart.plans.scripted import UNDATED, VALIDATION_REPORT, run_scripted_load
from starmart.plans.staging import (
    LOAD_LOG,
    REJECT_FOLDER,
    REJECTS,
    VERDICTS,
    stage_by_header,
    stage_by_position,
)
from starmart.plans.star_build import enrich_facts
from starmart.retail import FACT, STAGING, WIDE_LAYOUT
from starmart.specs import Field, Layout
from tests.support import CSV_HEADER, create_df, collect_tuples, write_files

# Customer A has two ages, so the join duplicates t1 and t2. t4 and t5 lack a natural key and are dropped.
ANOMALIES_CSV = f"""{CSV_HEADER}
t1,2024-02-28,A,Female,30,Garden,2,10.00,20.00
t2,2024-02-29,A,Female,31,Books,1,5.50,5.50
t3,2024-02-29,B,Male,45,Books,3,4.00,12.00
t4,2024-03-01,,Male,22,Garden,1,100.00,100.00
t5,2024-3-1,B,Male,45,,1,7.00,7.00
"""

VALID_ROW = dict(
    zip(WIDE_LAYOUT.columns, "t1,2024-03-01,A,Male,30,Toys,1,2.00,2.00".split(","))
)
REJECTED = object()

# (column, raw text, expected strict result, expected lenient result)
FIELD_CASES = [
    ("product_category", '"a,""b"', 'a,"b', 'a,"b'),
    ("product_category", " Toys ", " Toys ", "Toys "),
    ("product_category", "x" * 51, REJECTED, "x" * 51),
    ("customer_id", "", None, None),
    ("gender", "x" * 11, REJECTED, REJECTED),
    ("age", "", REJECTED, None),
    ("age", "abc", REJECTED, REJECTED),
    ("age", "34.5", REJECTED, REJECTED),
    ("price_per_unit", "1.005", Decimal("1.01"), Decimal("1.01")),
    ("total_amount", "100000000.00", REJECTED, Decimal("100000000")),
    ("total_amount", "3,a tenth field", Decimal(3), Decimal(3)),
    ("transaction_date", "2024-3-1", date(2024, 3, 1), "2024-3-1"),
    ("transaction_date", "2023-02-30", REJECTED, "2023-02-30"),
]


def make_csv_line(**changes):
    return ",".join({**VALID_ROW, **changes}.values())


@pytest.fixture
def anomalies(tmp_path):
    return write_files(tmp_path / "anomalies", {"sales.csv": ANOMALIES_CSV})


@pytest.mark.parametrize("strict", [True, False])
def test_loads_valid_fields_and_reports_invalid_fields(warehouse, tmp_path, strict):
    files = {
        f"{i}.csv": f"\ufeff{CSV_HEADER}\n{make_csv_line(**{column: text})}\n"
        for i, (column, text, *_) in enumerate(FIELD_CASES)
    }
    input_dir = write_files(tmp_path / "in", files)
    with warehouse.change() as txn:
        if strict:
            stage_by_header(txn, input_dir)
        else:
            stage_by_position(txn, input_dir, skip_headers=True)
    loaded = {row.file_name: row for row in warehouse.table(STAGING).collect()}
    errors_df = warehouse.table(VERDICTS if strict else REJECTS)
    bad_fields = dict(collect_tuples(errors_df.select("file_name", "bad_field")))
    for name, (column, _, expected_strict, expected_lenient) in zip(files, FIELD_CASES):
        expected = expected_strict if strict else expected_lenient
        if expected is REJECTED:
            assert (name in loaded, bad_fields[name]) == (False, column)
        else:
            assert (loaded[name][column], bad_fields.get(name)) == (expected, None)


def test_custom_layout_sets_decimal_scale_and_delimiter(warehouse, tmp_path):
    fields = (Field("item", "Item"), Field("kilos", "Kilos", "decimal(38,10)"))
    layout = replace(Layout(fields), separator=";", quote="'")
    input_dir = write_files(tmp_path / "in", {"f.csv": "'a;b';0.125\nshort\n"})
    with warehouse.change() as txn:
        staging_df = stage_by_position(txn, input_dir, layout)
    assert collect_tuples(staging_df) == [
        ("f.csv", "a;b", Decimal("0.125")),
        ("f.csv", "short", None),
    ]


def test_rejects_are_limited_logged_and_saved_for_reload(spark, warehouse, tmp_path):
    invalid_line = make_csv_line(age="thirty")
    input_dir = write_files(
        tmp_path / "in",
        {"f.csv": "\n".join([make_csv_line(), "", *[invalid_line] * 52])},
    )
    with pytest.raises(LoadRejected, match="52 lines"):
        run_scripted_load(warehouse, input_dir, max_rejects=50)
    assert warehouse.tables() == []

    snapshot = run_scripted_load(warehouse, input_dir, stage="staging")
    assert collect_tuples(snapshot.table(LOAD_LOG)) == [("f.csv", 1, 53, 1, 52, 53)]
    assert (
        collect_tuples(spark.read.text(snapshot.notes[REJECT_FOLDER]))
        == [(invalid_line,)] * 52
    )


def test_dropped_and_duplicated_sales_pass_count_check_but_fail_revenue_check(
    warehouse, anomalies
):
    snapshot = run_scripted_load(warehouse, anomalies)
    report = {
        row[0]: row[1:] for row in collect_tuples(snapshot.table(VALIDATION_REPORT))
    }
    assert report["FACT_SALES"] == (5, True)
    assert report["DIM_CUSTOMER_ROWS"] == (4, False)
    assert report["DIM_PRODUCT_ROWS"] == (3, False)
    assert (report["STAGING_TOTAL"], report["FACT_TOTAL"]) == (
        (144.5, None),
        (63, False),
    )
    assert report["NULL_FK_COUNT"] == (0, True)
    assert sorted(
        collect_tuples(snapshot.table("dim_date").select("date_key", "weekday"))
    ) == [
        (20240228, "WEDNESDAY"),
        (20240229, "THURSDAY "),
        (20240301, "FRIDAY   "),
    ]
    assert collect_tuples(snapshot.table(REJECTS)) == [
        ("sales.csv", 1, CSV_HEADER, "age")
    ]
    with pytest.raises(LoadRejected, match="already holds rows"):
        run_scripted_load(warehouse, anomalies)


def test_interrupted_load_resumes_from_incomplete_stage(
    warehouse, anomalies, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(scripted, "require_primary_keys", raise_interrupt)
        run_scripted_load(warehouse, anomalies)
    partial_snapshot = warehouse.snapshot()
    assert FACT not in partial_snapshot

    final_snapshot = run_scripted_load(warehouse, anomalies)
    for table_name in (STAGING, "dim_customer"):
        assert final_snapshot.paths(table_name) == partial_snapshot.paths(table_name)
    assert final_snapshot.table(FACT).count() == 5
    assert (
        run_scripted_load(warehouse, anomalies, stage="fact").table(FACT).count() == 5
    )


def test_invalid_dates_are_quarantined_or_fail_load(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"f.csv": make_csv_line(transaction_date="soon")}
    )
    with pytest.raises(LoadRejected, match="soon"):
        run_scripted_load(warehouse, input_dir, require_dates=True)
    snapshot = run_scripted_load(warehouse, input_dir, stage="dimensions")
    assert collect_tuples(snapshot.table(UNDATED)) == collect_tuples(
        snapshot.table(STAGING)
    )


def test_reports_multiline_records_caused_by_stray_quotes(warehouse, tmp_path, caplog):
    valid_lines = f"{make_csv_line()},fine\n" * 3000
    files = {
        "note.csv": f'{CSV_HEADER},Note\n{make_csv_line()},"open\n{valid_lines}{make_csv_line()},TV 27"\n',
        "id.csv": f'{CSV_HEADER}\n"open\n{valid_lines}27"{make_csv_line(transaction_id="")}\n',
    }
    with warehouse.change() as txn:
        stage_by_header(txn, write_files(tmp_path / "in", files))
    assert sorted(collect_tuples(warehouse.table(VERDICTS))) == [
        ("id.csv", False, 0, 2, "transaction_id", 3003, 3002),
        ("note.csv", True, 1, None, None, 3003, 3002),
    ]
    assert "one record of note.csv spans 3002 lines" in caplog.text


def test_reload_never_exposes_stale_facts_with_new_dimensions(warehouse, tmp_path):
    first_dir = write_files(
        tmp_path / "first", {"f.csv": make_csv_line(customer_id="BOB")}
    )
    second_dir = write_files(
        tmp_path / "second", {"f.csv": make_csv_line(customer_id="ANN", quantity="7")}
    )
    run_scripted_load(warehouse, first_dir)
    with warehouse.change() as txn:
        txn.drop(STAGING)
    for stage in ("staging", "dimensions"):
        partial_snapshot = run_scripted_load(warehouse, second_dir, stage)
    assert FACT not in partial_snapshot and VALIDATION_REPORT not in partial_snapshot

    final_snapshot = run_scripted_load(warehouse, second_dir)
    facts_df = enrich_facts(final_snapshot, final_snapshot.table(FACT))
    assert collect_tuples(facts_df.select("customer_id", "quantity")) == [("ANN", 7)]


def test_corrections_load_once_and_preserve_existing_facts(spark, warehouse, tmp_path):
    lines = [
        make_csv_line(),
        make_csv_line(age="x"),
        make_csv_line(age="y"),
        make_csv_line(age="z"),
    ]
    run_scripted_load(
        warehouse, write_files(tmp_path / "in", {"f.csv": "\n".join(lines)})
    )
    correction_rows = [
        (1, 1, make_csv_line(quantity="9")),
        (2, 1, make_csv_line(age="still bad")),
        (2, 2, make_csv_line(age="31", quantity="2")),
        (2, 3, make_csv_line(quantity="9")),
        (3, 1, " "),
    ]

    def apply_corrections(rows):
        corrections_df = create_df(
            spark, "corrected_lines", [("f.csv", *row) for row in rows]
        )
        return reload_corrections(warehouse, corrections_df)

    unused_df = (
        apply_corrections(correction_rows)
        .table(UNUSED_CORRECTIONS)
        .select("line_no", "round_no", "cause")
    )
    expected_causes = [
        (1, 1, "not_rejected"),
        (2, 1, "age"),
        (2, 3, "superseded"),
        (3, 1, "blank"),
    ]
    assert sorted(collect_tuples(unused_df)) == expected_causes

    snapshot = apply_corrections(
        [*correction_rows, (3, 4, make_csv_line(quantity="3"))]
    )
    facts_df = enrich_facts(snapshot, snapshot.table(FACT)).select(
        "sales_key", "age", "quantity"
    )
    assert sorted(collect_tuples(facts_df)) == [(1, 30, 1), (2, 31, 2), (3, 30, 3)]
    assert snapshot.table(STAGING).count() == 3
    assert collect_tuples(spark.read.text(snapshot.notes[REJECT_FOLDER])) == [
        (lines[3],)
    ]
