"""Tests that lines and records are read intact regardless of Spark's input split boundaries."""

import gzip
from random import Random

import pytest

from starmart.functions.csv_fields import Dialect
from starmart.session import session_settings
from starmart.sources import text_files
from starmart.sources.scratch import materialize
from starmart.sources.text_files import number_lines, read_lines, read_records
from tests.support import collect_tuples, write_files

FIELDS = ["a", "", 'TV 27"', '"a,b"', '"a\nb"', '"\n"', '"a\r\n\n\nb"']
FIELDS += ['"""\n"""', '",\n,"', '"\n""\n"']


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def read_numbered_lines(spark, path):
    lines_df = number_lines(materialize(read_lines(spark, path), "lines"))
    return sorted(collect_tuples(lines_df.select("file_name", "line_no", "line_text")))


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)]
    write_files(tmp_path, {"a b+c.csv": "\r\n".join(lines), "other.csv": "x\ry\n"})
    assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 3
    expected = [
        ("a b+c.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    assert read_numbered_lines(spark, str(tmp_path)) == [
        *expected,
        ("other.csv", 1, "x\ry"),
    ]


def test_same_named_files_in_different_directories_are_distinct(spark, tmp_path):
    write_files(tmp_path, {"north/sales.csv": "a\n", "south/sales.csv": "b\n"})
    (tmp_path / "south" / "more.csv.gz").write_bytes(gzip.compress(b"c\nd\n"))
    assert read_numbered_lines(spark, f"{tmp_path}/*/*") == [
        ("north/sales.csv", 1, "a"),
        ("south/more.csv.gz", 1, "c"),
        ("south/more.csv.gz", 2, "d"),
        ("south/sales.csv", 1, "b"),
    ]


@pytest.mark.parametrize("lines_per_block", [1, 5, 1_000_000])
def test_multiline_records_are_preserved_across_splits_and_blocks(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr(text_files, "_LINES_PER_BLOCK", lines_per_block)
    rng = Random(lines_per_block)
    expected = []
    contents = {}
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        contents[name] = ""
        for _ in range(100):
            record = ",".join(rng.choices(FIELDS, k=rng.randint(1, 3)))
            expected.append(
                (name, contents[name].count("\n") + 1, record, record.count("\n") + 1)
            )
            contents[name] += record + line_end
    with read_records(spark, write_files(tmp_path, contents), Dialect()) as records_df:
        assert sorted(collect_tuples(records_df)) == expected


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    # The quoting in this test data is intentionally malformed.
    path = write_files(
        tmp_path, {"f.csv": 'a,"open\nb,c\nd,"two\nlines"\ne,"open\nf\n'}
    )
    with read_records(spark, path, Dialect()) as records_df:
        record_texts = [
            row.record_text for row in records_df.orderBy("record_no").collect()
        ]
    assert record_texts == ['a,"open', "b,c", 'd,"two\nlines"', 'e,"open', "f"]


def test_oversized_record_between_stray_quotes_is_truncated(spark, tmp_path):
    # The stray quotes in this test data are intentional.
    inner_lines = {"sound.csv": 'b,"",c\n', "broken.csv": 'b,"quoted",c\n'}
    contents = {
        name: f'a,"open\n{line * 500}TV 27"\n' for name, line in inner_lines.items()
    }
    with read_records(
        spark, write_files(tmp_path, contents), Dialect(), 2
    ) as records_df:
        assert sorted(collect_tuples(records_df)) == [
            ("broken.csv", 1, 'a,"open\n"\nTV 27"', 502),
            ("sound.csv", 1, 'a,"open\n' + 'b,"",c\n' * 3 + 'TV 27"', 502),
        ]
