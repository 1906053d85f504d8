"""End-to-end tests for the command-line interface."""

from starmart.cli import main, get_job_registry
from tests.support import CSV_HEADER, write_files

SALES_CSV = f"""{CSV_HEADER}
t1,2024-03-01,A,Female,30,Garden,2,10.00,20.00
t2,2024-03-02,B,Male,45,Books,1,5.50,5.50
"""


def test_load_query_validate_and_maintenance_commands(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    input_dir = write_files(tmp_path / "in", {"a.csv": SALES_CSV})

    def run_cli(*args, status=0):
        assert main(args) == status
        return "".join(capsys.readouterr())

    assert "FACT_TOTAL" in run_cli("load", root, input_dir, "--skip-headers")
    assert "already holds rows" in run_cli("load", root, input_dir, status=1)
    assert "25.50" in run_cli("sql", root, "SELECT SUM(TOTAL_AMOUNT) FROM FACT_SALES")
    assert "DIFFERS" not in run_cli("validate", root)

    run_cli("watch", root, input_dir)
    assert "FACT_SALES, FACT_TOTAL" in run_cli("validate", root, status=1)
    assert "fact_sales" in run_cli("refresh", root, input_dir, "--all-or-nothing")
    run_cli("compact", root, "fact_sales")
    assert "DIFFERS" not in run_cli("validate", root)

    run_cli("drop", root, "load_log")
    assert "load_log" not in run_cli("tables", root)
    assert "/load_log/" in run_cli("unused", root)


def test_lists_and_runs_registered_jobs(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_job_registry()
    )
    assert main(["job", "null_key_facts", awkward_dir, "--target", str(tmp_path)]) == 1
    assert (
        main(["job", "null_key_facts", awkward_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
