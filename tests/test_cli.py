import pytest

from stockwright.cli import main
from stockwright.jobs import JOBS
from tests.warehouse import single_depot_tables, write_warehouse


@pytest.fixture
def run(spark, tmp_path):
    source_dir = write_warehouse(tmp_path / "source", single_depot_tables())
    return lambda job, *extra_args: main(
        [
            "run",
            job,
            "--input",
            str(source_dir),
            "--run-date",
            "2025-11-25",
            *map(str, extra_args),
        ]
    )


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description] == sorted(JOBS)


def test_report_uses_settings_file_and_is_not_overwritten(spark, run, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text(
        'demand_months = 1\n[successors]\nALDER = "BIRCH"\n'
    )
    arguments = [
        "--settings",
        tmp_path / "settings.toml",
        "--output",
        tmp_path / "report",
        "--format",
        "csv",
    ]
    assert run("l3m_averages", *arguments) == 0
    assert run("l3m_averages", *arguments) == 1
    assert "already exists" in capsys.readouterr().err
    report_df = spark.read.csv(str(tmp_path / "report"), header=True)
    assert report_df.select("distributor_name", "total_qty").collect() == [
        ("BIRCH", "120")
    ]


def test_stored_table_requires_output_path_and_lists_data_directories(
    spark, run, tmp_path, capsys
):
    assert run("stock_sheet_ingest") == 1
    assert "needs --output" in capsys.readouterr().err
    assert run("stock_sheet_ingest", "--output", tmp_path / "stock") == 0
    assert "accepted" in capsys.readouterr().out
    assert main(["folders", str(tmp_path / "stock")]) == 0
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1
