from __future__ import annotations

import pytest

from tallywalk import cli
from tallywalk.jobs import find_jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        cli.main(["--log-level", "ERROR", *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_inventory_command_requires_target(run):
    with pytest.raises(SystemExit) as exc_info:
        run("inventory")
    assert exc_info.value.code != 0


def test_jobs_command_lists_all_jobs_with_descriptions(run):
    assert [
        line.split()[0] for line in run("jobs").splitlines() if len(line.split()) > 3
    ] == list(find_jobs())


def test_report_and_load_commands(run, tmp_path, database):
    input_file = tmp_path / "delivery.csv"
    input_file.write_text(
        "YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT\n20240102;1;2;4\n20240101;1;2;3\nEND\n"
    )
    assert "7.0" in run("report", input_file, "--output", tmp_path / "report")
    assert ";20240102;1;2;4.0;7.0" in "".join(
        part.read_text() for part in (tmp_path / "report").glob("part-*")
    )
    for options in (["--into", database], []):
        stdout = run("load", input_file, tmp_path / "tables", *options)
        assert [line.split(": ")[1] for line in stdout.splitlines()] == [
            "2 rows",
            "1 rows",
        ]


def test_crawl_results_can_be_queried_and_exported(run, spark, tmp_path, database):
    spark.sql(f"CREATE TABLE {database}.contacts (email string) USING parquet")
    run("crawl", tmp_path / "crawls", "--database", database)
    assert "contacts" in run("run", "column_search", tmp_path / "crawls")
    assert "contacts" in run(
        "inventory", tmp_path / "exports", "--crawls", tmp_path / "crawls", "--show", 5
    )
    filters = ["--database", database, "--initials", "x"]
    assert "contacts" not in run(
        "inventory", tmp_path / "exports", *filters, "--show", 5
    )
    assert len(list((tmp_path / "exports").glob("ts*/metadata/*/part-*"))) == 4


def test_feed_command_accepts_custom_schema(run, tmp_path):
    (tmp_path / "visits.csv").write_text("1,-\n2,b\nthree,c\n")
    format_options = [
        "--schema",
        "guest int, note string",
        "--separator",
        ",",
        "--no-header",
        "--null-marker",
        "-",
    ]
    for _ in range(2):
        stdout = run(
            "feed", tmp_path / "visits.csv", tmp_path / "tables", *format_options
        ).replace(" ", "")
        assert "|guest|0|1|0|2|2|" in stdout and "|note|0|0|1|1|1|" in stdout


def test_sql_and_publish_commands(run, odd_dir, tmp_path):
    statement = "SELECT count_if(trailing_amt <=> local_amt) = count(*) FROM loaded_series_trailing(1)"
    assert "true" in run("sql", odd_dir, statement)
    assert "transaction_cd VARCHAR(50)" in run("publish", odd_dir, tmp_path)


def test_keys_command(run, spark, database):
    for table_name, num_rows in (("shops", 5), ("sales", 3)):
        spark.range(num_rows).write.saveAsTable(f"{database}.{table_name}")
    assert "0.6" in run("keys", "--database", database)
