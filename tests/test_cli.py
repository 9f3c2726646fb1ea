"""End-to-end CLI tests, from warehouse bootstrap to reporting."""

from reliefledger import cli
from reliefledger.catalog import QUERIES


def test_bootstraps_loads_and_queries_warehouse(
    spark, data_root, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = data_root / "sf0.001"
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    data_args = ["--data", str(input_dir)]
    commands = [
        [
            "bootstrap",
            *warehouse_args,
            "--projects",
            f"{input_dir}/stored_projects.parquet",
            "--run-time",
            "2024-01-01",
        ],
        ["refresh", *warehouse_args],
        ["etl", *warehouse_args, *data_args],
        ["load", "records", *warehouse_args, *data_args],
        ["load", "updates", *warehouse_args, *data_args],
        ["stream", "monitor_ingest", *warehouse_args, *data_args],
        [
            "sql",
            "SELECT sum(records) AS records FROM ingest_hours",
            *warehouse_args,
            "--output",
            str(tmp_path / "hours"),
        ],
        ["query", "size_label_versus_band", *data_args],
        ["lay-out", *warehouse_args],
        [
            "lookup",
            *warehouse_args,
            "--declared",
            "2000-01-01",
            "2023-12-31",
            "--output",
            str(tmp_path / "found"),
        ],
        ["retired", *warehouse_args],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)

    landed_count = spark.read.parquet(f"{input_dir}/feed_records.parquet").count()
    assert spark.read.parquet(str(tmp_path / "hours")).first().records == landed_count
    expected_df = spark.table("public_assistance_projects").filter(
        "year(declaration_date) BETWEEN 2000 AND 2023"
    )
    assert (
        spark.read.parquet(str(tmp_path / "found")).count() == expected_df.count() > 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("9498", "COMPLETED", "share_of_label", "fact_project_samples/r")
    )


def test_lists_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
