"""Test the CLI in-process, using the shared test SparkSession."""

from unittest import mock

import pytest

from tests.compare import to_records
from tillroll.catalog import QUERIES
from tillroll.cli import COMMANDS, main


def test_generated_files_can_be_ingested_queried_and_reconciled(
    spark, tmp_path, capsys
):
    landing_dir, root, export_dir = (
        f"{tmp_path}/{name}" for name in ("landing", "root", "exported")
    )
    main(
        [
            "run",
            landing_dir,
            root,
            "--namespace",
            "shop",
            "--generate",
            "2",
            "--batch-size",
            "100",
        ]
    )
    assert "rows_sent=200, rows_set_aside=0, rows_stored=198" in capsys.readouterr().out

    main(["read", f"{root}/shop/daily_customer_totals", "--output", export_dir])
    total_row = to_records(spark.read.parquet(export_dir))[0]
    date_args = ["--first-day", str(total_row["transaction_date"])]
    main(
        [
            "history",
            f"{root}/shop/daily_customer_totals",
            total_row["customer_id"],
            *date_args,
        ]
    )
    assert str(total_row["daily_total"]) in capsys.readouterr().out

    main(["setup", root, "--namespace", "shop"])
    assert "|198 " in capsys.readouterr().out

    main(["export", root, f"{tmp_path}/data", "--namespace", "shop"])
    for query_name in ("reconcile_served_transactions", "reconcile_served_totals"):
        assert QUERIES[query_name](spark, f"{tmp_path}/data").isEmpty()
    assert QUERIES["duplicate_id_conflicts"](spark, f"{tmp_path}/data").count() == 2


def test_generate_is_deterministic_for_same_seed_and_timestamp(spark, tmp_path):
    for name in ("first", "second"):
        main(
            [
                "generate",
                f"{tmp_path}/{name}",
                "--seed",
                "7",
                "--landed-at",
                "2024-03-05T12:00",
            ]
        )
    first, second = (
        sorted(f.read_text() for f in d.rglob("*.csv")) for d in tmp_path.iterdir()
    )
    assert first == second and len(first) == 5


@pytest.mark.parametrize(
    "argv", [["run", "landing", "root", "--delta"], ["read", "delta:table"]]
)
def test_delta_arguments_start_session_with_delta_config(argv):
    with mock.patch(
        "tillroll.cli.start_session", side_effect=OSError
    ) as mock_start_session:
        with pytest.raises(OSError):
            main(argv)
    assert (
        "DeltaSparkSessionExtension"
        in mock_start_session.call_args.args[0]["spark.sql.extensions"]
    )


def test_query_runs_by_name(spark, small_dir, capsys):
    main(["query", "landing_file_audit", small_dir, "--show", "1"])
    assert "declared_rows" in capsys.readouterr().out


def test_every_query_is_listed_with_a_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(descriptions.values())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"tillroll {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "argv", [[], ["query", "unknown", "data"], ["archive", "a", "b", "soon"]]
)
def test_invalid_arguments_are_rejected(argv):
    with pytest.raises(SystemExit, match="2"):
        main(argv)
