import json
from pathlib import Path

import pytest

from shiftproof.cli import main
from tests.support import execute

EXAMPLE_PLAN = Path(__file__).parents[1] / "examples" / "order_system.json"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(sample_tables, tmp_path):
    def run_command(command, plan_path):
        path_args = ["--source", sample_tables, "--warehouse", str(tmp_path / "out")]
        return main([command, str(plan_path), *path_args])

    return run_command


def test_check_writes_no_files(run, tmp_path, capsys):
    assert run("check", EXAMPLE_PLAN) == 0
    assert "would_reject" in capsys.readouterr().out
    assert not (tmp_path / "out").exists()


def test_migration_with_rejected_rows_exits_nonzero(run, capsys):
    assert run("migrate", EXAMPLE_PLAN) == 1
    assert "Rejected Rows failed" in capsys.readouterr().out


def test_lossless_migration_passes_validation(run, tmp_path, capsys):
    plan_config = json.loads(EXAMPLE_PLAN.read_text())
    plan_path = tmp_path / "customers.json"
    plan_path.write_text(
        json.dumps({**plan_config, "tables": plan_config["tables"][:1]})
    )

    assert [
        run("validate", plan_path),
        run("migrate", plan_path),
        run("validate", plan_path),
    ] == [1, 0, 0]
    assert capsys.readouterr().out.endswith("Verdict: PASS\n")


def test_database_plan_migrate_diff_and_repair_end_to_end(database, tmp_path, capsys):
    execute(
        database,
        "CREATE TABLE team (team_id INT PRIMARY KEY, title VARCHAR(9), budget DECIMAL(5,2))",
        "CREATE TABLE person (id INT PRIMARY KEY, team_id INT REFERENCES team, since TIMESTAMP)",
        "INSERT INTO team VALUES (1, 'north', 1.5), (2, NULL, NULL)",
        "INSERT INTO person VALUES (1, 2, '2024-03-10 02:30:00.000001'), (2, NULL, NULL)",
    )
    connection_path = tmp_path / "database.json"
    plan_path = tmp_path / "plan.json"
    connection_path.write_text(json.dumps({"url": database.url}))
    source_args = ["--source", str(connection_path)]
    warehouse_args = ["--warehouse", str(tmp_path / "out")]

    def run_command(command):
        return main(
            [
                command,
                str(plan_path),
                *source_args,
                *warehouse_args,
                "--target",
                str(connection_path),
            ]
        )

    main(
        [
            "plan",
            "staff",
            *source_args,
            "--naming=snake_case",
            "--prefix=new_",
            "--mode=upsert",
        ]
    )
    plan_path.write_text(capsys.readouterr().out)
    assert [run_command("migrate"), run_command("validate")] == [0, 0]

    execute(database, """UPDATE "new_team" SET "budget" = 9 WHERE "team_id" = 1""")
    assert [run_command("diff"), run_command("repair"), run_command("diff")] == [
        1,
        0,
        0,
    ]
    assert "new_team: 1 changed" in capsys.readouterr().out

    main(["status", *warehouse_args])
    assert capsys.readouterr().out.count("SUCCESS") == 2


def test_connection_config_reports_missing_environment_variable(monkeypatch):
    monkeypatch.delenv("TARGET_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="TARGET_PASSWORD"):
        main(
            ["plan", "shop", "--source", str(EXAMPLE_PLAN.with_name("connection.json"))]
        )


def test_rejects_plan_with_unknown_key(run, tmp_path):
    plan_path = tmp_path / "plan.json"
    plan_path.write_text(EXAMPLE_PLAN.read_text().replace("max_length", "max_len"))
    with pytest.raises(SystemExit, match="max_len"):
        run("migrate", plan_path)


def test_lists_and_runs_job(spark, sample_tables, tmp_path, capsys):
    main(["jobs"])
    assert "top_earners" in capsys.readouterr().out

    main(
        [
            "run",
            "top_earners",
            "--source",
            sample_tables,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
