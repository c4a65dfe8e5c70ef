from __future__ import annotations

import pytest

from pitchlake.cli import main
from tests.support import samples
from tests.support.samples import upload_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments: object) -> str:
        main([str(argument) for argument in arguments], session=lambda: spark)
        return capsys.readouterr().out

    return run_cli


def test_ingests_drop_folder_and_queries_with_sql(run, tmp_path):
    drop_dir = tmp_path / "drop"
    model_dir = tmp_path / "model"
    upload_file(
        drop_dir / "live_1.xml", samples.EVENTS.replace("Feed", "Live"), minute=0
    )
    upload_file(drop_dir / "squads-1.xml", samples.SQUADS, minute=1)
    run("init", model_dir)
    assert (
        run(
            "ingest",
            drop_dir,
            model_dir,
            "--feed",
            "events",
            "--pattern",
            "live_*",
            "--root",
            "Live",
        )
        == "1 handled\n"
    )
    assert run("reconcile", model_dir) == "0 handled\n"
    run("compact", model_dir)
    assert "12.5" in run(
        "sql",
        model_dir,
        "SELECT value FROM event JOIN qualifier USING (event_id) WHERE min = 0",
    )


def test_query_writes_result_to_new_output_directory(run, spark, data_dirs, tmp_path):
    run("--output", tmp_path / "out", "query", "head_to_head", data_dirs["supplied"])
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_prints_result_without_truncation(run, tmp_path):
    assert run("sql", tmp_path, "SELECT id FROM range(50)").split() == [
        "id",
        *map(str, range(50)),
    ]


def test_unknown_query_lists_available_queries(run):
    with pytest.raises(SystemExit, match="league_standings"):
        run("query", "no_such_query", "anywhere")
