"""End-to-end CLI tests, from JSON ingestion to printed reports."""

import inspect
import json
import re
from pathlib import Path

import pytest

from playmart.analyses import ANALYSES
from playmart.cli import main
from playmart.schema import SONGS
from playmart.storage import files
from tests.support import assert_same_rows, data_dir, write_files


def listen(song, ts):
    return (
        json.dumps(
            {"artist": "Ana", "song": song, "ts": ts, "userId": "1", "sessionId": 1}
        )
        + "\n"
    )


def record(song_id, title):
    return json.dumps(
        {"SONG_ID": song_id, "artist_id": "A1", "artist_name": "Ana", "title": title},
        indent=2,
    )


@pytest.fixture
def playmart(spark, tmp_path, capsys):
    """Provide a CLI runner that uses a test config file and returns the exit code and output without spaces."""
    locations = "".join(
        f"{name} = {tmp_path / name}\n" for name in ["warehouse", "logs", "songs"]
    )
    # The truncated line is synthetic test data.
    input_files = {
        "playmart.ini": "[locations]\n" + locations,
        "logs/2025/01/a.json": listen("Hit", 1_000)
        + listen("Late", 2_000)
        + "cut off {\n",
        "songs/A/B/hit.json": record("S1", "Hit"),
    }
    write_files(tmp_path, input_files)

    def run(*arguments):
        exit_code = main([*arguments, "--config", str(tmp_path / "playmart.ini")])
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run


def test_load_update_and_query(spark, tmp_path, warehouse, playmart):
    assert playmart("rebuild")[0] == 0
    exit_code, output = playmart("load")
    assert (
        exit_code == 0 and "|staging_events_table|2|" in output and "|Hit|1|" in output
    )

    write_files(
        tmp_path,
        {
            "logs/2025/02/b.json": listen("Late", 3_000),
            "songs/C/late.json": record("S2", "Late"),
        },
    )
    assert playmart("update")[1].count(":1\n") == 2
    assert "/songplays/data/" in playmart("compact", "--above", "1")[1]
    output = playmart("report")[1]
    assert all(
        row in output
        for row in ["|songplays|3|", "|users|3|", "|Late|2|", "|Hit|1|", "|Ana|3|"]
    )

    assert playmart("publish", "--output", str(tmp_path / "plain"))[0] == 0
    for name, df in warehouse.read().items():
        assert_same_rows(spark.read.parquet(str(tmp_path / "plain" / name)), df)

    assert (
        "|0|3|"
        in playmart(
            "sql",
            "SELECT hour, count(*) FROM songplays JOIN time USING (start_time) GROUP BY 1",
        )[1]
    )
    playmart("analyze", "session_summary", "--output", str(tmp_path / "sessions"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sessions")),
        [(1, 1, 3, 3, 1, 1_000, 3_000, None, None)],
    )


def test_correction_and_maintenance_commands(spark, tmp_path, playmart, monkeypatch):
    playmart("load", "--ledger", str(tmp_path / "ledger"))
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == 2
    write_files(tmp_path, {"songs/C/late.json": record("S2", "Late")})
    assert "|songplays|1|1|0|2|0|" in playmart("apply")[1]
    assert "|malformed|false|" in playmart("replay")[1]

    # Simulate running the remaining commands in a separate process.
    monkeypatch.setattr(files, "_own_folders", set())
    spark.sql("SELECT 1 AS user_id").write.parquet(str(tmp_path / "unwanted"))
    exit_code, output = playmart("erase", str(tmp_path / "unwanted"))
    assert (
        exit_code == 1
        and "|songplays|2|0|1|" in output
        and "/songplays/data/" in output
    )
    assert "/songplays/data/" in playmart("reclaim")[1]


def test_check_detects_inconsistent_star_schema_and_build_repairs_it(
    warehouse, playmart
):
    playmart("load")
    warehouse[SONGS].replace(warehouse[SONGS].read().limit(0))
    exit_code, output = playmart("check")
    assert exit_code == 1 and "|songs|song_id|1|0|1|0|" in output
    assert playmart("build")[0] == playmart("check")[0] == 0


def test_analyses_require_only_arguments_supplied_by_cli():
    for analysis in ANALYSES.values():
        parameters = inspect.signature(analysis).parameters.values()
        assert {param.name for param in parameters if param.default is param.empty} <= {
            "events",
            "catalog",
            "cutoff",
        }


def test_run_executes_job_on_dataset_folder(spark, capsys):
    assert main(["run", "upgrade_funnel", "--data", data_dir("sf0.001")]) == 0
    assert "paid_listen" in capsys.readouterr().out


def test_stream_loads_each_file_once(tmp_path, playmart):
    playmart("load")
    landing_dir = write_files(
        tmp_path / "arrivals", {"2025/02/b.json": listen("Hit", 3_000)}
    )
    for _ in range(2):
        assert playmart("stream", "--logs", landing_dir)[0] == 0
    assert "|Hit|2|" in playmart("report")[1]

    playmart("rebuild")
    playmart("stream", "--logs", landing_dir, "--name", "afresh")
    assert "|1|" in playmart("sql", "SELECT count(*) FROM users")[1]


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["report"], "notable"),
        (["load", "--strict"], "log_rejects"),
        (["load", "--song-folders", "Z"], "doesnotexist"),
    ],
)
def test_expected_failures_print_error_message(playmart, arguments, message):
    exit_code, output = playmart(*arguments)
    assert exit_code == 1 and message in output


def test_error_lists_missing_location_options(capsys):
    with pytest.raises(SystemExit):
        main(["load", "--logs", "somewhere"])
    assert "--warehouse and --songs" in capsys.readouterr().err
