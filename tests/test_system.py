"""End-to-end tests for the CLI and the live streaming pipeline."""

import json

import pytest

from reelpulse.cli import main
from reelpulse.sources.tables import stream_table
from reelpulse.streaming.system import Outputs, run_system, summarize_served_rates
from tests.support import add_rows, at, box, make_df, polygon, collect_sorted

ALDMOOR = (1, "Aldmoor", polygon(box(0, 0, 2, 2)))


def _make_poll(poll_id: int, minute: int, inside: int, outside: int = 0) -> tuple:
    ratings = [{"longitude": 1, "latitude": 1}] * inside + [{"longitude": 9}] * outside
    return poll_id, 1, at(minute), 200, json.dumps(ratings)


def test_cli_end_to_end(spark, tmp_path, capsys):
    data_dir = tmp_path / "data"
    home = f"{tmp_path}/home"
    add_rows(data_dir, "city_shapes", [ALDMOOR])
    add_rows(data_dir, "feed_polls", [_make_poll(1, 0, inside=15, outside=30)])
    assert main(["run", home, "--data", str(data_dir)]) == 0
    add_rows(data_dir, "feed_polls", [_make_poll(2, 0, inside=7)])
    (shapes_dir := tmp_path / "shapes").mkdir()
    (shapes_dir / "Aldmoor.geojson").write_text(ALDMOOR[2])
    main(
        [
            "run",
            home,
            "--data",
            str(data_dir),
            "--shapes",
            str(shapes_dir),
            "Aldmoor",
            "--stages",
            "tag",
        ]
    )
    main(["run", home, "--stages", "count", "alert", "load"])
    expected_rates = [("Aldmoor", at(0), 22, 22, 1), ("Unknown", at(0), 30, 30, 0)]
    assert (
        collect_sorted(summarize_served_rates(Outputs.at(spark, home)))
        == expected_rates
    )

    main(["health", home])
    assert "|ok     |2    |52 " in capsys.readouterr().out
    main(["boundaries", home, "--shapes", str(shapes_dir), "Aldmoor", "Nowhere"])
    assert capsys.readouterr().out == "Nowhere\n"
    main(["compact", home])
    assert "msg_date=" in capsys.readouterr().out
    assert main(["lookup", home, "Aldmoo%"]) == 1
    assert main(["lookup", home, "Aldmoor"]) == 0
    response = json.loads(capsys.readouterr().out)
    timestamp = response.pop("timestamp")
    assert response.pop(
        "window_start"
    ) == "2025-04-12T19:00:00.000Z" and timestamp.endswith("+00:00")
    assert response == {"city": "Aldmoor", "ratings_per_minute": 22}

    def run_overview(name: str) -> dict:
        main(["overview", home, f"{tmp_path}/{name}"])
        return json.loads(
            "".join(p.read_text() for p in sorted(tmp_path.glob(f"{name}/part-*")))
        )

    overview = run_overview("full")
    assert overview["count"] == 2 and overview["cities"][0] == response | {
        "timestamp": timestamp
    }
    main(["expire", home, "--days", "1", "--today", "2999-01-01"])
    assert run_overview("empty") == {"cities": [], "count": 0}


def test_cli_runs_individual_jobs(spark, odd_dir, tmp_path):
    main(["job", "lateness_allowance_sweep", odd_dir, "--output", f"{tmp_path}/sweep"])
    assert spark.read.parquet(f"{tmp_path}/sweep").count() == 8
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.json").write_text("[{}, {}]")
    main(["ingest", str(tmp_path), f"{tmp_path}/landing"])
    assert spark.read.parquet(f"{tmp_path}/ratings").count() == 2


def test_live_stages_process_polls_incrementally(spark, tmp_path):
    add_rows(tmp_path, "feed_polls", [_make_poll(1, 0, inside=20)])
    outputs = Outputs.at(spark, f"{tmp_path}/home")
    polls_df = stream_table(spark, str(tmp_path), "feed_polls")
    outputs.boundaries.load(make_df(spark, "city_shapes", [ALDMOOR]))
    stages = ["tag", "count", "alert"]
    queries = run_system(
        spark, outputs, f"{tmp_path}/progress", polls_df, stages, live=True
    )
    try:
        for expected_alerts in (0, 1):
            for query in queries:
                query.processAllAvailable()
            assert outputs.alerts.read().count() == expected_alerts
            add_rows(tmp_path, "feed_polls", [_make_poll(2, 0, inside=1)])
    finally:
        for query in queries:
            query.stop()


def test_tag_stage_requires_sources(spark, tmp_path):
    with pytest.raises(ValueError, match="needs polls"):
        run_system(spark, Outputs.at(spark, str(tmp_path)), f"{tmp_path}/progress")
