import pytest

from railtally.cli import main
from railtally.sources import landing
from tests.making import (
    make_response_body,
    get_current_snapshot,
    make_log_df,
    make_log_record,
    rows,
    sent,
)


def run(command):
    main(command.split())


def test_end_to_end_from_landing_to_dashboard(spark, tmp_path, capsys):
    station = {
        "LocationSignature": "Y",
        "AdvertisedLocationName": "Ystad",
        "Deleted": False,
    }
    responses = {
        "announcements": make_response_body(
            [sent(station="Y", TimeAtLocation="2026-07-14T08:09:00+02:00"), sent()]
        ),
        "stations": make_response_body([station], "TrainStation"),
    }
    for name, body in responses.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "poll-1.json").write_text(body)
    lake = f"--lake {tmp_path}/lake --watch Y"
    serving = f"--serving {tmp_path}/serving"

    run(
        f"load all --landing {tmp_path} --layout files --from 2026-07-14 --to 2026-07-14 {lake}"
    )
    run(f"audit --landing {tmp_path} --layout files {lake}")
    run(f"build {lake}")
    run(f"publish {serving} {lake}")
    run(f"dashboard {serving} --reports {tmp_path}/reports --station Ystad")
    overall = spark.read.parquet(
        get_current_snapshot(tmp_path / "reports" / "punctuality_overall")
    )
    assert rows(overall) == [(9.0, 0.0, 9)]
    assert "false" not in capsys.readouterr().out
    main(["sql", *serving.split(), "SELECT max(delay_minutes) * 111 FROM passages"])
    assert "999" in capsys.readouterr().out
    query = "SELECT explode(sequence(1, 50)) AS n, repeat(station_name, 20) AS text FROM passages"
    main(["sql", *serving.split(), query, "--output", f"{tmp_path}/answer"])
    result = spark.read.parquet(f"{tmp_path}/answer")
    assert rows(result) == [(n + 1, "Ystad" * 20) for n in range(50)]

    polls = make_log_df(
        spark, [make_log_record("7", "Y", "Ankomst", "14 09:00", actual="14 09:01")]
    )
    landing.land_polls(polls, f"{tmp_path}/polls")
    run(f"follow-polls {tmp_path}/polls --views train_positions feed_volume {lake}")
    run(f"live train_positions --output {tmp_path}/positions {lake}")
    positions = spark.read.parquet(f"{tmp_path}/positions")
    assert rows(positions, "train_ident", "station_name") == [("7", "Ystad")]


def test_named_queries_are_listed_and_written(spark, sample_archive, tmp_path, capsys):
    run("list")
    assert "operating_days: The days with traffic" in capsys.readouterr().out
    run(f"query operating_days {sample_archive} --output {tmp_path}/days")
    assert spark.read.parquet(f"{tmp_path}/days").count() > 0


@pytest.mark.parametrize(
    "window",
    [
        "--from 2026-07-14",
        "--from 2026-07-14 --to 2026-07-15 --days-back 0",
        "--to soon",
    ],
)
def test_invalid_date_range_is_rejected_before_loading(tmp_path, window):
    with pytest.raises(SystemExit):
        run(f"load --lake {tmp_path}/lake --landing {tmp_path} {window}")
    assert not list(tmp_path.iterdir())
