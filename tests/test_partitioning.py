"""Test that task count scales with log size while rows per task stay bounded."""

from railtally.operators import partitioning
from railtally.plans import staging
from tests.making import make_log_df, make_log_record, collect_row_set
from tests.watching import get_physical_plan


def test_rows_per_task_stay_bounded_as_input_grows(spark):
    assert partitioning.choose_task_count(spark, 0) == 1
    for n_rows in (10**6, 10**8, 10**11):
        assert (
            n_rows / partitioning.choose_task_count(spark, n_rows)
            <= partitioning.MOST_TASK_ROWS
        )


def test_large_log_is_repartitioned_before_sorting(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "a log")
    trains = [None, *map(str, range(200))]
    records = [
        make_log_record(
            train,
            "Srp",
            "Avgang",
            "14 08:00",
            load_seq,
            track_at_location=str(load_seq),
        )
        for load_seq in (2, 3, 1, 3)
        for train in trains
    ]
    make_log_df(spark, records).coalesce(1).write.parquet(path)
    monkeypatch.setattr(partitioning, "MOST_TASK_ROWS", 100)
    staged = staging.stage_log(spark.read.parquet(path))

    _, pre_shuffle_plan = get_physical_plan(staged).split("Exchange")
    assert "Sort" not in pre_shuffle_plan
    assert staged.rdd.getNumPartitions() > 4
    assert collect_row_set(staged, "train_ident", "track") == {
        (train, "3") for train in trains
    }
