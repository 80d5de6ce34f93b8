"""Test normalizing the log into a parent table and child tables."""

from railtally.jobs import queries
from railtally.operators.nesting import flatten_singleton_lists, restore_singleton_lists
from tests.making import make_log_df, make_log_record, collect_row_set, rows
from tests.watching import written_plans

LOCATION_ARRAYS = [
    None,
    [],
    [None],
    [{}],
    [{"location_name": "Y"}],
    [None, {"location_name": "Hb"}],
]


def test_flatten_and_restore_singleton_lists_round_trip(spark):
    records = [
        make_log_record("1", "Srp", "Avgang", "14 08:00", to_location=locations)
        for locations in LOCATION_ARRAYS
    ]
    log = make_log_df(spark, records)
    assert rows(
        restore_singleton_lists(flatten_singleton_lists(log), log.schema)
    ) == rows(log)


def test_merge_and_all_five_tables_share_one_shuffle(spark, tmp_path):
    records = [
        make_log_record(
            str(train),
            "Srp",
            "Avgang",
            f"1{train} 08:00",
            load_seq,
            to_location=locations,
        )
        for train, latest_locations in enumerate(LOCATION_ARRAYS)
        for load_seq, locations in (
            (2, latest_locations),
            (1, [{"location_name": "Stale"}]),
        )
    ]
    make_log_df(spark, records).write.parquet(
        str(tmp_path / "announcement_log.parquet")
    )
    with written_plans() as plans:
        elements = queries.split_child_tables(spark, str(tmp_path))

    assert "".join(plans).count(" Exchange ") == 1
    assert collect_row_set(
        elements, "advertised_train_ident", "list_idx", "location_name"
    ) == {
        ("2", 0, None),
        ("3", 0, None),
        ("4", 0, "Y"),
        ("5", 0, None),
        ("5", 1, "Hb"),
    }
