"""Test that loading all fields avoids redundant parsing."""

from railtally.jobs import loading
from tests.making import response, make_responses_df, rows, sent
from tests.watching import written_plans


def test_elements_are_parsed_once_and_schema_inference_includes_stale_versions(
    spark, lake, set_conf
):
    set_conf({"spark.sql.debug.maxToStringFields": "1000"})
    stale_record = sent(Zone="A", Retired=True)
    latest_record = sent(Zone=2, Cars=[{"Seats": 60, "Quiet": True, "Name": "B"}])
    responses = make_responses_df(
        spark, response(1, [stale_record]), response(2, [latest_record])
    )
    with written_plans() as plans:
        loading.load_announcements(lake, responses, all_fields=True)

    assert "".join(plans).count("StructField(_Seats,") == 1
    assert rows(lake.announcements.read(), "zone", "retired") == [("2", None)]
    assert rows(lake.child("cars").read(), "seats", "quiet", "name") == [
        (60, True, "B")
    ]
