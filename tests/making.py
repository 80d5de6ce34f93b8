"""Helpers for building small test inputs. All trains, operators and responses are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally import schemas


def parse_instant(text):
    """Parse a timestamp to UTC; "14 08:00" is shorthand for 2026-07-14 08:00 Stockholm time."""
    if text is None or isinstance(text, datetime):
        return text
    return datetime.fromisoformat(
        text if "-" in text else f"2026-07-{text}+02:00"
    ).astimezone(UTC)


def make_arrow_table(records, schema):
    """Build an Arrow table from dicts, filling missing fields with nulls."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark, records, schema):
    """Build a DataFrame from dicts, or from tuples in schema order."""
    columns = StructType.fromDDL(schema).names
    dicts = (
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
    )
    return spark.createDataFrame(make_arrow_table(dicts, schema))


def rows(df, *columns):
    """Collect rows as tuples in DataFrame order, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_row_set(df, *columns):
    """Collect rows as a set, asserting that there are no duplicates."""
    collected = rows(df, *columns)
    assert len(set(collected)) == len(collected), collected
    return set(collected)


def make_log_record(
    train,
    station,
    activity,
    advertised,
    load=1,
    *,
    estimated=None,
    actual=None,
    **extra,
):
    """Build a log record. ``origin``, ``to``, ``product`` and ``traffic`` map to array columns."""
    array_columns = {
        column: [{field: extra.pop(name)}]
        for name, (column, (field, _)) in zip(
            ("origin", "to", "product", "traffic"), schemas.LIST_COLUMNS.items()
        )
        if name in extra
    }
    return {
        "load_seq": load,
        "fetched_at": parse_instant(extra.pop("fetched", f"13 04:{load:02}")),
        "advertised_train_ident": train,
        "location_signature": station,
        "activity_type": activity,
        "advertised_time_at_location": parse_instant(advertised),
        "estimated_time_at_location": parse_instant(estimated),
        "time_at_location": parse_instant(actual),
        **array_columns,
        **extra,
    }


def make_log_df(spark, records):
    numbered = (
        {"record_seq": position, **record} for position, record in enumerate(records)
    )
    return make_df(spark, numbered, schemas.ANNOUNCEMENT_LOG)


def sent(train="101", station="Srp", advertised="14 08:00", **fields):
    """Build a departure announcement in the raw feed format."""
    return {
        "AdvertisedTrainIdent": train,
        "LocationSignature": station,
        "ActivityType": "Avgang",
        "AdvertisedTimeAtLocation": parse_instant(advertised).isoformat(),
        **fields,
    }


def make_response_body(records, kind="TrainAnnouncement"):
    return json.dumps({"RESPONSE": {"RESULT": [{kind: records}]}}, ensure_ascii=False)


def response(load, content, fetched="14 12:00", status=200, kind="TrainAnnouncement"):
    """Build a saved API response from a list of records or a raw body."""
    body = make_response_body(content, kind) if isinstance(content, list) else content
    return {
        "load_seq": load,
        "fetched_at": parse_instant(fetched),
        "http_status": status,
        "body": body,
    }


def make_responses_df(spark, *responses):
    return make_df(spark, responses, schemas.RESPONSES)


def get_current_snapshot(folder):
    """Return the path of the table's latest snapshot, as an external reader would resolve it."""
    markers = Path(folder).glob("*/_generation")
    return str(max(markers, key=lambda marker: int(marker.read_text())).parent)


def list_data_files(folder):
    """Return the relative paths of Parquet files under a folder. Names are unique per write."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }
