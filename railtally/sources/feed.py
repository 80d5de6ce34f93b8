"""Parse saved responses into typed records.

A body has the form ``{"RESPONSE": {"RESULT": [{"<record_type>": [record, ...]}]}}``. It is first
split into records, and each record is then parsed against a declared schema. This supports bodies
of any size, and an unparseable value becomes null without invalidating its record or response.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from railtally import schemas
from railtally.functions import json_text
from railtally.operators.nesting import column_name, normalize_columns

# JSON keys of the record arrays in a result.
ANNOUNCEMENT_LIST = "TrainAnnouncement"
STATION_LIST = "TrainStation"

OK = "ok"
MIN_HTTP_ERROR_STATUS = 400


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``load_seq``. Required for record counts, but not for merges."""
    return responses.dropDuplicates(["load_seq"])


def parse_responses(responses: DataFrame, record_type: str) -> DataFrame:
    """Add each response's ``status`` and, if that is ok, its ``records`` as ``json_text`` nodes.

    The status is the first match among ``http_error``, ``malformed`` (not exactly one JSON
    document), ``no_result`` (no object as the first result) and ``ok``. Later results are ignored.
    Already parsed responses without a ``body`` are returned unchanged, so callers can parse once.
    """
    if "body" not in responses.columns and "records" in responses.columns:
        return responses
    envelope = DataType.fromDDL(
        f"RESPONSE struct<RESULT array<struct<{record_type} array<string>>>>"
    )
    first_results = F.transform(
        json_text.documents(F.col("body")),
        lambda document: F.get(
            json_text.split(document, envelope)["RESPONSE"]["RESULT"], 0
        ),
    )
    result = F.col("_found")[0]
    status = (
        F.when(F.col("http_status") >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(F.col("_found").isNull(), "malformed")
        .when(result.isNotNull(), OK)
        .otherwise("no_result")
    )
    return (
        responses.withColumn("_found", evaluate_once(first_results))
        .withColumn("status", status)
        .withColumn("records", F.when(F.col("status") == OK, result[record_type]))
        .drop("_found")
    )


def extract_records(responses: DataFrame, record_type: str) -> DataFrame:
    """Explode valid responses into ``record`` nodes, with their poll and zero-based position."""
    # With an inner explode, Spark would evaluate the array again just to check that it isn't empty.
    exploded = parse_responses(responses, record_type).select(
        "load_seq",
        "fetched_at",
        F.posexplode_outer("records").alias("record_seq", "record"),
    )
    records = exploded.dropna(subset="record_seq")
    return records.select(
        "load_seq", F.col("record_seq").cast("long"), "fetched_at", "record"
    )


def with_announcement_columns(records: DataFrame) -> DataFrame:
    """Parse each ``record`` and add the announcement schema's scalar and array columns."""
    return _with_record_columns(records, schemas.ANNOUNCEMENT_RECORD)


def has_merge_key() -> Column:
    """Return a predicate that is true when all merge key columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in schemas.MERGE_KEY))


def announcements_in(responses: DataFrame, keep_record: bool = False) -> DataFrame:
    """Extract unmerged announcements with a complete merge key, in the announcement log schema.

    Set ``keep_record`` to retain the ``record`` column so that additional fields can be parsed.
    """
    records = extract_records(responses, ANNOUNCEMENT_LIST)
    accepted = with_announcement_columns(records).filter(has_merge_key())
    return accepted if keep_record else accepted.drop("record")


def keyed_records(responses: DataFrame) -> DataFrame:
    """Return each accepted announcement's ``record`` with only its merge key parsed."""
    schema = DataType.fromDDL(schemas.ANNOUNCEMENT_RECORD)
    key_schema = StructType(
        [field for field in schema if column_name(field.name) in schemas.MERGE_KEY]
    )
    records = extract_records(responses, ANNOUNCEMENT_LIST)
    return _with_record_columns(records, key_schema.simpleString()).filter(
        has_merge_key()
    )


def extract_stations(responses: DataFrame) -> DataFrame:
    """Extract records that have a station code, wrapping a scalar ``county_no`` in an array."""
    records = _with_record_columns(
        extract_records(responses, STATION_LIST), schemas.STATION_RECORD
    )
    raw_county = json_text.field(F.col("record"), "CountyNo")
    counties = F.coalesce(
        json_text.read(json_text.parse_array(raw_county), ArrayType(LongType())),
        F.when(raw_county.isNotNull(), F.array(json_text.read(raw_county, LongType()))),
    )
    valid_stations = records.dropna(subset="location_signature")
    return valid_stations.withColumn("county_no", counties).drop("record")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark doesn't re-evaluate it for each filter on it."""
    return F.explode(F.array(expr))


def _with_record_columns(records: DataFrame, record_ddl: str) -> DataFrame:
    schema = DataType.fromDDL(record_ddl)
    raw_fields = evaluate_once(json_text.split(F.col("record"), schema))
    typed_columns = json_text.read_fields(F.col("_opened"), schema)
    parsed = records.withColumn("_opened", raw_fields).select(
        *records.columns, *typed_columns
    )
    return normalize_columns(parsed)
