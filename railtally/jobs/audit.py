"""Auditing of all saved responses, including data that the loader silently skips."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions import json_text
from railtally.operators.summaries import summarize
from railtally.schemas import MERGE_KEY
from railtally.sources import feed
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch
from railtally.sources.tables import run_concurrently


def audit_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Classify and count the announcement responses, and quarantine data that can't be loaded.

    Overwrites ``quarantine/responses`` with the invalid responses and their status, and
    ``quarantine/records`` with the records that lack a complete merge key, as JSON with their poll
    and position. Returns one row per poll with its status and its counts of saved copies, records,
    rejected records and distinct announcements.
    """
    deduplicated = summarize(
        responses,
        ["load_seq"],
        n_copies=F.count("*"),
        **{name: F.first(name) for name in ("fetched_at", "http_status", "body")},
    )
    is_invalid_response = F.col("status") != feed.OK
    exploded = feed.parse_responses(deduplicated, feed.ANNOUNCEMENT_LIST).select(
        "load_seq",
        "fetched_at",
        "http_status",
        "status",
        "n_copies",
        F.when(is_invalid_response, F.col("body")).alias("body"),
        F.posexplode_outer("records").alias("record_seq", "record"),
    )
    is_rejected = F.col("record_seq").isNotNull() & ~feed.has_merge_key()
    # Materialize so the bodies are parsed only once. Raw text is kept only for quarantined rows.
    audited = Scratch(lake.spark).keep(
        feed.with_announcement_columns(exploded).select(
            *deduplicated.columns,
            "status",
            F.col("record_seq").cast("long"),
            F.when(feed.has_merge_key(), F.struct(*MERGE_KEY)).alias("key"),
            F.when(is_rejected, json_text.node_to_json(F.col("record"))).alias(
                "record"
            ),
        )
    )
    quarantine = {
        "responses": audited.filter(is_invalid_response).select(
            "load_seq", "fetched_at", "http_status", "status", "body"
        ),
        "records": audited.dropna(subset="record").select(
            "load_seq", "record_seq", "record"
        ),
    }
    run_concurrently(
        lake.spark,
        (
            partial(lake.table("quarantine", name).replace, df)
            for name, df in quarantine.items()
        ),
    )
    return summarize(
        audited,
        ["load_seq", "status", "n_copies"],
        n_records=F.count("record_seq"),
        n_rejected=F.count("record"),
        n_keys=F.count_distinct("key"),
    )


def quarantine_lines(lake: Lake, malformed_lines: DataFrame) -> DataFrame:
    """Overwrite ``quarantine/lines`` with the malformed input lines and return its contents."""
    table = lake.table("quarantine", "lines")
    table.replace(malformed_lines)
    return table.read()
