"""Readers and writers for the landing directories where feed pollers save their output.

Every response reader returns the same four columns: ``load_seq`` (the increasing poll number),
``fetched_at``, ``http_status`` and the ``body`` as text. Pass ``since`` to read only files modified
after that time, so that a daily load can run incrementally.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from railtally import schemas
from railtally.operators.summaries import summarize

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_ROW_GROUP_SIZE = 100_000
_REQUIRED_COLUMNS = ["load_seq", "fetched_at", "http_status"]


def read_responses(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read JSON Lines files in which each line is a saved response with all four fields."""
    return _drop_malformed(
        _create_reader(spark, since).schema(schemas.RESPONSES).json(path)
    )


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream responses from new files in a directory, in the same format as ``read_responses``."""
    return _drop_malformed(
        _stream(spark, schemas.RESPONSES, files_per_batch).json(path)
    )


def read_malformed_lines(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Return the ``file`` and ``text`` of each line that ``read_responses`` drops as malformed."""
    parsed = F.from_json("value", schemas.RESPONSES)
    is_malformed = F.exists(
        F.array(*(parsed[name].isNull() for name in _REQUIRED_COLUMNS)),
        lambda is_null: is_null,
    )
    lines = (
        _create_reader(spark, since)
        .text(path)
        .filter(F.col("value").rlike(r"\S") & is_malformed)
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")
    )


def read_documents(
    spark: SparkSession,
    path: str,
    per_line: bool = False,
    since: datetime | None = None,
    lines_per_file: int = 100_000,
) -> DataFrame:
    """Read raw response bodies, one per file or one per line, as successful responses.

    The digits in a file name form its file number, as in ``poll-1700.json`` or ``2026-10-21.json``.
    ``load_seq`` is that number or, with ``per_line``, the number times ``lines_per_file`` plus the
    line index, so later files always take precedence. ``fetched_at`` is the file modification time.

    File names with an ambiguous order raise ``ValueError``, and a file that exceeds
    ``lines_per_file`` fails the read. This keeps distinct responses from being deduplicated.
    """
    _validate_file_names(spark, path)
    responses = (
        _create_reader(spark, since)
        .text(path, wholetext=not per_line)
        .select(
            _file_number().alias("load_seq"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.lit(200).alias("http_status"),
            F.col("value").alias("body"),
        )
    )
    if not per_line:
        return responses
    base_seq = F.try_multiply(F.col("load_seq"), F.lit(lines_per_file))
    load_seq = F.coalesce(
        F.when(F.col("line") < lines_per_file, F.try_add(base_seq, F.col("line"))),
        F.raise_error(
            F.concat(F.lit("lines_per_file can't number the lines of "), "file_path")
        ),
    )
    lines = _with_line_numbers(responses).filter(F.trim("body") != "")
    return lines.withColumn("load_seq", load_seq).select(*responses.columns)


def stream_polls(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream typed, unmerged announcement records from the Parquet files in a directory."""
    return _stream(spark, schemas.ANNOUNCEMENT_LOG, files_per_batch).parquet(path)


def land_responses(responses: DataFrame, path: str) -> None:
    """Append archived responses, unchanged, to a landing directory for reloading."""
    writer = responses.write.option("timeZone", "UTC")
    writer.json(path, mode="append", timestampFormat=_TIMESTAMP_FORMAT)


def land_polls(log: DataFrame, path: str) -> None:
    """Append archived polls, unchanged, to a landing directory so a stream can replay them."""
    # Small row groups allow parallel reads even when a batch has few files.
    log.write.option("parquet.block.row.count.limit", _ROW_GROUP_SIZE).parquet(
        path, mode="append"
    )


def split_into_batches(df: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split archived rows into at most ``max_batches`` batches of similar size, in poll order."""
    quantiles = [i / max_batches for i in range(1, max_batches)]
    (boundaries,) = df.agg(F.percentile_approx("load_seq", quantiles, 100)).first()
    load_seq, batches = F.col("load_seq"), []
    for boundary in sorted(set(boundaries or ())):
        batches.append(df.filter(load_seq <= boundary))
        df = df.filter(load_seq > boundary)
    return [*batches, df]


def _digit_groups() -> Column:
    stem = F.regexp_replace(
        "_metadata.file_name", r"%\p{XDigit}{2}|(\.[A-Za-z]\w*)+$", " "
    )
    return F.regexp_extract_all(stem, F.lit(r"\d+"), 0)


def _file_number() -> Column:
    return F.array_join(_digit_groups(), "").try_cast("long")


def _validate_file_names(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if file numbers are missing, duplicated or inconsistently formatted."""
    # Concatenated digit groups sort correctly only if every group after the first is fixed-width.
    trailing_groups = F.filter(_digit_groups(), lambda _, position: position > 0)
    files = spark.read.format("binaryFile").load(path)
    n_files, n_distinct_numbers, n_formats = files.agg(
        F.count("*"),
        F.count_distinct(_file_number()),
        F.count_distinct(F.transform(trailing_groups, lambda digits: F.length(digits))),
    ).first()
    if n_distinct_numbers < n_files or n_formats > 1:
        raise ValueError(
            f"every file in {path} needs a number of its own, all written alike"
        )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each row's zero-based ``line`` number in its file, even across multiple input splits."""
    split_key = ["file_path", "file_block_start"]
    indexed = lines.select(
        "*",
        *(f"_metadata.{name}" for name in split_key),
        F.monotonically_increasing_id().alias("id"),
    )
    splits = summarize(indexed, split_key, first_id=F.min("id"), n=F.count("*"))
    running_count = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = splits.select(
        *split_key, (running_count - F.col("n") - F.col("first_id")).alias("shift")
    )
    return indexed.join(offsets, split_key).withColumn(
        "line", F.col("id") + F.col("shift")
    )


def _create_reader(spark: SparkSession, since: datetime | None) -> DataFrameReader:
    if since is None:
        return spark.read
    modified_after = since.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S")
    return spark.read.options(modifiedAfter=modified_after, timeZone="UTC")


def _stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _drop_malformed(responses: DataFrame) -> DataFrame:
    """Drop rows that lack a required column, such as lines truncated by a partial write."""
    return responses.dropna(subset=_REQUIRED_COLUMNS)
