"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the suffixes are partitioned first. A
window's anchor is its minimizer (the smallest n-gram hash in it), so identical windows have the
same anchor. Windows that share a minimizer position form a segment. All segments with the same
anchor go to one task, which finds repeated windows using suffix and longest common prefix arrays.

Three optimizations keep tasks small. Anchors that occur only once are dropped. Identical segments
are deduplicated and given a weight. Skewed anchors with many distinct segments are recursively
repartitioned using longer n-grams, up to the full window size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railtally.llm.columns import (
    SPANS_TYPE,
    utf8_bytes,
    document_key,
    complement_spans,
    merge_spans,
    span,
    total_length,
)
from railtally.llm.hashing import window_minimizers
from railtally.llm.steps import CheckpointTables, broadcast_if_small, disable_broadcast
from railtally.llm.suffix_array import compute_lcp_array, build_suffix_array
from railtally.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    chunk_by_size,
    iter_values,
)
from railtally.operators.summaries import summarize

MIN_REPEAT_BYTES = 400

_HASH_CHUNK_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 19
_SEGMENT_KEY = ["anchor", "digest"]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, anchor_bytes: int = 1 << 21
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes from each document.

    Returns each row's ``doc_id``, ``n_bytes``, removed ``spans``, ``n_removed`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is in a ``min_bytes`` window that also occurs at
    another position in any document, including overlapping matches in the same one. Every
    occurrence is removed, and a span boundary may split a multi-byte character. ``anchor_bytes``
    limits the text sent to a task for one anchor; it doesn't affect the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate
    rows count as repeats, and ids may be null or duplicated. Other columns are ignored, and empty
    input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("id"), utf8_bytes().alias("text"))
    with CheckpointTables(spark) as checkpoints:
        windows = _find_repeated_windows(
            texts.withColumn("weight", F.lit(1)),
            min_bytes,
            -(-min_bytes // 3),
            anchor_bytes,
            checkpoints,
        )
        byte_spans = F.collect_set(span(F.col("start"), F.col("stop") + min_bytes - 1))
        removed = CheckpointTables(spark).keep(
            summarize(windows, ["id"], spans=merge_spans(byte_spans))
        )

    text = F.col("text")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    retained_parts = F.transform(
        complement_spans(spans, F.length(text)),
        lambda gap: F.substring(
            text, gap["start"] + 1, gap["stop"] - gap["start"]
        ).cast("string"),
    )
    return texts.join(disable_broadcast(removed), "id", "left").select(
        "id.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        total_length(spans).alias("n_removed"),
        F.concat_ws("", retained_parts).cast("binary").alias("kept"),
    )


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    gram: int,
    anchor_bytes: int,
    checkpoints: CheckpointTables,
) -> DataFrame:
    """Return each ``id`` with the ``[start, stop)`` offset ranges where repeated windows begin.

    ``texts`` has ``id``, ``text`` and ``weight``, which is 2 for a text that occurs more than once.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    occurrences = checkpoints.keep(
        map_batches(
            texts,
            partial(_split_into_segments, window=window, gram=gram),
            f"id {id_type}, weight int, start int, n_windows int, anchor long, digest long",
        )
    )
    # Drop anchors seen once: a segment's windows have the anchor at different offsets, so all differ.
    shared_anchors = summarize(occurrences, ["anchor"], weight=F.sum("weight")).filter(
        "weight > 1"
    )
    occurrences = checkpoints.keep(
        occurrences.join(checkpoints.keep(shared_anchors), "anchor", "left_semi")
    )
    segments = checkpoints.keep(_distinct_segments(occurrences, texts, window))

    anchor_sizes = summarize(
        segments, ["anchor"], n_bytes=F.sum(F.length("text")), n=F.count("*")
    )
    is_skewed = (
        (F.col("n_bytes") > anchor_bytes) & (F.col("n") > 1) & F.lit(gram < window)
    )
    skewed_anchors = checkpoints.keep(anchor_sizes.filter(is_skewed).select("anchor"))
    n_skewed = skewed_anchors.count()
    skewed_anchors = broadcast_if_small(skewed_anchors, 16 * n_skewed)

    repeats = map_groups(
        segments.join(skewed_anchors, "anchor", "left_anti"),
        ["anchor"],
        partial(_find_segment_repeats, window=window),
        "anchor long, digest long, start int, stop int",
    )
    if n_skewed:
        skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi").select(
            F.struct(*_SEGMENT_KEY).alias("id"), "text", "weight"
        )
        next_gram = window - (window - gram) // 8
        repeats = repeats.union(
            _find_repeated_windows(
                skewed_segments, window, next_gram, anchor_bytes, checkpoints
            ).select("id.*", "start", "stop")
        )
    offset = F.col("offset")
    return (
        occurrences.withColumnRenamed("start", "offset")
        .join(checkpoints.keep(repeats), _SEGMENT_KEY)
        .select(
            "id", *((offset + F.col(bound)).alias(bound) for bound in ("start", "stop"))
        )
    )


def _distinct_segments(
    occurrences: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return each distinct segment's ``weight`` and its ``text``, read from one occurrence."""
    deduplicated = summarize(
        occurrences,
        _SEGMENT_KEY,
        weight=F.least(F.sum("weight"), F.lit(2)).cast("int"),
        place=F.min(F.struct("id", "start", "n_windows")),
    )
    segment_ref = F.struct(*_SEGMENT_KEY, "weight", "place.start", "place.n_windows")
    refs_by_id = summarize(
        deduplicated, ["place.id"], requests=F.collect_list(segment_ref)
    )

    def extract_segment(ref: Column) -> Column:
        text = F.substring("text", ref["start"] + 1, ref["n_windows"] + window - 1)
        return ref.dropFields("start", "n_windows").withField("text", text)

    source_texts = texts.join(disable_broadcast(refs_by_id), "id").dropDuplicates(
        ["id"]
    )
    return source_texts.select(F.inline(F.transform("requests", extract_segment)))


def _split_into_segments(batches: Batches, window: int, gram: int) -> Batches:
    for batch in batches:
        chunks = (
            (row, offset, text[offset : offset + _HASH_CHUNK_BYTES + window - 1])
            for row, text in enumerate(iter_values(batch["text"]))
            for offset in range(0, len(text) - window + 1, _HASH_CHUNK_BYTES)
        )
        segments = [
            _compute_segments(chunk_group, window, gram)
            for chunk_group in chunk_by_size(
                chunks, _HASH_CHUNK_BYTES, lambda chunk: len(chunk[2])
            )
        ]
        if segments:
            rows, *columns = map(np.concatenate, zip(*segments))
            yield pa.record_batch(
                [batch["id"].take(rows), batch["weight"].take(rows), *columns],
                ["id", "weight", "start", "n_windows", "anchor", "digest"],
            )


def _compute_segments(
    chunks: list[tuple[int, int, bytes]], window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, window count, anchor and digest of each segment in ``chunks``."""
    rows, offsets, texts = zip(*chunks)
    data = b"".join(texts)
    anchors, is_boundary = window_minimizers(data, window, gram)
    chunk_ends = np.cumsum([len(text) for text in texts])
    chunk_starts = np.append(0, chunk_ends[:-1])
    start_limits = chunk_ends - window + 1
    is_boundary[chunk_starts] = is_boundary[start_limits[:-1]] = True

    starts = np.flatnonzero(is_boundary)
    counts = np.diff(starts, append=len(anchors))
    chunk_ids = np.searchsorted(chunk_ends, starts, side="right")
    # Drop windows that cross a chunk boundary.
    is_within_chunk = starts < start_limits[chunk_ids]
    starts, counts, chunk_ids = (
        starts[is_within_chunk],
        counts[is_within_chunk],
        chunk_ids[is_within_chunk],
    )
    digests = [
        xxh3_64_intdigest(data[start : start + count + window - 1])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    return (
        np.array(rows)[chunk_ids],
        (starts - chunk_starts[chunk_ids] + np.array(offsets)[chunk_ids]).astype(
            np.int32
        ),
        counts.astype(np.int32),
        anchors[starts].view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
    )


def _find_segment_repeats(
    rows: pa.RecordBatch, anchors: list[slice], window: int
) -> Batches:
    """Find repeated windows in segments, batching several anchors per suffix array for speed."""
    ends = np.append(0, np.cumsum(pc.binary_length(rows["text"]).to_numpy()))
    for groups in chunk_by_size(
        anchors, _SORT_BATCH_BYTES, lambda group: ends[group.stop] - ends[group.start]
    ):
        segments = rows[groups[0].start : groups[-1].stop]
        texts = segments["text"].to_pylist()
        weights = segments["weight"].to_numpy()
        segment_indices, starts, stops = find_repeated_runs(texts, weights, window)
        keys = segments.select(_SEGMENT_KEY).take(segment_indices)
        yield keys.append_column("start", pa.array(starts, pa.int32())).append_column(
            "stop", pa.array(stops, pa.int32())
        )


def find_repeated_runs(
    texts: list[bytes], weights: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of each run of windows with a weighted count above 1."""
    # A separator byte stops runs from merging across texts; windows that include it have weight 0.
    data = b"".join(text + b"\0" for text in texts)
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths)
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    window_weights = np.where(
        np.arange(len(data)) + window < ends[text_ids], weights[text_ids], 0
    )

    suffix_array = build_suffix_array(data, window)
    group_ids = np.cumsum(compute_lcp_array(data, suffix_array, window) < window)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, window_weights[suffix_array])[group_ids] > 1
    )

    run_bounds = np.flatnonzero(
        np.diff(is_repeated & (window_weights > 0), prepend=False)
    )
    run_text_ids = text_ids[run_bounds[::2]]
    text_starts = (ends - lengths)[run_text_ids]
    return run_text_ids, run_bounds[::2] - text_starts, run_bounds[1::2] - text_starts
