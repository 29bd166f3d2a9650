"""Deadband filter that retains hash rates differing by over 10% from the last retained rate.

Whether a row is retained depends on every earlier decision, which no window function can express.
Each series is therefore filtered in Python, in bounded chunks. A skewed series spans many chunks,
which are still processed in parallel:

1. Summarize each chunk as its possible outcomes: (first retained, last retained) rate pairs.
2. Scan only these summaries sequentially to find each chunk's start rate.
3. Filter each chunk independently from its start rate.

A chunk has one outcome per new high or low, so a monotonic series produces many. Outcomes are
therefore paginated. The sequential scan receives only the first page and the min/max range of each
remaining page, and reads at most one of those pages per chunk from shared storage.

Rates are serialized as strings because they can exceed 64 bits.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.analytics.hash_rate import get_reported_rates
from chaintrail.functions.workers import register_module_by_value
from chaintrail.operators.sequences import chunks
from chaintrail.operators.timeline import Timeline, following
from chaintrail.sources.catalog import read_table
from chaintrail.sources.files import OwnedFolder
from chaintrail.sources.scratch import materialize, shared_folder
from chaintrail.tables import LOG, SERIES_KEY

register_module_by_value(__name__)

# A rate is retained when its relative change exceeds 1 / TOLERANCE_DIVISOR.
TOLERANCE_DIVISOR = 10

_OUTCOMES_PER_PAGE = 256
_CHUNK_KEYS = [*SERIES_KEY, "first_place"]


def thin(log: DataFrame) -> DataFrame:
    """Return the retained rows, each with the number of rows it represents as `row_count`."""
    timeline = Timeline.of(log, SERIES_KEY)
    chunks_df = chunks(timeline, get_reported_rates(log), ["hash_rate"])
    rates = F.col("rows.hash_rate").cast("array<string>")
    if timeline.has_heavy_keys:
        chunks_df = materialize(chunks_df)
        multi_chunk_df = chunks_df.filter("key_rows > size(rows)").select(
            *_CHUNK_KEYS, rates.alias("rates")
        )
        chunks_df = chunks_df.join(
            _compute_chunk_start_rates(multi_chunk_df), _CHUNK_KEYS, "left"
        )
    else:
        chunks_df = chunks_df.withColumn("start", F.lit(None).cast("string"))

    retained_df = (
        chunks_df.withColumn(
            "kept", F.arrow_udf(_thin_chunks, "array<int>")(rates, "start")
        )
        .selectExpr(
            *_CHUNK_KEYS,
            "key_rows",
            "inline(transform(kept, i -> (i, rows[i] AS row)))",
        )
        .selectExpr(*SERIES_KEY, "row.*", "first_place + i AS place", "key_rows")
    )
    return timeline.scan(retained_df, next_place=following(F.col("place"))).selectExpr(
        *SERIES_KEY,
        "scrape_time",
        "hash_rate",
        "coalesce(next_place, key_rows + 1) - place row_count",
    )


def _compute_chunk_start_rates(chunks_df: DataFrame) -> DataFrame:
    """Compute the last rate retained before each chunk, as the `start` column."""
    pages_dir = OwnedFolder(
        chunks_df.sparkSession, shared_folder(chunks_df.sparkSession), "outcomes"
    )
    pages_uri = pages_dir.create().escaped_uri

    def summarize_batch(rates: pa.Array) -> pa.Array:
        return pa.array(
            [summarize_chunk(_parse_integers(chunk), pages_uri) for chunk in rates]
        )

    try:
        return materialize(
            chunks_df.select(
                *_CHUNK_KEYS,
                F.arrow_udf(summarize_batch, "string")("rates").alias("summary"),
            )
            .repartition(*SERIES_KEY)
            .sortWithinPartitions(*_CHUNK_KEYS)
            .mapInArrow(
                _propagate_start_rates,
                chunks_df.select(*_CHUNK_KEYS).schema.add("start", "string"),
            )
        )
    finally:
        pages_dir.remove()


def _exceeds_tolerance(rate: int, last_retained: int | None) -> bool:
    return (
        last_retained is None
        or abs(rate - last_retained) * TOLERANCE_DIVISOR > last_retained
    )


def iter_retained_indices(
    rates: Sequence[int], last_retained: int | None
) -> Iterator[int]:
    """Yield the indices of the rates to retain, given the last rate retained before them."""
    for index, rate in enumerate(rates):
        if _exceeds_tolerance(rate, last_retained):
            last_retained = rate
            yield index


def compute_chunk_outcomes(rates: Sequence[int]) -> list[tuple[int, int]]:
    """Return the possible (first retained, last retained) rate pairs for a chunk.

    The first rate outside any tolerance band is a new high or low within the chunk. A reverse scan
    maintains two monotonic stacks of the new highs and lows from the current index onward, nearest
    on top, so a binary search finds the next rate that would be retained after the current one.
    """
    highs: list[int] = []
    lows: list[int] = []
    last_retained = list(rates)
    for index in reversed(range(len(rates))):
        rate = rates[index]
        tolerance = rates[index] // TOLERANCE_DIVISOR
        successors = []
        for stack, sign in ((highs, -1), (lows, 1)):
            out_of_band_count = bisect_left(
                stack, sign * rate - tolerance, key=lambda i, s=sign: s * rates[i]
            )
            if out_of_band_count:
                successors.append(stack[out_of_band_count - 1])
            while stack and sign * rates[stack[-1]] >= sign * rate:
                stack.pop()
            stack.append(index)
        if successors:
            last_retained[index] = last_retained[min(successors)]
    return [(rates[index], last_retained[index]) for index in sorted({*highs, *lows})]


def summarize_chunk(rates: Sequence[int], pages_uri: str) -> str:
    """Build the JSON chunk summary used by `resolve_last_retained_rate`.

    The first page of outcomes is inlined; the rest are written to a file under `pages_uri`.
    """
    outcomes = compute_chunk_outcomes(rates)
    page_starts = range(0, len(outcomes), _OUTCOMES_PER_PAGE)
    first_page, *overflow_pages = (
        outcomes[start : start + _OUTCOMES_PER_PAGE] for start in page_starts
    )
    encoded_pages = [json.dumps(page).encode() for page in overflow_pages]
    uri = f"{pages_uri}/{uuid.uuid4().hex}"
    if overflow_pages:
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_output_stream(path) as file:
            file.write(b"".join(encoded_pages))
    end_offsets = accumulate(map(len, encoded_pages))
    page_index = [
        (min(page)[0], max(page)[0], end - len(page_bytes), len(page_bytes))
        for page, page_bytes, end in zip(
            overflow_pages, encoded_pages, end_offsets, strict=True
        )
    ]
    return json.dumps([first_page, uri, page_index])


def resolve_last_retained_rate(summary: str, start_rate: int | None) -> int:
    """Return the last retained rate at the end of a chunk, given the last one before it."""
    outcomes, uri, page_index = json.loads(summary)
    if not any(_exceeds_tolerance(first, start_rate) for first, _ in outcomes):
        for min_rate, max_rate, offset, size in page_index:
            if _exceeds_tolerance(min_rate, start_rate) or _exceeds_tolerance(
                max_rate, start_rate
            ):
                file_system, path = FileSystem.from_uri(uri)
                with file_system.open_input_file(path) as file:
                    outcomes = json.loads(file.read_at(size, offset))
                break
    return next(
        (last for first, last in outcomes if _exceeds_tolerance(first, start_rate)),
        start_rate,
    )


def _parse_integers(strings: pa.ListScalar) -> list[int]:
    return [int(text) for text in strings.values.to_numpy(zero_copy_only=False)]


def _thin_chunks(rates: pa.Array, starts: pa.Array) -> pa.Array:
    retained_indices = (
        list(
            iter_retained_indices(
                _parse_integers(chunk), start_rate and int(start_rate)
            )
        )
        for chunk, start_rate in zip(rates, starts.to_pylist())
    )
    return pa.array(retained_indices, pa.list_(pa.int32()))


def _propagate_start_rates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_retained = None
    for batch in batches:
        start_rates = []
        for first_row_number, summary in zip(
            batch["first_place"].to_pylist(), batch["summary"]
        ):
            start_rate = None if first_row_number == 1 else last_retained
            start_rates.append(start_rate and str(start_rate))
            last_retained = resolve_last_retained_rate(summary.as_py(), start_rate)
        yield batch.select(_CHUNK_KEYS).append_column(
            "start", pa.array(start_rates, pa.string())
        )


def hash_rate_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin's hash rates to changes of over 10% from the last retained rate."""
    return thin(read_table(spark, data_dir, LOG))
