"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends after every word whose hash is the minimum
of a sliding window of words. Boundaries therefore depend only on local content: an insertion shifts only
nearby boundaries, and copies of a passage are chunked the same way. The first chunk with each digest is
kept, and later duplicates are removed wherever they form a sufficiently long contiguous run.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionrank.functions.arrow import parent_row_indices, to_list_array
from sessionrank.llm.locators import (
    LOCATOR,
    ensure_parquet_scan,
    join_without_shuffle,
    select_with_locators,
)
from sessionrank.llm.texts import (
    Words,
    binary_array,
    is_single_long_text,
    lengths_to_offsets,
    iter_overlapping_segments,
    concat_ranges,
    raw_bytes,
    split_batches_by_bytes,
    slices,
)
from sessionrank.operators.skew import repartition_if_small

# A 16-bit gear hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_GEAR_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_COMBINED_CHUNKS = 2**20
_ORDER_COLUMNS = ["doc_id", *LOCATOR]
_CHUNK_FIELDS = "digest long, start int, stop int, repeats boolean"
_RESULT_FIELDS = "text string, removed_words long, removed_spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and removal threshold settings.

    Attributes:
        window_words: Maximum chunk length in words; the mean is about half of this.
        digest_words: Digests of shorter chunks are extended over the following words, up to this many in
            total, so that common phrases are not treated as duplicates.
        min_run_words: Minimum length, in words, that a run of adjacent duplicate chunks needs to be removed.
    """

    window_words: int = 12
    digest_words: int = 8
    min_run_words: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.digest_words <= self.window_words:
            raise ValueError("digest_words must lie between 1 and window_words")

    @property
    def guaranteed_words(self) -> int:
        """Passage length that guarantees detection, allowing for hash warm-up and under one window lost at each end."""
        return self.min_run_words + 2 * (self.window_words - 1) + _GEAR_BITS // 2


def _hashes_at_word_ends(words: Words) -> np.ndarray:
    """Compute the gear hash at the space after each word, resetting it at the start of each text."""
    data, offsets = words.spaced
    rolling_hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundary_hashes = np.concatenate([[0], rolling_hashes[offsets[1:] - 1]]).astype(
        np.int64
    )
    first_word = words.bounds[words.owners]
    carryover = boundary_hashes[first_word] << np.minimum(
        offsets[1:] - offsets[first_word], _GEAR_BITS
    )
    return (boundary_hashes[1:] - carryover) % 2**_GEAR_BITS


def chunk_bounds(words: Words, window: int) -> np.ndarray:
    """Return each chunk's starting word index, followed by the total word count. Chunks never span texts."""
    window_min = _hashes_at_word_ends(words) << 32 | np.arange(len(words))
    width = 1
    while width < window:
        step = min(width, window - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    in_one_text = words.owners[: len(window_min)] == words.owners[window - 1 :]
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[words.bounds] = is_boundary[window_min[in_one_text] % 2**32 + 1] = True
    return np.flatnonzero(is_boundary)


def _chunk_words(words: Words, config: ChunkingConfig) -> np.ndarray:
    bounds = chunk_bounds(words, config.window_words)
    start, stop = bounds[:-1], bounds[1:]
    text_idx = words.owners[start]
    digest_stop = np.clip(start + config.digest_words, stop, words.bounds[text_idx + 1])
    digest = words.hash_runs(start, digest_stop, seed=0).view(np.int64)
    return np.stack(
        [
            text_idx,
            start - words.bounds[text_idx],
            stop - words.bounds[text_idx],
            digest,
        ]
    )


def _chunks(texts: pa.Array, config: ChunkingConfig) -> np.ndarray:
    """Return a four-row matrix with each chunk's text index, start word, stop word and digest."""
    if not is_single_long_text(texts):
        return _chunk_words(Words(texts), config)
    segment_chunks = []
    # The overlap covers one window for the chunk, another to determine its boundary, and the hash warm-up.
    for segment in iter_overlapping_segments(
        texts, 2 * config.window_words + _GEAR_BITS // 2
    ):
        chunks = _chunk_words(segment.words, config)
        chunks[1:3] += segment.first_word
        segment_chunks.append(chunks[:, segment.owns(chunks[1])])
    return np.hstack(segment_chunks)


def _merge_adjacent_spans(
    text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Merge adjacent spans in sorted input, returning a three-row matrix of text index, start and stop."""
    is_run_start = np.ones(len(text_idx), bool)
    is_run_start[1:] = (text_idx[1:] != text_idx[:-1]) | (start[1:] != stop[:-1])
    return np.stack(
        [text_idx[is_run_start], start[is_run_start], stop[np.roll(is_run_start, -1)]]
    )


def _combine(
    documents: pa.RecordBatch, chunks: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    """Resolve duplicates map-side, so that a task shuffles only one candidate per digest."""
    text_idx, start, _, digest = chunks
    sort_keys = [(name, "ascending") for name in _ORDER_COLUMNS]
    rank = np.argsort(pc.sort_indices(documents, sort_keys).to_numpy())
    order = np.lexsort((rank[text_idx] << 32 | start, digest))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = digest[order[1:]] == digest[order[:-1]]
    duplicate_spans = _merge_adjacent_spans(*chunks[:3, is_duplicate])
    text_idx, start, stop = np.hstack([chunks[:3, ~is_duplicate], duplicate_spans])
    is_duplicate_span = (
        np.arange(len(text_idx)) >= len(text_idx) - duplicate_spans.shape[1]
    )
    digest = np.concatenate(
        [digest[~is_duplicate], np.zeros(duplicate_spans.shape[1], np.int64)]
    )
    return pa.record_batch(
        [*documents.take(text_idx).columns, digest, start, stop, is_duplicate_span],
        schema=schema,
    )


def _find_duplicate_chunks(df: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the ``file``, ``row``, ``start`` and ``stop`` of all chunks whose digest occurs earlier."""
    schema = StructType(
        [*df.select(*_ORDER_COLUMNS).schema, *StructType.fromDDL(_CHUNK_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches_by_bytes(batches, "text")
        while True:
            documents = []
            chunks = []
            num_rows = 0
            num_chunks = 0
            for batch in sub_batches:
                documents.append(batch.select(_ORDER_COLUMNS))
                chunks.append(_chunks(batch["text"], config))
                chunks[-1][0] += num_rows
                num_rows = num_rows + len(batch)
                num_chunks = num_chunks + chunks[-1].shape[1]
                if num_rows + num_chunks >= _COMBINED_CHUNKS:
                    break
            if not documents:
                return
            combined = _combine(
                pa.concat_batches(documents), np.hstack(chunks), arrow_schema
            )
            yield from pa.table(combined).to_batches(2**16)

    # Known duplicate spans only pass through the shuffle, so key them by location to avoid skew.
    partition_key = when(col("repeats"), xxhash64(*LOCATOR, "start")).otherwise(
        col("digest")
    )
    candidates_df = (
        repartition_if_small(df)
        .mapInArrow(chunk_partition, schema)
        .withColumn("digest", partition_key)
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(
            "repeats", asc_nulls_last("doc_id"), *LOCATOR
        )
    )
    return (
        candidates_df.withColumn("place", row_number)
        .where("repeats OR place > 1")
        .select(*LOCATOR, "start", "stop")
    )


def _remove_spans(
    texts: pa.Array, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    words = Words(texts)
    text_ends = words.offsets[1:] - 1
    first_byte = words.starts[words.bounds[text_idx] + start]
    next_word_start = np.append(words.starts, len(words.data))[
        words.bounds[text_idx] + stop
    ]
    lengths = np.minimum(next_word_start, text_ends[text_idx]) - first_byte
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[concat_ranges(first_byte, lengths)] = False
    removed_bytes = np.bincount(text_idx, lengths, len(texts)).astype(np.int64)
    return binary_array(
        words.data[keep_mask],
        lengths_to_offsets(np.diff(words.offsets) - 1 - removed_bytes),
    )


def _remove_spans_from_long_text(
    text: pa.Array, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    data = raw_bytes(text)[0]
    word_bounds = np.column_stack([start, stop]).ravel()
    byte_bounds = np.full(len(word_bounds), len(data))
    for segment in iter_overlapping_segments(text, 0):
        in_segment = segment.owns(word_bounds)
        byte_bounds[in_segment] = (
            segment.first_byte
            + segment.words.starts[word_bounds[in_segment] - segment.first_word]
        )
    remaining_data, offsets = raw_bytes(
        binary_array(data, np.concatenate([[0], byte_bounds, [len(data)]]))[::2]
    )
    return binary_array(remaining_data, offsets[[0, -1]])


def _remove_long_runs(texts: pa.Array, spans: pa.Array, min_words: int) -> list:
    """Remove merged spans of at least ``min_words``. Return the texts, removed word counts and removed spans."""
    flat_spans = spans.flatten()
    runs = _merge_adjacent_spans(
        parent_row_indices(spans),
        flat_spans.field("start").to_numpy(),
        flat_spans.field("stop").to_numpy(),
    )
    text_idx, start, stop = runs[:, runs[2] - runs[1] >= min_words]
    remaining = (
        _remove_spans_from_long_text(texts, start, stop)
        if is_single_long_text(texts)
        else _remove_spans(texts, text_idx, start, stop)
    )

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    removed_spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), stop.astype(np.int32)], ["start", "stop"]
    )
    return [
        remaining.view(pa.large_string()),
        sum_per_text(stop - start),
        to_list_array(removed_spans, sum_per_text(None)),
    ]


def _apply_edits(df: DataFrame, min_words: int) -> DataFrame:
    """Remove ``spans`` from each text. Texts without spans never leave the JVM."""
    schema = StructType.fromDDL(_RESULT_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def rewrite_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [
            _remove_long_runs(texts[row_slice], spans[row_slice], min_words)
            for row_slice in slices(raw_bytes(texts)[1])
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(part, schema=arrow_schema).to_struct_array()
                for part in parts
            ]
        )

    edited_df = df.withColumn(
        "cut",
        arrow_udf(rewrite_texts, schema)(expr("if(spans IS NULL, '', text)"), "spans"),
    )
    text_expr = "if(spans IS NULL, text, cut.text) AS text"
    return edited_df.selectExpr(
        "doc_id", text_expr, "cut.removed_words", "cut.removed_spans"
    )


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that already occur in a document with a smaller id or earlier in the same text.

    Words are compared exactly, ignoring the whitespace between them. By default, every 50-word duplicate
    is detected, and up to one window of words may remain at either end. Null ids sort last and ties are
    broken by storage order, so a duplicate row has its text removed like any other copy.
    Only ``doc_id`` and ``text`` are read, and only digests are shuffled. Texts over one megabyte are chunked
    and edited in segments, with identical results, using a few times their size in memory.

    Returns:
        One row per input row (none for an empty table): ``doc_id``, the remaining ``text`` (empty for
        null), ``removed_words`` and ``removed_spans``, as ranges of word positions in the original.
    """
    df = select_with_locators(ensure_parquet_scan(docs)).withColumn(
        "file", xxhash64("file")
    )
    by_document = _find_duplicate_chunks(df, config).groupBy(*LOCATOR)
    spans = sort_array(collect_list(struct("start", "stop")))
    edits_df = by_document.agg(
        spans.alias("spans"), expr("sum(stop - start) AS repeated")
    )
    edits_df = edits_df.where(col("repeated") >= config.min_run_words).drop("repeated")
    return join_without_shuffle(
        df,
        edits_df,
        LOCATOR,
        lambda joined_df: _apply_edits(joined_df, config.min_run_words),
    )
