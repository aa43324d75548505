"""Utilities for applying vectorized kernels to a text column in batches of a few megabytes."""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"

# Kernels use tens of bytes per byte of text, so this bounds task memory. Longer texts are processed individually.
_SLICE_BYTES = 2**20
WHITE_SPACE = rb"[\x20\x09-\x0D]"

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns cannot collide with those that operators add."""
    return docs.select("doc_id", text_or_empty())


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that are longer than any existing name, to avoid collisions."""
    return ["_" * max(map(len, df.columns)) + base_name for base_name in base_names]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        if len(binary)
        else np.zeros(1, int)
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(offsets: np.ndarray, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive items spanning at most ``size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def is_single_long_text(texts: pa.Array) -> bool:
    """Return whether the batch is a single text that exceeds the slice size and should be processed in segments."""
    return len(texts) == 1 and texts.nbytes > _SLICE_BYTES


def iter_segments(
    text: memoryview, size: int | None = None, after: bytes = WHITE_SPACE
) -> Iterator[bytes]:
    """Yield segments of ``size`` bytes (default ``_SLICE_BYTES``), each extended through the next ``after`` match."""
    start, delimiter = 0, re.compile(after + rb"|\Z")
    while start < len(text):
        stop = delimiter.search(text, start + (size or _SLICE_BYTES)).end()
        yield bytes(text[start:stop])
        start = stop


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``."""
    for batch in batches:
        for row_slice in slices(raw_bytes(batch[column])[1], size):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    column: str,
    kernel: Kernel,
    result_ddl: str,
    size: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to a non-null column, replacing it with the output columns declared in ``result_ddl``."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, column, size):
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *kernel(batch[column])],
                schema=arrow_schema,
            )

    return df.mapInArrow(apply_kernel, schema)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that returns one small result per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slices(raw_bytes(texts)[1])]
        )

    return arrow_udf(apply_kernel, result_type)


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class Words:
    """A batch of texts tokenized into words, stored as offsets into a single buffer.

    Attributes:
        data: The bytes of the texts, each followed by a line feed.
        offsets: The start offset of each text in ``data``, followed by the final end offset.
        starts, ends: The byte range of each word in ``data``.
        bounds: The number of words before each text, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        line_feed = pa.scalar("\n", texts.type)
        self.data, self.offsets = raw_bytes(
            pc.binary_join_element_wise(texts, empty, line_feed)
        )
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A buffer of all words, each followed by a single space, and their offsets in it."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 0x20
        return data, offsets

    def hash_runs(self, first: np.ndarray, stop: np.ndarray, seed: int) -> np.ndarray:
        """Compute the XXH64 hash of each non-empty word range ``[first, stop)``, with words joined by spaces."""
        data, offsets = self.spaced
        text = data.tobytes()
        hash_fn = xxhash.xxh64_intdigest
        spans = zip(memoryview(offsets[first]), memoryview(offsets[stop] - 1))
        return np.fromiter(
            (hash_fn(text[start:end], seed) for start, end in spans),
            np.uint64,
            len(first),
        )


class Segment(NamedTuple):
    """A segment of a long text and its start position. Words outside the ``own`` slice are only overlap context."""

    words: Words
    first_word: int
    first_byte: int
    own: slice

    def owns(self, numbers: np.ndarray) -> np.ndarray:
        """Return a mask of the word indices, relative to the full text, that fall within the ``own`` slice."""
        return (numbers >= self.first_word + self.own.start) & (
            numbers < self.first_word + self.own.stop
        )


def iter_overlapping_segments(text: pa.Array, context_words: int) -> Iterator[Segment]:
    """Yield segments of one text. Each word is owned by exactly one segment, with ``context_words`` on either side."""
    data, overlap = raw_bytes(text)[0], b""
    first_word = first_byte = own_start = 0
    for segment in iter_segments(memoryview(data)):
        content = overlap + segment
        words = Words(pa.array([content]))
        own_stop = (
            len(words)
            if first_byte + len(content) == len(data)
            else max(own_start, len(words) - context_words)
        )
        yield Segment(words, first_word, first_byte, slice(own_start, own_stop))
        consumed_words = max(own_stop - context_words, 0)
        consumed_bytes = int(words.ends[consumed_words - 1]) if consumed_words else 0
        first_word = first_word + consumed_words
        first_byte = first_byte + consumed_bytes
        own_start = own_stop - consumed_words
        overlap = content[consumed_bytes:]
