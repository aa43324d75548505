"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in text.

A run with at least three repeats of a ``q``-word period contains an aligned block of ``b`` words that recurs
``q`` words later, where ``b`` is the power of two with ``b <= q < 2b``. For each block, a suffix index is queried for
occurrences ``b`` to ``2b`` words ahead. These form an arithmetic progression in which at most two terms can be a
run's period (Kociumaka, Radoszewski, Rytter and Walen, "Internal Pattern Matching Queries in a Text", 2015).
Matching is exact and takes ``O(n log^2 n)`` time for ``n`` words, regardless of how repetitive the text is.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sessionrank.functions.arrow import to_list_array
from sessionrank.llm.suffix_index import RepeatedBlocks, WaveletTree, build_suffix_array
from sessionrank.llm.texts import (
    Words,
    binary_array,
    dense_ids,
    select_id_and_text,
    is_single_long_text,
    map_texts,
    lengths_to_offsets,
    iter_overlapping_segments,
    raw_bytes,
)

_RESULTS = "runs array<struct<start: long, length: long, period: long>>, dropped_words long, text string"
_FORWARDS, _BACKWARDS = 1, -1
_BLOCKS_AT_ONCE = 2**18


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Thresholds for reporting a periodic span as a run.

    Attributes:
        min_words: Minimum run length in words.
        min_repeats: Minimum run length in periods. The search algorithm requires at least 3.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")


def _common_extension_lengths(
    symbols: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    direction: int,
    limit: int,
) -> np.ndarray:
    """Return the longest common extension of each position and its shifted position. May stop early past ``limit``."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    offset = 0
    while len(active) and offset < limit:
        indices = positions[active, None] + direction * np.arange(
            offset, 2 * offset + 1
        )
        matches = symbols.take(indices, mode="clip") == symbols.take(
            indices + shifts[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, offset + 1, matches.argmin(axis=1))
        active, offset = active[all_match], 2 * offset + 1
    return lengths


def _periods_from_progressions(
    symbols: np.ndarray,
    length: int,
    starts: np.ndarray,
    first: np.ndarray,
    step: np.ndarray,
) -> np.ndarray:
    """Select candidate periods from progressions with multiple terms, packed as ``period << 32 | block``.

    Such a block has period ``step``, as do the span around it and the span around its occurrences.
    A longer period must align either the starts or the ends of these two spans.
    """

    def find_periodic_span(positions: np.ndarray) -> np.ndarray:
        left_extension = _common_extension_lengths(
            symbols, positions - 1, step, _BACKWARDS, 4 * length
        )
        return np.stack(
            [
                positions - left_extension,
                positions
                + length
                + _common_extension_lengths(
                    symbols, positions + length, -step, _FORWARDS, 4 * length
                ),
            ]
        )

    block_span = find_periodic_span(starts)
    match_span = find_periodic_span(starts + first)
    periods = match_span - block_span
    in_progression = (
        (periods >= first)
        & ((periods - first) % step == 0)
        & (starts + periods + length <= match_span[1])
    )
    spans_differ = block_span[1] < starts + first + length
    return (periods << 32 | starts)[
        spans_differ & in_progression & (periods < 2 * length)
    ]


def _find_recurrences(
    symbols: np.ndarray,
    tree: WaveletTree,
    text_positions: np.ndarray,
    blocks: RepeatedBlocks,
) -> np.ndarray:
    """Return blocks that may belong to a run and their candidate periods, packed as ``period << 32 | block``."""
    length, starts, ranges = blocks
    first = (
        tree.successors(ranges, text_positions[starts] + length)
        - text_positions[starts]
    )
    in_window = first < 2 * length
    starts = starts[in_window]
    ranges = ranges[:, in_window]
    first = first[in_window]
    second = (
        tree.successors(ranges, text_positions[starts] + first + 1)
        - text_positions[starts]
    )
    has_multiple = second < 2 * length
    progression_candidates = _periods_from_progressions(
        symbols,
        length,
        starts[has_multiple],
        first[has_multiple],
        (second - first)[has_multiple],
    )
    return np.concatenate(
        [(first << 32 | starts)[~has_multiple], progression_candidates]
    )


def _find_candidates(
    symbols: np.ndarray,
    tree: WaveletTree,
    text_positions: np.ndarray,
    blocks: RepeatedBlocks,
) -> np.ndarray:
    """Run ``_find_recurrences`` on bounded batches of equal-length blocks and return the sorted, distinct results."""
    length, starts, ranges = blocks
    split_points = range(_BLOCKS_AT_ONCE, len(starts), _BLOCKS_AT_ONCE)
    batches = [
        RepeatedBlocks(length, *batch)
        for batch in zip(
            np.split(starts, split_points), np.hsplit(ranges, split_points)
        )
    ]
    return np.unique(
        np.concatenate(
            [
                _find_recurrences(symbols, tree, text_positions, batch)
                for batch in batches
            ]
        )
    )


def _extend_candidates(
    symbols: np.ndarray, candidates: np.ndarray, length: int
) -> np.ndarray:
    """Merge adjacent same-period blocks and extend them maximally. Return rows of starts, ends and periods."""
    is_group_start = np.diff(candidates, prepend=0) != length
    period, group_start = np.divmod(candidates[is_group_start], 2**32)
    group_end = candidates[np.roll(is_group_start, -1)] % 2**32 + length
    start = group_start - _common_extension_lengths(
        symbols, group_start - 1, period, _BACKWARDS, len(symbols)
    )
    return np.stack(
        [
            start,
            group_end
            + _common_extension_lengths(
                symbols, group_end, period, _FORWARDS, len(symbols)
            )
            + period,
            period,
        ]
    )


def _encode_words(words: Words) -> np.ndarray:
    """Encode words as integer ids that are disjoint across texts, with unique negative separators around each text."""
    word_ids = dense_ids(
        words.owners << 32 | dense_ids(binary_array(*words.spaced))
    ).astype(np.int32)
    return np.insert(word_ids, words.bounds, -1 - np.arange(len(words.bounds)))


def _encode_long_text(text: pa.Array) -> np.ndarray:
    """Encode one text like ``_encode_words``, but in segments, keeping only each segment's distinct words in memory."""
    encoded_segments = [
        pc.dictionary_encode(binary_array(*segment.words.spaced))
        for segment in iter_overlapping_segments(text, 0)
    ]
    word_ids = [
        segment.indices.to_numpy()
        for segment in pa.chunked_array(encoded_segments).unify_dictionaries().chunks
    ]
    return np.concatenate([[-1], *word_ids, [-2]], dtype=np.int32)


def _find_runs(symbols: np.ndarray, config: PeriodicRunConfig) -> np.ndarray:
    """Return all runs as matrix rows of start word indices, ends and periods, sorted by start and then period."""
    suffixes, levels = build_suffix_array(symbols)
    separators = np.flatnonzero(symbols < 0).astype(np.int32)
    text_positions = np.arange(len(symbols), dtype=np.int32) - np.repeat(
        separators, np.diff(separators, append=len(symbols))
    )
    tree = WaveletTree(text_positions[suffixes])
    spans_by_level = [
        _extend_candidates(
            symbols,
            _find_candidates(symbols, tree, text_positions, blocks),
            blocks.length,
        )
        for blocks in levels
    ]
    start, end, period = spans = np.hstack(
        [np.zeros((3, 0), np.int64), *spans_by_level]
    )
    runs = spans[
        :, end - start >= np.maximum(config.min_words, config.min_repeats * period)
    ]
    # Periods are in ascending order, so keeping the first occurrence of each span keeps its smallest period.
    runs = runs[:, np.sort(np.unique(runs[0] << 32 | runs[1], return_index=True)[1])]
    runs[:2] -= np.searchsorted(separators, runs[0])
    return runs[:, np.argsort(runs[0], kind="stable")]


def _remove_words(words: Words, drop_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their leading whitespace. The mask must not include the first word of any text."""
    sizes = np.diff(words.ends, prepend=0)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[: sizes.sum()] = np.repeat(~drop_mask, sizes)
    keep_mask[words.offsets[1:] - 1] = False
    removed_bytes = lengths_to_offsets(sizes * drop_mask)[words.bounds] + np.arange(
        len(words.bounds)
    )
    return binary_array(words.data[keep_mask], words.offsets - removed_bytes).view(
        pa.large_string()
    )


def _group_runs_by_text(runs: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
    """Return one list of runs per text, given each text's starting word offset."""
    start, end, period = runs
    text_indices = np.searchsorted(word_offsets, start, "right") - 1
    fields = pa.record_batch(
        {
            "start": start - word_offsets[text_indices],
            "length": end - start,
            "period": period,
        }
    )
    return to_list_array(
        fields.to_struct_array(), np.bincount(text_indices, minlength=len(word_offsets))
    )


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals into disjoint ``(start, end)`` rows."""
    starts, ends, is_group_start = (
        np.sort(starts),
        np.sort(ends),
        np.ones(len(starts), bool),
    )
    is_group_start[1:] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_group_start], ends[np.roll(is_group_start, -1)]])


def _collapse_long_text(text: pa.Array, config: PeriodicRunConfig) -> list:
    """Collapse runs in one long text, indexing all its words at once but processing its bytes in segments."""
    symbols = _encode_long_text(text)
    # Release the dictionaries' memory, which Arrow's pool would otherwise retain while NumPy builds the index.
    pa.default_memory_pool().release_unused()
    start, end, period = runs = _find_runs(symbols, config)
    data = raw_bytes(text)[0]
    dropped_intervals = _merge_intervals(start + period, end)
    boundary_words = dropped_intervals.ravel() - 1
    split_offsets = [
        segment.first_byte
        + segment.words.ends[
            boundary_words[segment.owns(boundary_words)] - segment.first_word
        ]
        for segment in iter_overlapping_segments(text, 0)
    ]
    retained_bytes, offsets = raw_bytes(
        binary_array(data, np.concatenate([[0], *split_offsets, [len(data)]]))[::2]
    )
    collapsed_text = binary_array(retained_bytes, offsets[[0, -1]]).view(
        pa.large_string()
    )
    return [
        _group_runs_by_text(runs, np.zeros(1, np.int64)),
        np.diff(dropped_intervals).sum(axis=0),
        collapsed_text,
    ]


def _collapse_texts(texts: pa.Array, config: PeriodicRunConfig) -> list:
    if is_single_long_text(texts):
        return _collapse_long_text(texts, config)
    words = Words(texts)
    start, end, period = runs = _find_runs(_encode_words(words), config)
    start_counts, end_counts = (
        np.bincount(edges, minlength=len(words) + 1) for edges in (start + period, end)
    )
    drop_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
    dropped_counts = np.diff(lengths_to_offsets(drop_mask)[words.bounds])
    return [
        _group_runs_by_text(runs, words.bounds[:-1]),
        dropped_counts,
        _remove_words(words, drop_mask),
    ]


def collapse_periodic_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Find all periodic runs in each text and collapse each run to its first period, without a shuffle.

    A run is a maximal span of words with smallest period ``q`` that meets the thresholds in ``config``. Runs may
    nest and overlap; a word is removed if it falls after the first ``q`` words of any run containing it. Its leading
    whitespace is removed too, and all other whitespace is preserved. Rows are processed independently, so null or
    duplicate ids and duplicate rows pass through. Null text is treated as empty, and other columns are not read. Each
    task indexes a megabyte of text at a time; a longer text is processed on its own in segments. Its index still
    covers all its words, so period length is unbounded. For prose, memory use is about ten times the text size.

    Returns:
        One row per input row (none for empty input) with ``doc_id``, ``runs``, ``dropped_words`` and the collapsed
        ``text``. Runs have a ``start`` word index, ``length`` and ``period``, and are sorted by start and then period.
    """
    return map_texts(
        select_id_and_text(docs),
        "text",
        lambda texts: _collapse_texts(texts, config),
        _RESULTS,
    )
