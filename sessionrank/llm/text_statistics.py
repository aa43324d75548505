"""Exact counts over whole texts, and the quality signals derived from them."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sessionrank.llm.texts import (
    WORD,
    Words,
    binary_array,
    dense_ids,
    is_single_long_text,
    map_texts,
    iter_segments,
    raw_bytes,
)

REPEAT_WINDOW = 5
_SHORT_WORD_BYTES = 3
_WINDOWS_SORTED_AT_ONCE = 2**18

_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
    "n_short_words",
    "n_distinct_words",
    "top_word_count",
)

# Each signal is a (numerator, denominator) ratio of counts, and is 0 when the denominator is 0.
SIGNALS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


def _sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes != 0)
    num_texts = len(words.counts)
    num_classes = len(_BYTE_CLASSES)
    bins = (
        np.repeat(
            np.arange(num_texts) * num_classes - 1,
            np.diff(np.searchsorted(positions, words.offsets)),
        )
        + classes[positions]
    )
    counts = dict(
        zip(
            _BYTE_CLASSES,
            np.bincount(bins, minlength=num_texts * num_classes)
            .reshape(num_texts, num_classes)
            .T,
        )
    )
    lengths = words.ends - words.starts
    counts["word_chars"] = _sum_per_text(lengths, words.bounds) - counts.pop(
        "n_continuation_bytes"
    )
    counts["n_short_words"] = _sum_per_text(lengths <= _SHORT_WORD_BYTES, words.bounds)
    return counts


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    offsets = np.concatenate([[0], np.flatnonzero(words.data == 0x0A) + 1])
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    text_idx = np.searchsorted(words.offsets, offsets[:-1][has_word], "right") - 1
    distinct_keys = np.unique(
        text_idx << 32 | dense_ids(binary_array(words.data, offsets))[has_word]
    )
    n_lines = np.bincount(text_idx, minlength=len(words.counts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_keys >> 32, minlength=len(n_lines)),
    }


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute exact repetition counts, extending the n-grams that still repeat by one word at a time."""
    ids = dense_ids(words.owners << 32 | dense_ids(binary_array(*words.spaced)))
    frequencies = np.bincount(ids)
    text_idx_by_id = np.zeros(len(frequencies), np.int64)
    text_idx_by_id[ids] = words.owners
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_idx_by_id, frequencies)

    is_repeated_word = frequencies[ids] > 1
    is_candidate = is_repeated_word & (
        np.arange(len(words)) + REPEAT_WINDOW <= words.bounds[1:][words.owners]
    )
    for offset in range(1, REPEAT_WINDOW):
        is_candidate[:-offset] &= is_repeated_word[offset:]
    starts = np.flatnonzero(is_candidate)
    window_ids = ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        window_ids = dense_ids(window_ids << 32 | ids[starts + offset])
        is_repeated_window = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated_window]
        window_ids = window_ids[is_repeated_window]
    covered = np.zeros(len(words), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_distinct_words": np.bincount(text_idx_by_id, minlength=len(top_word_counts)),
        "top_word_count": top_word_counts,
        "n_repeat_words": _sum_per_text(covered, words.bounds),
    }


def _count_words_in_repeated_windows(ids: np.ndarray) -> int:
    """Count words in repeated windows. Equal windows hash to the same bucket, so each bucket is sorted separately."""
    shifted_ids = [
        ids[offset:][: max(len(ids) - REPEAT_WINDOW + 1, 0)]
        for offset in range(REPEAT_WINDOW)
    ]
    buckets = np.zeros(len(shifted_ids[0]), np.uint32)
    num_buckets = len(ids) // _WINDOWS_SORTED_AT_ONCE + 1
    for shift in shifted_ids:
        buckets += shift.view(np.uint32)
        buckets *= np.uint32(2654435761)
    buckets >>= 16
    buckets %= num_buckets
    covered = np.zeros(len(ids), bool)
    for bucket in range(num_buckets):
        starts = np.flatnonzero(buckets == bucket)
        starts = starts[np.lexsort([column[starts] for column in shifted_ids])]
        matches_previous = np.logical_and.reduce(
            [np.diff(column[starts]) == 0 for column in shifted_ids]
        )
        for shift in range(REPEAT_WINDOW):
            covered[starts[1:][matches_previous] + shift] = covered[
                starts[:-1][matches_previous] + shift
            ] = True
    return int(covered.sum())


def _count_long_text(text: pa.Array) -> Counter:
    """Compute ``COUNTS`` for a long text in segments, retaining only the vocabulary and one id per word."""
    data = raw_bytes(text)[0]
    counts = Counter()
    encoded = []
    lines = pc.split_pattern(text, "\n").flatten()
    has_word = pc.match_substring_regex(lines, WORD).to_numpy(zero_copy_only=False)
    counts["n_lines"] = has_word.sum()
    counts["n_dup_lines"] = counts["n_lines"] - len(
        np.unique(pc.rank(lines, tiebreaker="min").to_numpy()[has_word])
    )
    del lines
    for segment in iter_segments(memoryview(data)):
        words = Words(pa.array([segment]))
        counts.update(
            {name: values[0] for name, values in _character_counts(words).items()}
        )
        encoded.append(pc.dictionary_encode(binary_array(*words.spaced)))
    ids = pa.concat_arrays(encoded).indices.to_numpy()
    del encoded
    frequencies = np.zeros(ids.max(initial=0) + 1, np.int64)
    np.add.at(frequencies, ids, 1)
    counts.update(
        n_words=len(ids),
        n_distinct_words=np.count_nonzero(frequencies),
        top_word_count=frequencies.max(),
    )
    counts["n_repeat_words"] = _count_words_in_repeated_windows(ids)
    return counts


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every metric in ``COUNTS`` for each text."""
    if is_single_long_text(texts):
        totals = _count_long_text(texts)
        return {name: np.array([totals[name]], np.int64) for name in COUNTS}
    words = Words(texts)
    counts = (
        {"n_words": words.counts}
        | _character_counts(words)
        | _line_counts(words)
        | _repetition_counts(words)
    )
    return {name: counts[name] for name in COUNTS}


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace a non-null ``text`` column with the ``COUNTS`` columns.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts
    the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in any five-word window that occurs at least twice.
    """
    result_ddl = ", ".join(f"{name} long" for name in COUNTS)
    return map_texts(
        df, "text", lambda texts: list(compute_text_counts(texts).values()), result_ddl
    )
