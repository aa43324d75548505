"""Tests for the suffix index and periodic run detection against a brute-force search of all periods and positions."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sessionrank.llm.periodic_runs import (
    PeriodicRunConfig,
    _collapse_texts,
    collapse_periodic_runs,
)
from sessionrank.llm.suffix_index import NOT_FOUND, WaveletTree, build_suffix_array
from tests.comparison import physical_plan
from tests.llm import corpus


def runs_by_brute_force(
    words: list[str], config: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple]:
    """Return ``(start, length, period)`` for every run, sorted by start and then period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(config.min_words, config.min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_word_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def assert_matches_brute_force(texts: list[str], config: PeriodicRunConfig) -> None:
    runs, dropped_counts, collapsed = _collapse_texts(pa.array(texts), config)
    for text, actual_runs, dropped_count, collapsed_text in zip(
        texts, runs.to_pylist(), dropped_counts, collapsed.to_pylist(), strict=True
    ):
        words = corpus.split_words(text)
        expected = runs_by_brute_force(words, config)
        assert [tuple(run.values()) for run in actual_runs] == expected, text
        assert corpus.split_words(collapsed_text) == collapse_word_runs(words, expected)
        assert dropped_count == len(words) - len(corpus.split_words(collapsed_text))


def nested_repeats(rng: random.Random, depth: int) -> str:
    if not depth:
        return rng.choice("abc")
    unit = "".join(
        nested_repeats(rng, rng.randrange(depth)) for _ in range(rng.randint(1, 3))
    )
    return (unit * 9)[rng.randrange(len(unit)) :][
        : rng.randint(len(unit), 7 * len(unit))
    ]


def test_suffix_array_is_sorted_and_indexes_repeated_block_occurrences():
    symbols = [
        *np.random.default_rng(0).integers(2, size=300).tolist(),
        *[0, 1] * 50,
        -1,
    ]
    suffixes, levels = build_suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for length, starts, ranges in levels:
        blocks = {
            start: symbols[start : start + length]
            for start in range(0, len(symbols), length)
        }
        occurrences = {
            start: [n for n in range(401) if symbols[n : n + length] == block]
            for start, block in blocks.items()
        }
        repeated = {
            start: positions
            for start, positions in occurrences.items()
            if len(positions) > 1
        }
        assert {
            start: sorted(suffixes[low:high])
            for start, low, high in zip(starts, *ranges)
        } == repeated


@pytest.mark.parametrize("size", [1, 32, 64, 777])
def test_range_successors_match_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(size, size=size)
    lower_bounds = rng.integers(3 * size, size=2000)
    ranges = np.sort(rng.integers(size + 1, size=(2, 2000)), axis=0)
    subarrays = [values[low:high] for low, high in ranges.T]
    expected = [
        subarray[subarray >= bound].min(initial=NOT_FOUND)
        for subarray, bound in zip(subarrays, lower_bounds)
    ]
    assert WaveletTree(values).successors(ranges, lower_bounds).tolist() == expected


@pytest.mark.parametrize(
    "config", [PeriodicRunConfig(), PeriodicRunConfig(min_words=1, min_repeats=3)]
)
def test_matches_brute_force_on_binary_sequences_and_nested_repeats(config):
    rng = random.Random(1)
    previous_word = "a"
    fibonacci_word = "ab"
    while len(fibonacci_word) < 1500:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    short = [
        letters for length in range(13) for letters in product("ab", repeat=length)
    ]
    padded = [
        ("a" * n + "b") * 4 + "a" * m for n in range(1, 40) for m in (0, n - 1, 2 * n)
    ]
    nested = [nested_repeats(rng, 4)[:3000] for _ in range(400)]
    texts = [*short, *padded, *(text[::-1] for text in padded), *nested, fibonacci_word]
    assert_matches_brute_force([" ".join(letters) for letters in texts], config)


def test_detects_runs_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr("sessionrank.llm.texts._SLICE_BYTES", 24)
    monkeypatch.setattr("sessionrank.llm.periodic_runs._BLOCKS_AT_ONCE", 50)
    rng = random.Random(2)
    for _ in range(40):
        text = "".join(
            word + rng.choice([" ", "\n\n", " \t"])
            for word in nested_repeats(rng, 4)[:600]
        )
        assert_matches_brute_force([text], PeriodicRunConfig())


def test_very_long_run_avoids_quadratic_time():
    unit = corpus.split_words(corpus.prose("unit", 30_001))
    runs, dropped_counts, _ = _collapse_texts(
        pa.array(["echo " * 300_000, " ".join(unit * 5)]), PeriodicRunConfig()
    )
    longest_runs = [
        tuple(max(text_runs, key=lambda run: run["length"]).values())
        for text_runs in runs.to_pylist()
    ]
    assert longest_runs == [(0, 300_000, 1), (0, 150_005, 30_001)]
    assert dropped_counts[0] == 299_999


def test_preserves_whitespace_outside_runs_and_compares_words_exactly(spark):
    texts = [
        " Go:\n\nha ha\tha ha ha ha ha\n\nend ",
        "ha Ha ha ha ha ha",
        "x y x y x y x",
    ]
    result = collapse_periodic_runs(corpus.frame(spark, enumerate(texts)))
    assert [row.text for row in sorted(result.collect())] == [
        " Go:\n\nha\n\nend ",
        *texts[1:],
    ]
    assert "Exchange" not in physical_plan(result)


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [*corpus.edge_case_rows(), *[(None, "😀 é " * 4, None, None)] * 2]
    result = collapse_periodic_runs(corpus.frame(spark, rows, clashing=True)).collect()
    expected = [(doc_id, (), 0, text or "") for doc_id, text, *_ in rows[:-2]] + [
        (None, ((0, 8, 2),), 6, "😀 é ")
    ] * 2
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.runs)), *row[2:]) for row in result
    ) == Counter(expected)
    assert collapse_periodic_runs(corpus.frame(spark, [])).collect() == []
    assert [
        row.text
        for row in collapse_periodic_runs(corpus.frame(spark, [(1, None)])).collect()
    ] == [""]


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="at least 3"):
        PeriodicRunConfig(min_repeats=2)
