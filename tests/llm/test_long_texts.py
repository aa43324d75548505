"""Tests that processing long texts in slices preserves results and limits memory usage. All texts are synthetic."""

import json
import os
import random
import sys
from concurrent.futures import ProcessPoolExecutor
from functools import cache
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sessionrank.llm import (
    bpe,
    periodic_runs,
    simhash,
    substring_dedup,
    text_statistics,
    texts,
)
from tests.llm import corpus

SPANS = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    " \n",
    "\t",
    "a",
    "b",
    "A1",
    "é",
    "漢",
    "'s",
    "#",
    "<",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> bpe.Tokenizer:
    return bpe.Tokenizer.of(
        json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text())
    )


def round_trip(text: pa.Array, name: str = "word_bpe_49k.json") -> list:
    encoded = tokenizer(name).encode(text)
    return [*encoded, tokenizer(name).decode(*encoded)]


def lossless_round_trip(text: pa.Array) -> list:
    return round_trip(text, "byte_bpe_50k.json")


def counts(text: pa.Array) -> list:
    return list(text_statistics.compute_text_counts(text).values())


def fingerprint(text: pa.Array) -> list:
    return [simhash._compute_fingerprints(text, simhash.SimHashConfig())]


def without_every_other_chunk(text: pa.Array) -> list:
    chunks = substring_dedup._chunks(text, substring_dedup.ChunkingConfig())
    spans = pa.StructArray.from_arrays(
        list(chunks[1:3, ::2].astype(np.int32)), ["start", "stop"]
    )
    return [
        chunks,
        *substring_dedup._remove_long_runs(
            text, pa.ListArray.from_arrays([0, len(spans)], spans, SPANS), 1
        ),
    ]


def collapsed(text: pa.Array) -> list:
    return periodic_runs._collapse_texts(
        text, periodic_runs.PeriodicRunConfig(min_words=1, min_repeats=3)
    )


def edge_case_texts() -> list[str]:
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30, 900))) for _ in range(25)
    ]
    prose = corpus.prose(1, 300)
    whitespace = " \n" * 100
    return [
        *random_texts,
        prose,
        f"{prose}\n" * 3,
        whitespace,
        f"{whitespace}one two{whitespace}",
        "echo " * 200,
        "x" * 300,
    ]


@pytest.mark.parametrize("size", [16, 150])
@pytest.mark.parametrize(
    "kernel",
    [round_trip, lossless_round_trip, counts, without_every_other_chunk, collapsed],
)
def test_sliced_results_match_unsliced_results(monkeypatch, kernel, size):
    def run_kernel() -> list:
        return [
            [output.tolist() for output in kernel(pa.array(["before", text])[1:])]
            for text in edge_case_texts()
        ]

    expected = run_kernel()
    monkeypatch.setattr(texts, "_SLICE_BYTES", size)
    monkeypatch.setattr(text_statistics, "_WINDOWS_SORTED_AT_ONCE", size)
    monkeypatch.setattr(bpe, "_MERGED_AT_ONCE_BYTES", size)
    monkeypatch.setattr(bpe, "_IDS_SPELLED_AT_ONCE", size)
    monkeypatch.setattr(periodic_runs, "_BLOCKS_AT_ONCE", size)
    assert run_kernel() == expected


def megabytes_added(kernel) -> float:
    """Return this process's peak RSS above its baseline, in MB, after running ``kernel`` on a 25 MB text."""

    def read_memory_mb(field: str) -> float:
        return (
            int(Path("/proc/self/status").read_text().partition(field)[2].split()[0])
            / 1024
        )

    kernel(pa.array([corpus.prose(0, 1000)]))
    vocabulary = corpus.prose(0, 100_000).split(" ")
    rng = random.Random(0)
    content = bytearray()
    while len(content) < 25 * 2**20:
        content += " ".join(rng.choices(vocabulary, k=10_000)).encode()
    text = texts.binary_array(
        np.frombuffer(content, np.uint8), np.array([0, len(content)])
    ).view(pa.large_string())
    baseline_mb = read_memory_mb("VmRSS:")
    kernel(text)
    return read_memory_mb("VmHWM:") - baseline_mb


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the process's memory from /proc"
)
@pytest.mark.parametrize(
    "kernel", [round_trip, counts, fingerprint, without_every_other_chunk]
)
def test_memory_overhead_is_under_150_mb_for_25_mb_text(kernel, record_property):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        overhead_mb = pool.submit(megabytes_added, kernel).result()
    record_property("megabytes", round(overhead_mb))
    assert overhead_mb < 150


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the process's memory from /proc"
)
def test_periodic_run_index_memory_overhead_is_under_300_mb_for_25_mb_text(
    record_property,
):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        overhead_mb = pool.submit(megabytes_added, collapsed).result()
    record_property("megabytes", round(overhead_mb))
    assert overhead_mb < 300
