"""Tests that the rank-array BPE tokenizer encodes and decodes identically to the tokenizers library."""

import hashlib
import json
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionrank.llm import bpe, queries
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm import corpus

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / queries.TOKENIZER_FILE).read_text()
OURS = bpe.Tokenizer.of(json.loads(TOKENIZER_JSON))
LIBRARY = tokenizers.Tokenizer.from_str(TOKENIZER_JSON)
BYTE_LEVEL_TOKENIZER_JSON = (TOKENIZER_DIR / "byte_bpe_50k.json").read_text()
LOSSLESS = bpe.Tokenizer.of(json.loads(BYTE_LEVEL_TOKENIZER_JSON))
LOSSLESS_LIBRARY = tokenizers.Tokenizer.from_str(BYTE_LEVEL_TOKENIZER_JSON)
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "aa",
    "Σ",
    "İ",
    "́",
    "1",
    "!",
]


def assert_matches_reference_tokenizer(texts: list[str]) -> None:
    for tokenizer, reference in [(OURS, LIBRARY), (LOSSLESS, LOSSLESS_LIBRARY)]:
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected
        assert tokenizer.decode(ids, offsets).to_pylist() == reference.decode_batch(
            expected, skip_special_tokens=False
        )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_matches_reference_on_arbitrary_texts(texts):
    assert_matches_reference_tokenizer(texts)


def test_matches_reference_on_code_points_below_cjk_ideographs():
    assert_matches_reference_tokenizer(
        [
            f"a{chr(code_point)}b 1{chr(code_point)}! {chr(code_point) * 2}"
            for code_point in range(0x3100)
        ]
    )


def test_matches_reference_on_whitespace_word_and_special_token_combinations():
    fragments = ["", " ", "\n", "\xa0", "a", "é", "'s", "<", "<|endoftext|>"]
    assert_matches_reference_tokenizer(
        ["".join(combination) for combination in product(fragments, repeat=4)]
    )


def test_byte_level_round_trip_is_lossless(spark, corpus_dir, corpus_rows):
    encoded = bpe.encode(queries.read_table(spark, corpus_dir, "documents"), LOSSLESS)
    decoded = Counter(map(tuple, bpe.decode(encoded, LOSSLESS).collect()))
    assert decoded == Counter((doc_id, text or "") for doc_id, text, *_ in corpus_rows)


def test_decoding_truncated_multibyte_character_matches_reference():
    ids = LOSSLESS_LIBRARY.encode("a😀").ids[:-1]
    assert LOSSLESS.decode(np.array(ids), np.array([0, len(ids)])).to_pylist() == [
        LOSSLESS_LIBRARY.decode(ids)
    ]


def test_matches_reference_around_short_word_limit_and_on_tied_ranks():
    rng = random.Random(1)
    words = [
        "".join(rng.choices("theinrasé", k=length))
        for length in [*range(80, 110), 5000]
    ]
    assert_matches_reference_tokenizer(
        words + [char * length for char in "a!" for length in range(1, 130)]
    )


def test_token_round_trip_digests_match_reference(spark, corpus_dir, corpus_rows):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            LIBRARY.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = Counter(map(tuple, queries.token_round_trip(spark, corpus_dir).collect()))
    assert actual == Counter(build_expected_row(*row[:2]) for row in corpus_rows)


def test_decodes_token_ids_without_shuffle(spark):
    encoded = bpe.encode(corpus.frame(spark, [(1, "Hello,  WORLD"), (2, None)]), OURS)
    decoded = bpe.decode(
        encoded.unionByName(spark.sql("SELECT 3L AS doc_id"), allowMissingColumns=True),
        OURS,
    )
    assert collect_sorted_rows(decoded) == [
        (1, "hello</w> ,</w> world</w>"),
        (2, ""),
        (3, ""),
    ]
    assert "Exchange" not in physical_plan(decoded)


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.token_round_trip(spark, empty_corpus_dir).collect() == []


def test_rejects_unsupported_tokenizer_config():
    with pytest.raises(ValueError, match="supported"):
        bpe.Tokenizer.of(
            json.loads(BYTE_LEVEL_TOKENIZER_JSON) | {"normalizer": {"type": "NFKC"}}
        )
