"""Tests that chunking is content-defined and that deduplication removes all long repeats and nothing else."""

from collections import Counter

import pyarrow as pa

from sessionrank.llm import queries
from sessionrank.llm.substring_dedup import (
    _GEAR_TABLE,
    ChunkingConfig,
    chunk_bounds,
    remove_repeated_passages,
)
from sessionrank.llm.texts import Words
from tests.llm import corpus


def get_chunk_bounds(*texts: str) -> list[int]:
    return chunk_bounds(Words(pa.array(texts)), 12).tolist()


def test_chunk_bounds_match_bytewise_gear_hash_regardless_of_preceding_texts():
    text = corpus.prose(1, 400)
    rolling_hash = 0
    hashes = []
    for word in corpus.split_words(text):
        for byte in f"{word} ".encode():
            rolling_hash = (2 * rolling_hash + int(_GEAR_TABLE[byte])) % 2**16
        hashes.append(rolling_hash)
    bounds = {
        min(range(start, start + 12), key=hashes.__getitem__) + 1
        for start in range(400 - 11)
    }
    assert get_chunk_bounds(text) == sorted({0, 400} | bounds)
    assert get_chunk_bounds("three other words", "", text) == [
        0,
        *(3 + bound for bound in get_chunk_bounds(text)),
    ]


def test_insertion_changes_only_nearby_chunk_bounds():
    words = corpus.split_words(corpus.prose(2, 600))
    before = get_chunk_bounds(" ".join(words))
    after = get_chunk_bounds(" ".join([*words[:300], "inserted", *words[300:]]))
    assert all(
        abs(bound - 300) < 20
        for bound in set(before) ^ {bound - (bound > 300) for bound in after}
    )


def test_duplicate_passages_are_removed_from_all_but_first_document(strained_spark):
    assert ChunkingConfig().guaranteed_words == 50
    passages = [corpus.prose(f"p{n}", 50) for n in range(100)]
    rows = [
        (
            n,
            f"{corpus.prose(n, n % 37 + 1)} {passages[n % 100]}\n{corpus.prose(-n, 30)}",
        )
        for n in range(300)
    ]
    rows += [
        (n, f"{corpus.prose(n, 200)} {corpus.prose('footer', 15)}")
        for n in range(300, 350)
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            corpus.frame(strained_spark, rows[::-1])
        ).collect()
    }
    for doc_id, text in rows:
        row, words = result[doc_id], corpus.split_words(text)
        if 100 <= doc_id < 300:
            ((start, stop),) = row.removed_spans
            assert 20 <= stop - start == row.removed_words <= 51
            assert corpus.split_words(row.text) == words[:start] + words[stop:]
        else:
            assert (row.text, row.removed_words, row.removed_spans) == (text, 0, [])


def test_query_removes_duplicates_found_by_brute_force_and_nothing_else(
    spark, small_dir
):
    result = {
        row.doc_id: row
        for row in queries.deduplicated_texts(spark, small_dir).collect()
    }
    seen = set()
    for doc_id, text in sorted(
        corpus.read_rows(small_dir, "documents", "doc_id", "text")
    ):
        words, duplicate_starts = corpus.split_words(text), {4: set(), 50: set()}
        for start in range(len(words)):
            for length, starts in duplicate_starts.items():
                window = (length, hash(tuple(words[start : start + length])))
                starts.update(
                    [start]
                    if window in seen and (start + 50 <= len(words) or length == 4)
                    else []
                )
                seen.add(window)
        removed = {
            index
            for start, stop in result.pop(doc_id).removed_spans
            for index in range(start, stop)
        }
        assert removed <= {
            start + offset for start in duplicate_starts[4] for offset in range(4)
        }
        assert all(
            len(removed.intersection(range(start, start + 50))) >= 20
            for start in duplicate_starts[50]
        )
    assert not result


def test_handles_edge_case_rows(spark):
    rows = corpus.edge_case_rows()
    result = remove_repeated_passages(
        corpus.frame(spark, [*rows, (10, "echo " * 500)], clashing=True)
    ).collect()
    expected = Counter({(doc_id, text or "") for doc_id, text, _, _ in rows}) + Counter(
        [(4, "")]
    )
    assert Counter(row[:2] for row in result if row.doc_id != 10) == expected
    assert [
        row.removed_words > 470 and row.text.startswith("echo")
        for row in result
        if row.doc_id == 10
    ] == [True]


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.deduplicated_texts(spark, empty_corpus_dir).collect() == []
