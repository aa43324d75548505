"""Byte-pair encoding (BPE) and decoding using a contiguous array of merge ranks.

Each short word is stored as a row of token ids and a row of merge ranks, one per adjacent token pair.
Each step finds the minimum rank, merges that pair and recomputes the two neighbouring ranks.
The step is vectorised across all distinct words in a batch that have the same number of tokens.
"""

import heapq
import json
import os
from abc import ABC, abstractmethod
from collections import defaultdict
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from sessionrank.functions.arrow import list_lengths
from sessionrank.llm.texts import (
    WHITE_SPACE,
    binary_array,
    select_id_and_text,
    is_single_long_text,
    map_texts,
    lengths_to_offsets,
    iter_segments,
    concat_ranges,
    raw_bytes,
    slices,
)
from sessionrank.sources.filesystem import Location

# Rank scanning is quadratic in word length, so longer words use a heap, which produces the same merges.
_SHORT_WORD_BYTES = 96
_NO_MERGE = np.iinfo(np.int32).max
# Small enough for the rank arrays to fit in the CPU cache.
_MERGED_AT_ONCE_BYTES = 2**18
_IDS_SPELLED_AT_ONCE = 2**18
# Matches anything but printable Latin characters and line feeds, whose composition, lower-casing and
# classification are stable across Unicode versions.
_NOT_LATIN = r"[^\n\x{20}-\x{7E}\x{A1}-\x{24F}]"
# Bytes that byte-level vocabularies map to themselves; the rest map to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The byte-level pre-tokenization pattern, which tokenizer definitions leave implicit.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Normalizers used by end-of-word tokenizers: apply NFC, collapse whitespace, lower-case.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

RaggedArray = tuple[np.ndarray, np.ndarray]


def _byte_alphabet() -> list[str]:
    extra_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in _VISIBLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


class Merges:
    """Applies a vocabulary's BPE merge rules to the bytes of each word."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._inner_bytes = np.array(
            [vocab[char] for char in _byte_alphabet()], np.int32
        )
        self._last_bytes = np.array(
            [vocab[char + suffix] for char in _byte_alphabet()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in rules], np.int32
        )

    def encode(self, words: pa.Array) -> RaggedArray:
        """Encode non-empty ``words`` into a flat array of token ids and per-word offsets."""
        data, offsets = raw_bytes(words)
        tokens = self._inner_bytes[data]
        tokens[offsets[1:] - 1] = self._last_bytes[data[offsets[1:] - 1]]
        starts, lengths = offsets[:-1], np.diff(offsets)
        long_words = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        for batch in slices(offsets, _MERGED_AT_ONCE_BYTES):
            self._merge_short_words(tokens, starts[batch], lengths[batch])
        for word in long_words:
            ids = self._merge_long_word(
                tokens[offsets[word] : offsets[word + 1]].tolist()
            )
            tokens[starts[word] : starts[word] + len(ids)], lengths[word] = ids, len(
                ids
            )
        return tokens[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_short_words(
        self, flat_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Write each short word's merged ids to the start of its slice of ``flat_ids`` and update ``lengths``."""
        pending = defaultdict(list)
        for width in np.unique(
            lengths[(lengths > 1) & (lengths <= _SHORT_WORD_BYTES)]
        ).tolist():
            words = np.flatnonzero(lengths == width)
            tokens = flat_ids[starts[words, None] + np.arange(width)]
            pending[width].append(
                (words, tokens, self._ranks(tokens[:, :-1], tokens[:, 1:]))
            )
        while pending:
            width = max(pending)
            words, tokens, ranks = map(np.concatenate, zip(*pending.pop(width)))
            done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            (
                flat_ids[starts[words[done], None] + np.arange(width)],
                lengths[words[done]],
            ) = (tokens[done], width)
            if not done.all():
                pending[width - 1].append(
                    (
                        words[~done],
                        *self._delete_best_boundary(tokens[~done], ranks[~done]),
                    )
                )

    def _delete_best_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        height, width = ranks.shape
        rows = np.arange(height)
        best = ranks.argmin(axis=1)
        tokens[rows, best + 1] = self._merged[ranks[rows, best]]
        keep_mask = np.arange(width + 1) != best[:, None]
        tokens = tokens[keep_mask].reshape(height, width)
        ranks = ranks[keep_mask[:, :-1]].reshape(height, width - 1)
        rows = np.tile(rows, 2)
        columns = np.concatenate([best - 1, best])
        in_bounds = (columns >= 0) & (columns < width - 1)
        rows = rows[in_bounds]
        columns = columns[in_bounds]
        ranks[rows, columns] = self._ranks(
            tokens[rows, columns], tokens[rows, columns + 1]
        )
        return tokens, ranks

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        end = len(tokens)
        next_index = list(range(1, end + 1))
        prev_index = list(range(-1, end))

        def rank_at(left: int) -> int | None:
            if left < 0 or tokens[left] < 0 or next_index[left] == end:
                return None
            return self._rank_of_pair.get(tokens[left] << 32 | tokens[next_index[left]])

        heap = sorted(
            (rank, left) for left in range(end) if (rank := rank_at(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) != rank:
                continue
            right = next_index[left]
            tokens[left], tokens[right] = int(self._merged[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for neighbour in (prev_index[left], left):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token >= 0]


class Tokenizer(ABC):
    """A BPE tokenizer defined by a ``tokenizers`` JSON file.

    Produces the same ids as that library, without adding special tokens, truncating or padding. Special tokens
    in the input are recognised. The library is only used for its Unicode tables, to split non-Latin words.
    """

    def __init__(self, definition: dict, word_pattern: str, token_separator: bytes):
        self._word = regex.compile(word_pattern)
        self._between_tokens = token_separator
        self._merges = Merges(definition["model"])
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        names = sorted(self._special, key=len, reverse=True)
        self._special_pattern = (
            "|".join(regex.escape(name, special_only=True) for name in names)
            or r"[^\s\S]"
        )
        by_id = {
            token_id: token
            for token, token_id in (
                definition["model"]["vocab"] | self._special
            ).items()
        }
        token_bytes = [
            self._spelling(by_id[i]) if i in by_id else None
            for i in range(max(by_id) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._splitter_json = json.dumps(
            definition
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    @staticmethod
    def of(definition: dict) -> "Tokenizer":
        """Build a tokenizer from a definition. Raise ``ValueError`` if its encoding cannot be reproduced exactly."""
        model = definition["model"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ]
        for tokenizer_cls in (_EndOfWordTokenizer, _LosslessTokenizer):
            if (
                "merges" in model
                and not any(options)
                and tokenizer_cls.supports(definition)
            ):
                return tokenizer_cls(definition)
        raise ValueError(
            "only plain byte-level tokenizers, and lower-casing ones that drop white space, are supported"
        )

    @staticmethod
    def load(spark: SparkSession, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = (
            Location(
                spark,
                folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}",
            )
            / name
        )
        return Tokenizer.of(
            json.loads(spark.read.text(path.literal, wholetext=True).first().value)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts into a flat array of token ids and per-text offsets."""
        if not is_single_long_text(texts):
            return self._encode_texts(texts)
        packed = bytearray()
        for segment in iter_segments(
            memoryview(raw_bytes(texts)[0]), _MERGED_AT_ONCE_BYTES, self._chunk_end()
        ):
            packed += self._encode_texts(pa.array([segment]).view(pa.string()))[0].data
        return np.frombuffer(packed, np.int32), np.array([0, len(packed) // 4])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to the same text as ``tokenizers``. Out-of-vocabulary ids are an error."""
        if len(offsets) != 2:
            return self._as_texts(self._spell(ids, offsets))
        ids = ids[offsets[0] : offsets[1]]
        buffer = bytearray()
        for start in range(0, len(ids), _IDS_SPELLED_AT_ONCE):
            batch = ids[start : start + _IDS_SPELLED_AT_ONCE]
            buffer += (self._between_tokens if start else b"") + self._spell(
                batch, np.array([0, len(batch)])
            )[0].as_py()
        return self._as_texts(
            binary_array(np.frombuffer(buffer, np.uint8), np.array([0, len(buffer)]))
        )

    def _encode_texts(self, texts: pa.Array) -> RaggedArray:
        chunks_per_text = self._chunks(texts)
        chunks = chunks_per_text.flatten()
        encoded_batches = [pa.array([], pa.large_list(pa.int32()))]
        for batch in slices(raw_bytes(chunks)[1]):
            distinct = pc.dictionary_encode(chunks[batch])
            ids, offsets = self._encode_chunks(distinct.dictionary)
            encoded_batches.append(
                pa.LargeListArray.from_arrays(offsets, ids).take(distinct.indices)
            )
        encoded = pa.concat_arrays(encoded_batches)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[
                lengths_to_offsets(list_lengths(chunks_per_text))
            ],
        )

    def _spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        token_bytes = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        return pc.binary_join(
            token_bytes, pa.scalar(self._between_tokens, pa.large_binary())
        )

    @abstractmethod
    def _chunk_end(self) -> bytes:
        """Return a bytes regex whose matches always end at a ``_chunks`` boundary."""

    @abstractmethod
    def _chunks(self, texts: pa.Array) -> pa.Array:
        """Split each text into a list of short chunks that can be tokenized independently."""

    @abstractmethod
    def _latin_words(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk that contains no special tokens or non-Latin characters."""

    @abstractmethod
    def _spelling(self, token: str) -> bytes:
        """Return the bytes that a vocabulary token decodes to."""

    @abstractmethod
    def _as_texts(self, text_bytes: pa.Array) -> pa.Array:
        """Convert the joined token bytes of each id sequence to a string."""

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        slow_path_mask = pc.match_substring_regex(
            chunks, f"{_NOT_LATIN}|{self._special_pattern}"
        ).to_pylist()
        texts = chunks.to_pylist()
        word_lists = [
            self._words(text) if slow else self._latin_words(text)
            for text, slow in zip(texts, slow_path_mask)
        ]
        word_lists = pa.array(word_lists, pa.list_(pa.large_string()))
        words = pc.dictionary_encode(word_lists.flatten())
        ids, offsets = self._merges.encode(words.dictionary)
        lengths = np.diff(offsets)
        special_words = pa.array(
            [f" {name}" for name in self._special], pa.large_string()
        )
        for word, token_id in zip(
            pc.index_in(special_words, words.dictionary).to_pylist(),
            self._special.values(),
        ):
            if word is not None:
                ids[offsets[word]], lengths[word] = token_id, 1
        indices = words.indices.to_numpy()
        return (
            ids[concat_ranges(offsets[indices], lengths[indices])],
            lengths_to_offsets(lengths[indices])[
                lengths_to_offsets(list_lengths(word_lists))
            ],
        )

    @cached_property
    def _splitter(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._splitter_json)

    def _words(self, chunk: str) -> list[str]:
        """Pre-tokenize any chunk. Special tokens get a leading space to distinguish them from identical words."""
        words, normalizer = [], self._splitter.normalizer
        for index, segment in enumerate(
            regex.split(f"({self._special_pattern})", chunk)
        ):
            if index % 2:
                words.append(f" {segment}")
            else:
                text = normalizer.normalize_str(segment) if normalizer else segment
                words += [
                    text[start:end]
                    for _, (
                        start,
                        end,
                    ) in self._splitter.pre_tokenizer.pre_tokenize_str(text)
                ]
        return words


class _EndOfWordTokenizer(Tokenizer):
    """Tokenizer that lower-cases, drops whitespace and adds end-of-word suffixes. Decoding joins tokens with spaces."""

    def __init__(self, definition: dict):
        super().__init__(
            definition,
            definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            b" ",
        )

    @staticmethod
    def supports(definition: dict) -> bool:
        steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            (definition["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
            and not (
                steps[1]["use_regex"]
                or steps[1]["add_prefix_space"]
                or definition["decoder"]
            )
            and not any(token["normalized"] for token in definition["added_tokens"])
            and " "
            not in "".join(regex.findall(steps[0]["pattern"]["Regex"], "a  b 1 ."))
        )

    def _chunk_end(self) -> bytes:
        return WHITE_SPACE

    def _chunks(self, texts: pa.Array) -> pa.Array:
        return pc.ascii_split_whitespace(texts)

    def _latin_words(self, chunk: str) -> list[str]:
        return self._word.findall(chunk.lower())

    def _spelling(self, token: str) -> bytes:
        return token.encode()

    def _as_texts(self, text_bytes: pa.Array) -> pa.Array:
        return text_bytes.view(pa.large_string())


class _LosslessTokenizer(Tokenizer):
    """Byte-level tokenizer that round-trips text exactly. Incomplete UTF-8 sequences decode to U+FFFD."""

    def __init__(self, definition: dict):
        self._byte_of_letter = {
            char: byte for byte, char in enumerate(_byte_alphabet())
        }
        super().__init__(definition, _BYTE_LEVEL_WORD, b"")

    @staticmethod
    def supports(definition: dict) -> bool:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        decoder = definition["decoder"] or {}
        return (
            pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
            and not any(" " in token["content"] for token in definition["added_tokens"])
        )

    def _word_openers(self) -> list[int]:
        # Exclude the first byte of each special token: a space before one belongs to the preceding whitespace.
        return sorted(
            set(range(0x21, 0x7F)) - {name.encode()[0] for name in self._special}
        )

    def _chunk_end(self) -> bytes:
        return b"(?= [%b])" % b"".join(
            rb"\x%02x" % byte for byte in self._word_openers()
        )

    def _chunks(self, texts: pa.Array) -> pa.Array:
        """Split before each space followed by a visible ASCII character, which is always a word boundary."""
        data, offsets = raw_bytes(texts)
        is_word_start = np.isin(np.arange(256), self._word_openers())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & is_word_start[data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).view(pa.large_string())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(chunk_offsets, offsets), chunks
        )

    def _latin_words(self, chunk: str) -> list[str]:
        return self._word.findall(chunk)

    def _spelling(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self._special
            else bytes(map(self._byte_of_letter.get, token))
        )

    def _as_texts(self, text_bytes: pa.Array) -> pa.Array:
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.large_string(),
        )


def _pack(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets)


def _unpack(packed: pa.Array) -> RaggedArray:
    data, offsets = raw_bytes(packed)
    return data.view("<u4"), offsets // 4


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text independently, without a shuffle. Null or empty text produces no tokens.

    Null ids and duplicate rows are preserved, other columns are not read, and empty input returns no rows.
    Texts over a megabyte are encoded and decoded in segments, so memory use stays close to the output size.

    Returns:
        ``doc_id``, ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers to match
        the training shard format. ``with_decoded`` adds the output of ``decode``, computed in the same pass.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        packed = _pack(ids, offsets)
        return [
            np.diff(offsets),
            packed,
            *([tokenizer.decode(*_unpack(packed))] if with_decoded else []),
        ]

    output_schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(select_id_and_text(docs), "text", encode_batch, output_schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning ``doc_id`` and ``decoded`` (empty for null input)."""
    packed = encoded.select(
        "doc_id", coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return map_texts(
        packed,
        "token_ids",
        lambda ids: [tokenizer.decode(*_unpack(ids))],
        "decoded string",
    )
