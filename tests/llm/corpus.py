"""Small test corpora. All text, credentials and corrupted data are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ke lo mi nu ra se ti vo wu ché ñor".split()
FUNCTION_WORDS = "the of and a to in is".split()
# Names that collide with the operators' intermediate or output columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "file row block mask _salt _metadata digest anchor fingerprint root kept keep_id score predicted start stop end "
    "spans epoch leaf tokens n_tokens n_words quality stratum owner serial words features first last a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: object, num_words: int) -> str:
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng, words = random.Random(str(seed)), []
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 6, 2])[0])
    return "".join(words).rstrip(" ,.\n") + "."


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text corrupted by pipe separators, hash symbols or word repetition, depending on the seed."""
    words = split_words(prose(seed, num_words))
    return [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(words[:1] * num_words),
    ][seed % 3]


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows covering nulls, empty and very long text, ties and duplicates."""
    return [
        (1, None, "en", "src1"),
        (2, "", None, "src1"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (None, prose("no id", 80), "en", "src1"),
        (None, None, None, None),
        (4, prose("repeated", 90), "de", "src2"),
        (4, prose("repeated", 90), "de", "src2"),
        (5, prose("one id", 70), "en", "src12"),
        (5, prose("two texts", 70), "en", "src12"),
        (6, prose("long", 200_000), "en", "src1"),
        (7, "ab" * 20_000, "fr", "src17"),
        (8, "ÉCOLE İΣ ǅ x 😀 漢字 é \x00\x1c\x85 <|endoftext|>It's", "fr", "src17"),
        (-9, "one", "es", "src3"),
        (2**62, "ONE", "es", "src3"),
    ]


def table(rows: Iterable[Sequence], clashing: bool = False) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    padded_rows = [(*row, "en", "src1")[:4] if len(row) == 2 else row for row in rows]
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in padded_rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array([name] * len(padded_rows), pa.string())
        for name in CLASHING_COLUMNS
        if clashing
    }
    return pa.table(columns | extra_columns)


def frame(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    return spark.createDataFrame(table(rows, clashing))


def label_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_folder(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
