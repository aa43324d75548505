"""Small test tables. All data is synthetic, including the deliberately malformed lines and lists."""

import csv
import io
import os
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sessionrank import schemas
from sessionrank.schemas import CLICKOUT, EVENT_KEY, FACET_ACTIONS

IMAGE = FACET_ACTIONS["img"]
START_TIMESTAMP = 1_709_596_800
QUOTING_STYLES = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)

SCHEMAS = {
    "train_log": schemas.EVENTS,
    "test_log": schemas.EVENTS,
    "item_metadata": schemas.ITEMS,
    "model_outputs": schemas.MODEL_OUTPUTS,
    "event_csv_lines": schemas.DELIVERED_LINES,
    "item_csv_lines": schemas.DELIVERED_LINES,
}

Rows = Sequence[dict]

# The last two sort differently by code point than by UTF-16 code unit.
_PROPERTIES = [
    "Pool",
    "pool",
    "Pool ",
    " Bar",
    "Cots, Free",
    '55" TV',
    "Net 2.5",
    "a`b",
    "back\\",
    "É",
    "～",
    "😀",
]
_CITIES = [
    "Graz, Austria",
    "graz, austria",
    "Graz, Austria ",
    "Zone 1",
    "Zone ",
    "😀 Bay",
    "～ Bay",
]
_FREE_TEXT = ["undefined", " 12", "12\n", "١٢", "", 'say "hi", \\', "007", "NA", "12.5"]
_OTHER_ACTIONS = [
    "search for item",
    "search for poi",
    "filter selection",
    "change of sort order",
]
_KNOWN_ITEMS = [7, 4711, 6_000_000_001, *range(100, 140)]
_SHOWN_ITEMS = [*map(str, _KNOWN_ITEMS[:18]), "007", "999", "undefined"]
_EDGE_CASE_SCORES = [
    "0.1 0.2 -0.3",
    "1e-30 2e-30 -3e-30",
    "0.1 -0.1 4.9e-30",
    "4.9e-30 1e-31 0",
    "-0 0 0.0",
    "-1 -2 0.5",
    "+.5 1. 2E+1",
    "  0.1   0.1 0.05 ",
    "0.0004 0.0003 0.0003",
    "nan 1 2",
    "inf 1 2",
    "1e400 1 2",
    "1d 0x1 2",
    "1 - e",
    "1\t 2 3",
    "1 2",
    " ",
    None,
]


def event(
    session: str,
    step: int,
    action: str = CLICKOUT,
    reference: str | None = None,
    **fields: object,
) -> dict:
    """Build an event log row, using defaults for unspecified fields."""
    defaults = dict.fromkeys(schemas.EVENTS.names)
    defaults |= {
        "user_id": "u",
        "timestamp": START_TIMESTAMP + step,
        "platform": "AT",
        "city": "Graz, Austria",
        "device": "mobile",
    }
    return (
        defaults
        | {
            "session_id": session,
            "step": step,
            "action_type": action,
            "reference": reference,
        }
        | fields
    )


def prediction(
    file_name: str, session: str, items: str | None, scores: str | None, **key: object
) -> dict:
    """Build a model output row, by default for the clickout at step 1 of a session."""
    key = {
        "user_id": "u",
        "session_id": session,
        "timestamp": START_TIMESTAMP + 1,
        "step": 1,
    } | key
    return {
        "file_name": file_name,
        **key,
        "item_recommendations": items,
        "item_probs": scores,
    }


def items(properties: Mapping[int, str | None]) -> list[dict]:
    """Build item catalogue rows."""
    return [
        {"item_id": item_id, "properties": text} for item_id, text in properties.items()
    ]


def lines(file_name: str, texts: Sequence[str]) -> list[dict]:
    """Build one row per line of a raw input file."""
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": text}
        for line_no, text in enumerate(texts, 1)
    ]


def csv_line(values: Sequence[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def as_table(name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def as_frame(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(as_table(name, rows))


def write_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all tables to a folder as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(as_table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_ordered_files(folder: Path, name: str, batches: Sequence[Rows]) -> None:
    """Write a table as one file per batch, with increasing modification times so a stream reads them in order."""
    (folder / f"{name}.parquet").mkdir()
    for index, rows in enumerate(batches):
        path = folder / f"{name}.parquet" / f"{index}.parquet"
        pq.write_table(as_table(name, rows), path)
        os.utime(path, (START_TIMESTAMP + index, START_TIMESTAMP + index))


def _edge_case_event(
    rng: random.Random, session: str, step: int, start_time: int, hide: float
) -> dict:
    fields = {
        "user_id": rng.choice(["u", "u", "u", "app_u"]),
        "timestamp": start_time + 900 * step + rng.randrange(-2000, 2000) * (step > 1),
        "platform": rng.choice(["AT", "NA"]),
        "city": rng.choice(_CITIES),
        "device": rng.choice(["mobile", "desktop"]),
        "current_filters": rng.choice([None, None, "", 'Cots, Free|55" TV']),
    }
    reference = rng.choice(
        ["4711", "4711", *rng.sample(_SHOWN_ITEMS, 5), rng.choice([None, *_FREE_TEXT])]
    )
    if rng.random() < 0.6:
        return event(
            session,
            step,
            rng.choice([*FACET_ACTIONS.values(), *_OTHER_ACTIONS]),
            reference,
            **fields,
        )
    impressions = rng.choices(
        [*_SHOWN_ITEMS, "4711", ""], k=rng.choice([1, 3, 5, 8, 30])
    )
    prices = [
        rng.choice(
            [str(rng.randrange(20, 60))] * 9
            + ["", "0", "-5", "999999999", "1234567890"]
        )
        for _ in impressions
    ]
    fields["impressions"] = rng.choice(["|".join(impressions)] * 20 + [None, "", "|"])
    fields["prices"] = rng.choice(
        ["|".join(prices)] * 9 + ["|".join(prices[:-1]), "|".join(prices * 2), None]
    )
    reference = (
        None
        if rng.random() < hide
        else rng.choice([reference, *rng.choices(impressions, k=3)])
    )
    return event(
        session, step, rng.choice([CLICKOUT] * 15 + [IMAGE]), reference, **fields
    )


def _edge_case_log(
    rng: random.Random, prefix: str, num_sessions: int, hide: float
) -> list[dict]:
    """Generate short sessions and a long one, with missing and duplicate steps, tied start times and a heavily duplicated row."""
    events = {}
    for index in range(num_sessions):
        session = f"{prefix}{index}" if index % 9 else f"both_{index}"
        start_time = (
            START_TIMESTAMP + 20_000 * rng.randrange(12)
            if index
            else START_TIMESTAMP + 20_000 * 11
        )
        length = rng.randrange(1, 9) if index else 2 * num_sessions
        for step in [
            *range(1, length + 1),
            *rng.choices(range(1, length + 1), k=length // 3),
        ]:
            if rng.random() > 0.05 or not index:
                row = _edge_case_event(rng, session, step, start_time, hide)
                events[tuple(row[name] for name in EVENT_KEY)] = row
    rows = list(events.values())
    rows += (
        rng.sample(rows, 20) + [next(row for row in rows if row["impressions"])] * 40
    )
    return rng.sample(rows, len(rows))


def _edge_case_predictions(rng: random.Random, clickouts: Rows) -> list[dict]:
    coverage = {
        "Short list [2].csv": 0.5,
        "_a/b%20.csv": 0.3,
        "broad.csv": 0.8,
        "ensemble.csv": 0.2,
        "late": 0.4,
    }
    rows = [prediction("draft.csv", "nobody", "1 2", None)]
    for clickout in clickouts:
        key = {name: clickout[name] for name in EVENT_KEY}
        item_ids = [*filter(None, (clickout["impressions"] or "").split("|"))][
            :6
        ] + rng.sample(_SHOWN_ITEMS, 3)
        for file_name in [
            name for name, fraction in coverage.items() if rng.random() < fraction
        ]:
            valid = (
                " ".join(item_ids),
                " ".join(str(rng.randrange(-1, 7) / 20) for _ in item_ids),
            )
            edge_case = (
                rng.choice(["  ".join(item_ids[:3]) + " "] * 9 + [None]),
                rng.choice(_EDGE_CASE_SCORES),
            )
            zero_sum = [
                (item_ids[0], "0.1"),
                (item_ids[1], "0.2"),
                (item_ids[2], "-0.3"),
            ]
            outputs = rng.choice(
                [[valid]] * 12
                + [[edge_case]] * 5
                + [[valid, edge_case], [valid] * 9, zero_sum]
            )
            rows += [prediction(file_name, "", *output, **key) for output in outputs]
    return rng.sample(rows, len(rows))


def _edge_case_event_lines(rng: random.Random, events: Rows) -> list[dict]:
    header = ",".join(schemas.EVENTS.names)
    overrides = [{}] * 8 + [
        {"device": "tablet"},
        {"reference": None},
        {"action_type": IMAGE},
        {"user_id": "#1"},
    ]
    overrides += [
        {"user_id": ""},
        {"step": "0"},
        {"step": "3.0"},
        {"step": "02"},
        {"timestamp": "1709596800000"},
    ]
    corruptions = [lambda text: text] * 15 + [
        lambda text: text[:30],
        lambda text: f"{text},x",
        lambda text: f'x"{text}',
    ]
    rows = []
    for file_name in ("a.csv", "b.csv", "B.csv"):
        records = [
            list((row | rng.choice(overrides)).values())
            for row in rng.choices(events, k=60)
        ]
        texts = [
            rng.choice(corruptions)(csv_line(record, rng.choice(QUOTING_STYLES)))
            for record in records
        ]
        rows += lines(
            file_name, [header, *texts[:30], "", header, " ", "," * 11, *texts[30:]]
        )
    return rng.sample(rows, len(rows))


def edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate all six tables, with every kind of data quality issue and a hot key in each."""
    rng = random.Random(seed)
    train = _edge_case_log(rng, "s", 70, hide=0.05)
    test = _edge_case_log(rng, "t", 40, hide=0.5)
    catalogue = {
        item: "|".join(rng.choices([*_PROPERTIES, ""], k=rng.randrange(1, 16)))
        for item in _KNOWN_ITEMS
    }
    catalogue |= {100: None, 101: "", **dict.fromkeys(range(112, 127), "Pool|É|Pool")}
    catalogue |= {130 + offset: "|".join(_PROPERTIES[offset:]) for offset in range(5)}
    item_lines = [
        '7,"Pool|New, too"',
        "0007,É",
        "112,É|Pool",
        "100,",
        '101,""',
        "5000,New",
        '102,"open',
        "H1,a",
        ",a",
    ]
    item_lines += [
        "103,a,b",
        "",
        "item_id,properties",
        '104,"55"" TV"',
        "1" * 19 + ",a",
        '105,55" TV',
        "106",
    ]
    return {
        "train_log": train,
        "test_log": test,
        "item_metadata": items(catalogue),
        "model_outputs": _edge_case_predictions(
            rng, [row for row in train + test if row["action_type"] == CLICKOUT]
        ),
        "event_csv_lines": _edge_case_event_lines(rng, test[:30] + train[:20]),
        "item_csv_lines": lines("a.csv", item_lines)
        + lines("b.csv", ["5000,Pool", "4711,"]),
    }
