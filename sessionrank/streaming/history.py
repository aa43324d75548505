"""Stream history, stored in time order so that each micro-batch reads only the rows it can affect.

``extend`` appends a micro-batch and returns the affected rows before and after the append. The former is
``None`` if there is no prior history. The delta between results on the two is the batch's full effect.
"""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionrank.functions.frames import union_non_null
from sessionrank.operators.skew import lookup
from sessionrank.operators.windows import top_n_per_group
from sessionrank.schemas import EVENT_KEY, SESSION_KEY, SESSION_ORDER
from sessionrank.sources.incremental import AppendTable
from sessionrank.sources.scratch import materialize
from sessionrank.sources.workspace import Workspace

BeforeAndAfter = tuple[DataFrame | None, DataFrame]

_TAIL_SCHEMA = "step int, timestamp long, user_id string, event string, first_timestamp long, last_timestamp long"
_TIME_RANGE_COLUMNS = ("first_timestamp", "last_timestamp")


class QueryHistory:
    """History for rows that only affect others with the same event key. Lookups are pruned by timestamp."""

    def __init__(self, workspace: Workspace):
        self.rows = AppendTable(workspace, "history", time_column="timestamp")

    def extend(self, batch_df: DataFrame, batch_id: int) -> BeforeAndAfter:
        incoming = self.rows.commit(batch_id, lambda: batch_df)
        before = self.rows.matching(incoming, EVENT_KEY, batch_id)
        return before, union_non_null(incoming, before)


def _extract_session_tails(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate each chunk to one row per session, limiting the state update input for very long sessions.

    Values are serialized into a single ``tail`` column because Spark converts each column separately per session.
    """
    for events in chunks:
        timestamps = events.groupby("session_id", dropna=False)["timestamp"]
        with_ranges = events.assign(
            first_timestamp=timestamps.transform("min"),
            last_timestamp=timestamps.transform("max"),
        )
        tails = with_ranges.sort_values(SESSION_ORDER).drop_duplicates(
            "session_id", keep="last"
        )
        payloads = [json.dumps(row[1:]) for row in tails.to_numpy().tolist()]
        yield pd.DataFrame(
            {"session_id": tails["session_id"].to_numpy(), "tail": payloads}
        )


def _update_tail_state(
    session: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state with the session's last event and time range, and emit the previous state, if any."""
    previous_state = [tuple(state.get)] if state.exists else []
    tails = previous_state + [
        tuple(json.loads(payload))
        for chunk in chunks
        for payload in chunk["tail"].tolist()
    ]
    state.update(
        (
            *max(tails)[:4],
            min(tail[4] for tail in tails),
            max(tail[5] for tail in tails),
        )
    )
    if previous_state:
        yield pd.DataFrame(
            previous_state, columns=[*SESSION_ORDER, "event", *_TIME_RANGE_COLUMNS]
        )


class SessionHistory:
    """History for events that only affect the next event in their session.

    A batch affects a session from its earliest new event onwards, and also needs the preceding event.
    Spark's state store holds each session's last event, so in-order events require no reads from the
    stored log. A session with a late event is reloaded by scanning only that session's time range.
    """

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.events = AppendTable(workspace, "history", time_column="timestamp")

    @staticmethod
    def with_tails(events: DataFrame) -> DataFrame:
        """Build the input stream for ``extend``: each batch's events plus the previous last event of its sessions."""
        serialized = events.select(
            *SESSION_KEY, *SESSION_ORDER, to_json(struct("*")).alias("event")
        )
        sessions = serialized.mapInPandas(
            _extract_session_tails, "session_id string, tail string"
        ).groupBy(*SESSION_KEY)
        tails = sessions.applyInPandasWithState(
            _update_tail_state,
            _TAIL_SCHEMA,
            _TAIL_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        tail_events = tails.select(
            from_json("event", events.schema).alias("event"), *_TIME_RANGE_COLUMNS
        ).select("event.*", *_TIME_RANGE_COLUMNS)
        return events.unionByName(tail_events, allowMissingColumns=True)

    def extend(self, batch_df: DataFrame, batch_id: int) -> BeforeAndAfter:
        batch_df = materialize(batch_df, session=self.spark)
        incoming = self.events.commit(
            batch_id,
            lambda: batch_df.where("first_timestamp IS NULL").drop(
                *_TIME_RANGE_COLUMNS
            ),
        )
        if batch_id == 0:
            return None, incoming

        sort_key = struct(*SESSION_ORDER)
        earliest = materialize(
            incoming.groupBy(*SESSION_KEY).agg(F.min(sort_key).alias("_earliest"))
        )
        is_affected = sort_key >= col("_earliest")
        tails = materialize(
            lookup(batch_df.where("first_timestamp IS NOT NULL"), earliest, SESSION_KEY)
        )
        before = tails.where(~is_affected).select(*incoming.columns)
        late_sessions = tails.where(is_affected)
        if not late_sessions.isEmpty():
            existing = materialize(
                lookup(
                    self.events.matching(
                        late_sessions, SESSION_KEY, batch_id, _TIME_RANGE_COLUMNS
                    ),
                    earliest,
                    SESSION_KEY,
                )
            )
            preceding = top_n_per_group(
                existing.where(~is_affected),
                SESSION_KEY,
                [desc(name) for name in SESSION_ORDER],
                1,
            )
            affected = existing.where(is_affected).unionByName(preceding.drop("rank"))
            before = materialize(before.unionByName(affected.drop("_earliest")))
        return before, incoming.unionByName(before)
