"""Incremental tables built from numbered commits, for streaming and recurring batch ingestion.

Each commit writes only its own rows and is idempotent by commit number, so replaying a micro-batch
after a restart is a no-op. Consecutive commits are periodically compacted, which keeps both the number of
folders read and the number of rewrites per row logarithmic. Compaction inputs written by the current run
are deleted at the next compaction, once no replay or reader needs them.
"""

import heapq
import sys
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, min_by, struct, xxhash64

from sessionrank.functions.frames import collect_at_most, union_non_null
from sessionrank.operators.skew import lookup
from sessionrank.sources.scratch import materialize
from sessionrank.sources.workspace import Version, Workspace

_MERGE_FANOUT = 8
_MAX_PARTITIONS = 200_000
# Lookup timestamps are grouped by hour, then merged across the smallest gaps into a bounded number of ranges.
_SECONDS_GATHERED = 3600
_MAX_TIME_RANGES = 32


def _time_range_filter(df: DataFrame, range_cols: Sequence[str], column: str) -> Column:
    """Build a Parquet pushdown predicate covering every interval in ``df``, as bounded by ``range_cols``."""
    start_col, end_col = range_cols
    hour = floor(col(start_col) / _SECONDS_GATHERED)
    hourly_df = (
        df.dropna(subset=start_col).groupBy(hour).agg(F.min(start_col), F.max(end_col))
    )
    intervals = sorted(
        row[1:] for row in collect_at_most(hourly_df, _MAX_PARTITIONS, "hours")
    )
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max))
    gap_indices = sorted(
        range(1, len(intervals)), key=lambda i: max_ends[i - 1] - starts[i]
    )[: _MAX_TIME_RANGES - 1]
    boundaries = sorted({0, *gap_indices, len(intervals)})
    predicates = [
        f"{column} BETWEEN {starts[begin]}L AND {max_ends[end - 1]}L"
        for begin, end in pairwise(boundaries)
    ]
    return expr(" OR ".join(predicates) or "false")


class AppendTable:
    """An append-only table containing the union of all its commits.

    It can be partitioned by one column and sorted by a ``time_column`` in epoch seconds.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        partition_by: str | None = None,
        time_column: str | None = None,
    ):
        self.folder = workspace.child(name)
        self.partition_by = [partition_by] if partition_by else []
        self.time_column = time_column

    def next_number(self) -> int:
        return next(
            (version.number + 1 for version in self.folder.versions("commits")), 0
        )

    def commit(self, number: int, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write commit ``number`` if it does not already exist, and return its stored rows."""
        if existing_commit := self._numbered("commits", number):
            return existing_commit.read()
        committed_df = self.folder.save(
            "commits",
            self._in_order(build_fn()),
            partition_by=self.partition_by,
            number=number,
        )
        merge_size = 1
        while (number + 1) % (merge_size * _MERGE_FANOUT) == 0:
            merge_size *= _MERGE_FANOUT
        if merge_size > 1:
            first = number + 1 - merge_size
            merged_df = self._combine(self._parts(number + 1, first))
            if self.time_column:
                merged_df = self._in_order(
                    merged_df.repartitionByRange(
                        self.time_column, xxhash64(*merged_df.columns)
                    )
                )
            self.folder.save(
                "merged",
                merged_df,
                partition_by=self.partition_by,
                number=number,
                notes={"first": first},
            )
            if previous_merge := self._numbered("merged", number - _MERGE_FANOUT):
                self.folder.release(
                    "commits",
                    range(previous_merge.notes["first"], previous_merge.number + 1),
                )
                self.folder.release(
                    "merged",
                    range(previous_merge.notes["first"], previous_merge.number),
                )
        return committed_df

    def superseded(self) -> list[str]:
        """List folders no longer needed for reads or replays. Those from earlier runs must be deleted by their owner."""
        latest_number = self.next_number() - 1
        live_versions = [
            *self._cover(None),
            *self._cover(latest_number),
            self._numbered("commits", latest_number),
        ]
        stored_paths = [
            version.location.path
            for name in ("commits", "merged")
            for version in self.folder.versions(name)
        ]
        return sorted(
            set(stored_paths)
            - {version.location.path for version in live_versions if version}
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest snapshot, or the one ``before`` a recent commit. Return ``None`` if it has no commits."""
        part_dfs = self._parts(before)
        return self._combine(part_dfs) if part_dfs else None

    def matching(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        before: int | None = None,
        range_cols: Sequence[str] | None = None,
    ) -> DataFrame | None:
        """Read a snapshot like ``read``, semi-joined with ``df`` on ``join_keys``.

        If the table is partitioned by a join key, partitions not present in ``df`` are pruned. If it has a
        ``time_column``, the scan is limited to ranges around the timestamps in ``df``, or around the intervals
        defined by its start and end columns when ``range_cols`` is given.
        """
        part_dfs = self._parts(before)
        if not part_dfs:
            return None
        keys_df = materialize(df.select(*join_keys).distinct())
        for column in set(self.partition_by) & set(join_keys):
            partition_values = [
                row[0]
                for row in collect_at_most(
                    keys_df.select(column).distinct(), _MAX_PARTITIONS, "partitions"
                )
            ]
            part_dfs = [
                part_df.where(col(column).isin(partition_values))
                for part_df in part_dfs
            ]
        if self.time_column:
            time_filter = _time_range_filter(
                df if range_cols else keys_df,
                range_cols or [self.time_column] * 2,
                self.time_column,
            )
            part_dfs = [part_df.where(time_filter) for part_df in part_dfs]
        return self._combine(
            [
                lookup(part_df, keys_df, join_keys, "left_semi").select(
                    *part_df.columns
                )
                for part_df in part_dfs
            ]
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self.partition_by, self.time_column)
            if self.time_column
            else df
        )

    def _numbered(self, name: str, number: int) -> Version | None:
        return next(self.folder.versions(name, lambda n: n == number), None)

    def _cover(self, before: int | None, first: int = 0) -> list[Version]:
        """Return the fewest stored versions covering commits in ``[first, before)``, newest first."""
        selected_versions, uncovered = [], range(
            first, sys.maxsize if before is None else before
        )
        version_iters = [
            self.folder.versions(name, lambda number: number in uncovered)
            for name in ("merged", "commits")
        ]
        for version in heapq.merge(*version_iters, key=lambda version: -version.number):
            if version.number in uncovered:
                selected_versions.append(version)
                uncovered = range(first, version.notes.get("first", version.number))
        return selected_versions

    def _parts(self, before: int | None, first: int = 0) -> list[DataFrame]:
        versions = self._cover(before, first)
        end = versions[0].number + 1 if versions else first
        if before is not None and end < before:
            if any(
                merged.notes["first"] < before
                for merged in self.folder.versions("merged", lambda n: n >= before)
            ):
                raise LookupError(
                    f"the commits before {before} have been merged with later ones"
                )
        return [version.read() for version in versions]

    def _combine(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        return union_non_null(*part_dfs)


class AggregateTable(AppendTable):
    """A table of sums by key. Commits store deltas, so writing one does not require reading existing totals."""

    def __init__(self, workspace: Workspace, name: str, keys: Sequence[str]):
        super().__init__(workspace, name)
        self.keys = list(keys)

    def _combine(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in part_dfs[0].columns
            if name not in self.keys
        ]
        return union_non_null(*part_dfs).groupBy(*self.keys).agg(*sum_exprs)


class KeyedTable(AppendTable):
    """A table with one row per key. Each commit is an upsert that replaces rows with matching keys."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        time_column: str | None = None,
    ):
        super().__init__(workspace, name, partition_by, time_column)
        self.keys = list(keys)

    def add(self, number: int, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Add the deltas returned by ``build_fn`` to the stored values and commit the updated totals."""

        def compute_totals() -> DataFrame:
            deltas_df = build_fn()
            if self._parts(number):
                deltas_df = materialize(deltas_df)
                deltas_df = union_non_null(
                    deltas_df, self.matching(deltas_df, self.keys, number)
                )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in deltas_df.columns
                if name not in self.keys
            ]
            return deltas_df.groupBy(*self.keys).agg(*sum_exprs)

        return self.commit(number, compute_totals)

    def _combine(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        # The oldest part is by far the largest, so filter it with an anti join instead of aggregating it.
        *update_dfs, base_df = part_dfs
        if not update_dfs:
            return base_df
        latest_df = update_dfs[0]
        if len(update_dfs) > 1:
            with_age_df = union_non_null(
                *[df.withColumn("_age", lit(age)) for age, df in enumerate(update_dfs)]
            )
            latest_df = with_age_df.groupBy(*self.keys).agg(
                min_by(struct(*base_df.columns), "_age").alias("row")
            )
            latest_df = latest_df.select("row.*")
        updated_keys_df = union_non_null(*[df.select(*self.keys) for df in update_dfs])
        return latest_df.unionByName(
            base_df.join(updated_keys_df, self.keys, "left_anti")
        )
