"""An event log layout bucketed by session, so jobs can process it without recounting or reshuffling.

Sessions that fit in one task are bucketed and sorted. To avoid bucket skew, the few longer sessions are
stored separately, split into event ranges, along with their IDs. Filters, splits and other per-session
transformations propagate the layout to their results.
"""

from collections.abc import Callable, Sequence
from functools import cache, wraps
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from sessionrank.functions.frames import union_non_null
from sessionrank.schemas import SESSION_KEY, SESSION_ORDER
from sessionrank.session import MAX_GROUP_ROWS, get_limit_setting
from sessionrank.sources.buckets import BucketSpec
from sessionrank.sources.workspace import Workspace

LAYOUTS = "session_layout"
SHORT_SESSIONS = "short_sessions"
LONG_SESSIONS = "long_sessions"
LONG_IDS = "long_session_ids"


class SessionLayout(NamedTuple):
    """Events of ``short`` sessions and their bucket count, plus the events and IDs of any ``long`` sessions."""

    short: DataFrame
    buckets: int
    long: DataFrame | None = None
    long_ids: DataFrame | None = None

    def transform(
        self, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> "SessionLayout":
        """Transform both short and long sessions. The function must operate per session and preserve its ID."""
        return self._replace(
            short=transform_fn(self.short),
            long=None if self.long is None else transform_fn(self.long),
        )


class _LayoutRegistry(WeakKeyDictionary):
    """Mapping from DataFrames to their session layouts. Pickles as empty when captured in a task closure."""

    def __reduce__(self) -> tuple:
        return _LayoutRegistry, ()


_layout_registry = _LayoutRegistry()


def _as_frame(layout: SessionLayout) -> DataFrame:
    df = union_non_null(layout.short, layout.long).select("*")
    _layout_registry[df] = layout
    return df


def read_layout(workspace: Workspace) -> DataFrame | None:
    """Read the full event log, or return ``None`` if no complete layout fits the current ``MAX_GROUP_ROWS``."""
    short_version = next(workspace.versions(SHORT_SESSIONS), None)
    if short_version is None or short_version.notes["max_rows"] > get_limit_setting(
        workspace.spark, MAX_GROUP_ROWS
    ):
        return None
    long_dfs = [
        workspace.load(name)
        for name in (LONG_SESSIONS, LONG_IDS)
        if short_version.notes["has_long"]
    ]
    return _as_frame(
        SessionLayout(short_version.read(), short_version.buckets.count, *long_dfs)
    )


def save_layout(layout: SessionLayout, workspace: Workspace) -> DataFrame:
    """Save a layout and read back the full event log. The buckets are written last and mark the layout complete."""
    has_long = layout.long is not None
    if has_long:
        workspace.save(LONG_IDS, layout.long_ids)
        workspace.save(LONG_SESSIONS, layout.long)
    bucket_spec = BucketSpec(layout.buckets, SESSION_KEY, SESSION_ORDER)
    metadata = {
        "max_rows": get_limit_setting(workspace.spark, MAX_GROUP_ROWS),
        "has_long": has_long,
    }
    workspace.save(SHORT_SESSIONS, layout.short, buckets=bucket_spec, notes=metadata)
    return read_layout(workspace)


def stage_log(
    workspace: Workspace,
    name: str,
    build_fn: Callable[[], DataFrame],
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stage an event log like ``Workspace.stage``, using its session layout, if any, instead of ``partition_by``."""
    layout_workspace = workspace.child(LAYOUTS).child(name)
    build_fn = cache(build_fn)
    if (saved_df := read_layout(layout_workspace)) is not None:
        return saved_df
    if not workspace.has(name) and has_layout(build_fn()):
        return save_layout(get_layout_or_log(build_fn()), layout_workspace)
    return workspace.stage(name, build_fn, partition_by=partition_by)


def get_layout_or_log(events_df: DataFrame) -> SessionLayout | DataFrame:
    """Return the DataFrame's session layout, or the DataFrame itself if it has none."""
    return _layout_registry.get(events_df, events_df)


def has_layout(events_df: DataFrame) -> bool:
    """Return whether the DataFrame came from ``read_layout``, directly or via ``transform_within_sessions``."""
    return events_df in _layout_registry


def transform_within_sessions(
    events_df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation and propagate any layout. The function must operate per session and preserve its ID."""
    return (
        _as_frame(_layout_registry[events_df].transform(transform_fn))
        if has_layout(events_df)
        else transform_fn(events_df)
    )


def keeps_layout(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator so it is applied to its first argument via ``transform_within_sessions``."""

    @wraps(operator)
    def wrapper(events_df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        return transform_within_sessions(
            events_df, lambda df: operator(df, *args, **kwargs)
        )

    return wrapper


def union_layouts(left_df: DataFrame, right_df: DataFrame) -> SessionLayout | None:
    """Union two DataFrames' layouts, filling missing columns with nulls.

    Return ``None`` unless both have a layout with the same bucket count and the same ``long_ids`` DataFrame.
    """
    left = _layout_registry.get(left_df)
    right = _layout_registry.get(right_df)
    if (
        left is None
        or right is None
        or left.buckets != right.buckets
        or left.long_ids is not right.long_ids
    ):
        return None
    long_df = (
        None
        if left.long is None
        else left.long.unionByName(right.long, allowMissingColumns=True)
    )
    return left._replace(
        short=left.short.unionByName(right.short, allowMissingColumns=True),
        long=long_df,
    )
