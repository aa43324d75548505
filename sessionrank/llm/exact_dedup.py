"""Exact deduplication as a stateful streaming query.

RocksDB stores one entry per digest, with no expiry: the id and locator of the first document with that digest,
called its *anchor*. Text is never stored in state. When a later document matches an entry, both texts are
fetched by locator and compared in full, so a hash collision cannot merge different texts.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    lower,
    raise_error,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.types import StructType

from sessionrank.functions.frames import create_local_dataframe
from sessionrank.llm.groups import (
    SALT,
    add_salt,
    salted_lookup,
    get_shuffle_partitions,
    with_group_aggregates,
)
from sessionrank.llm.locators import (
    LOCATOR,
    ensure_parquet_scan,
    drop_rows,
    select_with_locators,
    parquet_location,
    build_row_bitmasks,
    select_rows,
)
from sessionrank.llm.texts import map_texts
from sessionrank.operators.skew import lookup
from sessionrank.session import ROCKSDB_STATE_STORE_SETTINGS, clone_session
from sessionrank.sources.filesystem import Location
from sessionrank.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from sessionrank.sources.workspace import Workspace

_LEDGER = "ledger"
# The file source would otherwise ignore late-arriving files more than a week older than the newest file.
_ANY_FILE_AGE = "36500d"
_MAX_NAMED_FILES = 10_000
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STORE = "spark.sql.streaming.stateStore"
_STREAM_SETTINGS = ROCKSDB_STATE_STORE_SETTINGS | {
    # With artifact isolation, each run would start its own Python workers, which outlive the query.
    "spark.sql.artifact.isolation.enabled": "false",
    # The per-partition state stores and their off-heap memory would also outlive it. Close each when its task ends.
    f"{_STORE}.unloadOnCommit": "true",
}


def _sha256(texts: pa.Array) -> list[list[bytes]]:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
    return [[hashlib.sha256(text).digest() for text in lowercased.to_pylist()]]


class DedupStream:
    """Incrementally deduplicates a folder of Parquet files. Ingested files must not be moved or deleted.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as the empty string.

    Args:
        source: Input file or folder of documents.
        schema: Input schema, including ``doc_id`` and ``text``.
        state_dir: Shared folder for the state and the ledger. Reuse it to resume from a previous run.
        batch_bytes: Maximum input size per micro-batch. Each batch rereads the files containing its matched
            anchors, so the default is to process all available input in one batch.
        digest_bytes: Length of the SHA-256 prefix used as the state key. Affects cost but not the result.
        state_partitions: Number of state stores, fixed by the first run. Defaults to the shuffle partition count.
        state_memory_mb: Total memory for caches and write buffers across all open state stores on one executor.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: StructType,
        state_dir: str,
        *,
        batch_bytes: int | None = None,
        digest_bytes: int = 16,
        state_partitions: int | None = None,
        state_memory_mb: int = 64,
    ):
        self.spark = spark
        self.source = Location(spark, source)
        self.schema = schema
        self.workspace = Workspace(spark, state_dir)
        self.batch_bytes = batch_bytes
        self.digest_bytes = digest_bytes
        self.settings = _STREAM_SETTINGS | {
            "spark.sql.shuffle.partitions": state_partitions
            or get_shuffle_partitions(spark),
            f"{_STORE}.rocksdb.maxMemoryUsageMB": state_memory_mb,
            f"{_STORE}.rocksdb.writeBufferSizeMB": max(1, state_memory_mb // 8),
        }

    def catch_up(self) -> None:
        """Ingest all files added since the last run."""
        session = clone_session(self.spark, self.settings)
        reader = session.readStream.schema(self.schema).option(
            "maxFileAge", _ANY_FILE_AGE
        )
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        # Each micro-batch contains the new documents and the state entries they touched. Both reuse this shuffle.
        new_docs = self._digests(reader.parquet(self.source.stream_pattern()))
        new_docs = new_docs.repartition(get_shuffle_partitions(session), *LOCATOR)
        # Order new documents after everything stored by earlier runs, regardless of clock skew.
        run_id = next(
            (version.number + 1 for version in self.workspace.versions(_LEDGER)), 0
        )
        by_digest = new_docs.withColumns(
            {"run": lit(run_id), "time": current_timestamp()}
        ).groupBy(self._key())
        state_entries = by_digest.agg(
            F.min(struct("run", "time", "doc_id", *LOCATOR)).alias("anchor")
        )
        writer = new_docs.unionByName(
            state_entries, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.option(
            "checkpointLocation", self.workspace.path("checkpoint")
        ).trigger(availableNow=True)
        query = writer.foreachBatch(self._record).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def decisions(self) -> DataFrame:
        """Return one row per ingested document: ``doc_id, keep_id, group_size, kept, text_sha256, file, row``.

        Exactly one row per duplicate group is ``kept``: the one with the largest id, with ties going to
        the last row in storage order. Null ids rank lowest.
        """
        batches = {
            version.number: version for version in self.workspace.versions(_LEDGER)
        }
        if not batches:
            columns = "keep_id long, group_size long, kept boolean, text_sha256 string, file string, row long"
            return create_local_dataframe(self.spark, [], f"doc_id long, {columns}")
        ledger = self.spark.read.parquet(
            *[version.location.literal for version in batches.values()]
        )
        sort_key = struct("doc_id", *LOCATOR)
        group_keys = ["anchor_file", "anchor_row", "variant"]
        return with_group_aggregates(
            ledger, group_keys, LOCATOR, last=F.max(sort_key), group_size=count("*")
        ).select(
            "doc_id",
            col("last.doc_id").alias("keep_id"),
            "group_size",
            sort_key.eqNullSafe(col("last")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            *LOCATOR,
        )

    def _digests(self, scan: DataFrame) -> DataFrame:
        return map_texts(select_with_locators(scan), "text", _sha256, "sha256 binary")

    def _key(self) -> Column:
        return substring("sha256", 1, self.digest_bytes).alias("digest")

    def _record(self, batch: DataFrame, number: int) -> None:
        """Write each new document and its anchor to the ledger. A replayed batch supersedes its earlier attempt."""
        with short_lived_scratch():
            batch_df = materialize(batch, session=self.spark)
            new_docs = batch_df.where("anchor IS NULL").select(
                "doc_id", *LOCATOR, "sha256", self._key()
            )
            state_entries = batch_df.where("anchor IS NOT NULL").select(
                "digest", "anchor"
            )
            anchored = materialize(
                salted_lookup(new_docs, state_entries, "digest", LOCATOR).selectExpr(
                    "doc_id",
                    *LOCATOR,
                    "sha256",
                    "anchor.file AS anchor_file",
                    "anchor.row AS anchor_row",
                )
            )
            ledger = lookup(anchored, self._collisions(anchored), LOCATOR).fillna(
                {"variant": ""}
            )
            self.workspace.save(_LEDGER, ledger, number=number)

    def _collisions(self, anchored: DataFrame) -> DataFrame:
        """Find digest matches whose text differs from the anchor's. Their full text becomes part of the group key."""
        matches = anchored.where("file != anchor_file OR row != anchor_row").select(
            *LOCATOR, "anchor_file", "anchor_row"
        )
        matches = add_salt(matches, LOCATOR)
        anchors = matches.selectExpr(
            "anchor_file AS file", "anchor_row AS row", SALT
        ).distinct()
        texts = self._fetch(
            matches.select(*LOCATOR).union(matches.select("anchor_file", "anchor_row"))
        )
        anchor_texts = anchors.join(texts, LOCATOR).toDF(
            "anchor_file", "anchor_row", SALT, "original"
        )
        pairs = matches.join(texts, LOCATOR).join(
            anchor_texts, ["anchor_file", "anchor_row", SALT], "left"
        )
        original = coalesce(
            "original",
            raise_error(concat(lit("an input file is gone: "), "anchor_file")),
        )
        text_lower, anchor_lower = (
            translate(text, _UPPER_CASE, _UPPER_CASE.lower())
            for text in (col("text"), original)
        )
        is_collision = when(col("text") == original, False).otherwise(
            text_lower != anchor_lower
        )
        return pairs.where(is_collision).select(
            *LOCATOR, concat(lit(":"), text_lower).alias("variant")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch texts by locator. If they span at most ``_MAX_NAMED_FILES`` files, all other files are pruned."""
        masks = build_row_bitmasks(locators)
        files = [
            row.file
            for row in masks.select("file").distinct().take(_MAX_NAMED_FILES + 1)
        ]
        scan = select_with_locators(
            self.spark.read.schema(self.schema).parquet(self.source.literal)
        )
        if len(files) <= _MAX_NAMED_FILES:
            scan = scan.where(col("file").isin(files))
        return materialize(select_rows(scan, masks, True).select(*LOCATOR, "text"))


def _compute_dedup_decisions(scan: DataFrame, **options: int) -> DataFrame:
    spark = scan.sparkSession
    stream = DedupStream(
        spark,
        parquet_location(scan).path,
        scan.schema,
        create_scratch_folder(spark).path,
        **options,
    )
    stream.catch_up()
    return stream.decisions()


def find_exact_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Find exact duplicates with a new ``DedupStream``, returning one row per input row (none for empty input).

    Only ``doc_id`` and ``text`` are read. Texts of any length are hashed and compared in full, using a few
    times their size in memory.

    Returns:
        ``doc_id``, ``keep_id`` (the largest id in the duplicate group), ``group_size``, ``kept`` (true for one
        row per group, even if rows are identical) and ``text_sha256`` of the lower-cased text.
    """
    return _compute_dedup_decisions(ensure_parquet_scan(docs), **options).drop(*LOCATOR)


def drop_exact_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    scan = ensure_parquet_scan(docs)
    return drop_rows(scan, _compute_dedup_decisions(scan, **options).where("NOT kept"))
