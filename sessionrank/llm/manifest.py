"""A Merkle manifest of a dataset: a root hash that commits to every row, and a short inclusion proof per row.

Each source has a tree over its rows ordered by id, and a top-level tree combines the per-source roots
(*subroots*). Texts are hashed map-side, so only digests are shuffled. The manifest stores about 1.5 digests
per row in addition to the leaves, and proofs are assembled on read.
"""

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    struct,
    unhex,
)

from sessionrank.llm.groups import salted_lookup
from sessionrank.llm.merkle_tiles import (
    PROOF_TYPE,
    Tiling,
    sha256_concat,
    compute_root_from_proof,
)
from sessionrank.operators.ordering import number_rows
from sessionrank.operators.windows import group_rank
from sessionrank.sources.scratch import materialize
from sessionrank.sources.workspace import Workspace, unique_name

_HEAD = "manifest"


@dataclass(frozen=True)
class ManifestConfig:
    """The hashed columns and tree shape of a manifest.

    Attributes:
        columns: Columns hashed into each leaf, in order.
        fanout: Maximum number of children per node.
        tile_nodes: Maximum number of input nodes per tile, raised to ``fanout`` if lower. Does not affect any digest.
    """

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 3
    tile_nodes: int = 1024

    def __post_init__(self) -> None:
        if self.fanout < 2 or not self.columns:
            raise ValueError("a manifest needs a column and a fanout of at least 2")

    @property
    def tiling(self) -> Tiling:
        heights = range(1, max(self.tile_nodes.bit_length(), 2))
        return Tiling(
            self.fanout,
            max((h for h in heights if self.fanout**h <= self.tile_nodes), default=1),
        )


def _encode_length_prefixed(value: Column) -> Column:
    """Encode a value as ``<byte length>:<value>``, or ``-`` for null, so that concatenated values are unambiguous."""
    text = value.cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def leaf_digest(config: ManifestConfig = ManifestConfig()) -> Column:
    """Return a row's leaf hash as lowercase hex."""
    return sha256_concat(
        *[_encode_length_prefixed(F.col(name)) for name in config.columns]
    )


def _hash_rows(docs: DataFrame, config: ManifestConfig) -> DataFrame:
    """Return ``doc_id``, ``source`` and the binary ``leaf`` hash for each row."""
    return materialize(
        docs.select("doc_id", "source", unhex(leaf_digest(config)).alias("leaf"))
    )


def _as_hex(name: str) -> Column:
    return lower(F.hex(name))


def _build_tiers(nodes: DataFrame, max_width: int, tiling: Tiling) -> list[DataFrame]:
    """Build tiers of tiles bottom-up until the last tier contains the root of every tree."""
    tiers = [materialize(tiling.tier(nodes))]
    while tiling.span ** len(tiers) < max_width:
        tiers.append(materialize(tiling.tier(tiers[-1])))
    return tiers


def _match_by_occurrence(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Full outer join on ``key`` and occurrence number, pairing the k-th expected row with the k-th actual row."""
    left, right = (
        group_rank(side, ["key"], side.columns[1:], "copy")
        for side in (expected, actual)
    )
    return materialize(
        left.join(right, ["key", "copy"], "full").select("listed", "found")
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset.

    Attributes:
        root: The root hash to publish; ``None`` for an empty dataset.
        leaves: The ``doc_id``, ``source`` and binary ``leaf`` hash of each row, with its ``tree`` and ``index``.
        source_tiers, top_tiers: The tiles from the leaves to the subroots, and from the subroots to the root.
    """

    config: ManifestConfig
    root: str | None
    leaves: DataFrame
    source_tiers: list[DataFrame]
    top_tiers: list[DataFrame]

    @classmethod
    def build(
        cls, docs: DataFrame, config: ManifestConfig = ManifestConfig()
    ) -> "Manifest":
        """Hash every row, regardless of length, and build the trees. Only ``config.columns`` are hashed.

        Null and the empty string hash differently. A null source gets its own tree and sorts first, and a null id
        sorts first within its source. Ties on id are broken by leaf hash, and duplicate rows each get a leaf.
        The last parent in a level is hashed even if it has only one child. A source with a single leaf uses that
        leaf as its subroot.
        """
        hashed = number_rows(
            _hash_rows(docs, config), ["source", "doc_id", "leaf"], "place"
        ).rows
        hashed = hashed.withColumn("name", _encode_length_prefixed(F.col("source")))
        sizes = hashed.groupBy("name").agg(
            F.min("place").alias("first"), count("*").alias("width")
        )
        sources, source_count = number_rows(materialize(sizes), ["first"], "number")
        leaves = materialize(
            salted_lookup(hashed, sources, "name", ["place"]).selectExpr(
                "doc_id",
                "source",
                "leaf",
                "number - 1 AS tree",
                "place - first AS index",
                "width",
            )
        )
        max_width = sources.agg(F.max("width")).first()[0] or 0
        source_tiers = _build_tiers(
            leaves.withColumn("digest", _as_hex("leaf")), max_width, config.tiling
        )
        top_tree_cols = {
            "tree": lit(0),
            "index": F.col("tree"),
            "width": lit(source_count),
        }
        source_tiers[-1] = source_tiers[-1].withColumns(
            {name: col.cast("long") for name, col in top_tree_cols.items()}
        )
        top_tiers = _build_tiers(source_tiers[-1], source_count, config.tiling)
        root = top_tiers[-1].select("digest").first()
        return cls(
            config, root and root.digest, leaves.drop("width"), source_tiers, top_tiers
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the manifest most recently saved to ``path``."""
        meta = Workspace(spark, path).load_document(_HEAD)
        if meta is None:
            raise FileNotFoundError(f"no manifest at {path}")
        tables = Workspace(spark, path).child(meta["folder"])
        tiers = [
            [tables.load(f"{name}_{i}") for i in range(meta[name])]
            for name in ("source_tiers", "top_tiers")
        ]
        config = ManifestConfig(
            **meta["config"] | {"columns": tuple(meta["config"]["columns"])}
        )
        return cls(config, meta["root"], tables.load("leaves"), *tiers)

    def save(self, path: str) -> None:
        """Save the manifest to ``path``. Any previous manifest stays current until the write completes."""
        workspace = Workspace(self.leaves.sparkSession, path)
        meta = {
            "folder": unique_name(),
            "config": asdict(self.config),
            "root": self.root,
        }
        tables = workspace.child(meta["folder"])
        tables.save("leaves", self.leaves)
        for name, tiers in [
            ("source_tiers", self.source_tiers),
            ("top_tiers", self.top_tiers),
        ]:
            meta[name] = len(tiers)
            for i, tier in enumerate(tiers):
                tables.save(f"{name}_{i}", tier)
        workspace.save_document(_HEAD, meta)

    def proofs(self, where: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof``, optionally filtered by id or source.

        Verification needs only the row, its proof and the root:
        ``compute_root_from_proof(leaf_digest(), proof) == root``.
        """
        with_proofs = self._prove(
            self.leaves if where is None else self.leaves.where(where)
        )
        return with_proofs.select(
            "doc_id", "source", _as_hex("leaf").alias("leaf"), "subroot", "proof"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the root, regardless of row order and partitioning.

        Rows are matched to leaves by hash first, then to the remaining leaves by null-safe id comparison.
        Matching is one-to-one, so an extra duplicate of a row is ``unlisted``.

        Returns:
            One row per input row and per unmatched leaf: ``doc_id``, ``source`` and ``status`` (``intact``,
            ``altered``, ``missing`` or ``unlisted``); the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``;
            the row's ``found_leaf``, the ``folded_root`` computed from that leaf and the proof, and ``verified``.
        """
        expected = self.leaves.select(
            F.col("leaf").alias("key"),
            struct("tree", "index", "doc_id", "source", "leaf"),
        )
        actual = _hash_rows(docs, self.config).select(
            F.col("leaf").alias("key"), struct("leaf", "doc_id", "source")
        )
        by_leaf = _match_by_occurrence(
            expected.toDF("key", "listed"), actual.toDF("key", "found")
        )
        unmatched = [
            by_leaf.where(isnull(other)).select(
                _encode_length_prefixed(F.col(f"{side}.doc_id")).alias("key"), side
            )
            for side, other in [("listed", "found"), ("found", "listed")]
        ]
        pairs = by_leaf.dropna().unionByName(_match_by_occurrence(*unmatched))
        df = pairs.select(
            *[
                expr(f"if(listed IS NULL, found.{name}, listed.{name}) AS {name}")
                for name in ("doc_id", "source")
            ],
            _as_hex("listed.leaf").alias("leaf"),
            _as_hex("found.leaf").alias("found_leaf"),
            "listed.tree",
            "listed.index",
        )
        df = self._prove(df.where("tree IS NOT NULL")).unionByName(
            df.where("tree IS NULL"), True
        )
        status = """
            CASE WHEN leaf IS NULL THEN 'unlisted' WHEN found_leaf IS NULL THEN 'missing'
                 WHEN leaf = found_leaf THEN 'intact' ELSE 'altered' END AS status
        """
        root = lit(self.root).cast("string")
        recomputed = compute_root_from_proof(F.col("found_leaf"), F.col("proof"))
        output_cols = [
            "doc_id",
            "source",
            expr(status),
            "leaf",
            "subroot",
            root.alias("root"),
            "proof",
        ]
        report = df.select(*output_cols, "found_leaf", recomputed.alias("folded_root"))
        return report.withColumn(
            "verified", expr("coalesce(folded_root = root, false)")
        )

    def _prove(self, leaves: DataFrame) -> DataFrame:
        """Build inclusion proofs top-down, one tier at a time, for rows with ``tree`` and ``index`` columns."""
        prove = self.config.tiling.prove
        *upper_tiers, root = self.source_tiers[-1], *self.top_tiers
        root = root.withColumn("proof", array().cast(PROOF_TYPE))
        subroots = reduce(
            lambda parent_tier, tier: prove(tier, parent_tier), upper_tiers[::-1], root
        )
        lower_tiers = [leaves, *self.source_tiers[:-1]]
        subroots = subroots.withColumn("subroot", F.col("digest"))
        return reduce(
            lambda parent_tier, tier: prove(tier, parent_tier, "subroot"),
            lower_tiers[::-1],
            subroots,
        )
