"""Queries that run each operator with production parameters on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from sessionrank.llm import bpe, secret_scan
from sessionrank.llm.additive_model import AdditiveModel
from sessionrank.llm.exact_dedup import find_exact_duplicates
from sessionrank.llm.html_extraction import extract_main_text
from sessionrank.llm.labels import is_held_out
from sessionrank.llm.license_scan import fit_license_model, scan_licenses
from sessionrank.llm.mixing import MixtureConfig, sample_mixture, word_count
from sessionrank.llm.quality_classifier import fit_quality_model, score_quality
from sessionrank.llm.quality_rules import check_quality
from sessionrank.llm.sharding import shuffle_into_shards
from sessionrank.llm.simhash import find_near_duplicates
from sessionrank.llm.substring_dedup import remove_repeated_passages
from sessionrank.llm.texts import select_id_and_text
from sessionrank.operators.skew import repartition_if_small
from sessionrank.sources.filesystem import Location
from sessionrank.sources.scratch import materialize, short_lived_scratch

TOKENIZER_FILE = "word_bpe_49k.json"

# Sample 80% of the corpus size, upweighting curated sources and lower-resource languages.
TRAINING_MIX = MixtureConfig(
    domain_of_source={f"src{n}": "reference" for n in range(10, 15)}
    | {f"src{n}": "forums" for n in range(15, 20)},
    domain_weights={"web": 5, "reference": 3, "forums": 2},
    language_weights={"en": 11, "de": 3, "fr": 3, "es": 3},
    corpus_share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").literal)


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families declared in each document, with the matching notices."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials, treating each document as a separate repository owned by its source."""
    scan_results = secret_scan.scan_secrets(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    base_kinds = [pattern.name for pattern in secret_scan.BASE_PATTERNS]
    return scan_results.select(
        "doc_id",
        *[
            size(secret_scan.filter_findings("kind", kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            secret_scan.format_findings(
                secret_scan.filter_findings("kind", *base_kinds)
            ),
            256,
        ).alias("base_sha256"),
        secret_scan.format_findings(col("findings")).alias("spans"),
        size(secret_scan.filter_findings("verdict", "live"))
        .cast("long")
        .alias("n_live"),
        size(secret_scan.filter_findings("verdict", "example"))
        .cast("long")
        .alias("n_examples"),
        "findings",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    with short_lived_scratch() as retain:
        return retain(find_exact_duplicates(read_table(spark, data_dir, "documents")))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch, with its word count."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        repartition_if_small(docs).select(
            "doc_id", "lang", "source", word_count().alias("n_tokens")
        )
    )
    return sample_mixture(
        doc_sizes.withColumn("domain", TRAINING_MIX.domain()),
        TRAINING_MIX,
        tokens=col("n_tokens"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    encoded = bpe.encode(
        docs, bpe.Tokenizer.load(spark, TOKENIZER_FILE), with_decoded=True
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it was held out from training."""
    scored = score_quality(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        train_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    with short_lived_scratch() as retain:
        return retain(find_near_duplicates(read_table(spark, data_dir, "documents")))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules calibrated for its language."""
    with short_lived_scratch() as retain:
        docs = repartition_if_small(read_table(spark, data_dir, "documents"))
        return retain(check_quality(docs, read_table(spark, data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(repartition_if_small(read_table(spark, data_dir, "pages")))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards of equal row counts, with its text size and checksum."""
    with short_lived_scratch() as retain:
        sharded = retain(
            shuffle_into_shards(
                select_id_and_text(read_table(spark, data_dir, "documents"))
            )
        )
    return sharded.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(binary(text)) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
