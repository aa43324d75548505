"""Five-stage pipeline that converts raw documents into token ids for a training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last return rows of ``docs`` with their columns unchanged, including
any extra columns. Null text is treated as empty, and empty input produces empty output. Texts are never truncated;
very long texts are processed in chunks and need a few times their size in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from sessionrank.llm import bpe
from sessionrank.llm.exact_dedup import drop_exact_duplicates
from sessionrank.llm.mixing import sample_mixture
from sessionrank.llm.quality_classifier import keep_good_documents
from sessionrank.llm.queries import (
    TOKENIZER_FILE,
    TRAINING_MIX,
    read_table,
    train_quality_model,
)
from sessionrank.llm.simhash import drop_near_duplicates
from sessionrank.operators.skew import repartition_if_small
from sessionrank.sources.scratch import materialize, release, short_lived_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality model trained on ``sf_dir``. Duplicate rows are all kept or all dropped."""
    return keep_good_documents(docs, train_quality_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including identical rows, keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, including identical rows, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the target weights. A null language or source forms its own group."""
    return sample_mixture(docs, TRAINING_MIX, epoch_column=None)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, ``n_tokens``, packed ``token_ids`` and the ``decoded`` text."""
    return bpe.encode(
        repartition_if_small(docs),
        bpe.Tokenizer.load(spark, TOKENIZER_FILE),
        with_decoded=True,
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the shared directory."""
    docs = source_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_scratch() as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
