"""Quality label preparation for training the filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 25% evaluation holdout. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def mean_quality_by_document(labels_df: DataFrame) -> DataFrame:
    """Return the mean ``quality`` score per labelled ``doc_id``, ignoring rows with a null id or score."""
    scores_df = labels_df.select("doc_id", col("quality").cast("double")).dropna()
    return scores_df.groupBy("doc_id").agg(avg("quality").alias("quality"))
