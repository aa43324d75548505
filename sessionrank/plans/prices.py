"""Jobs on displayed prices. All of them count every impression in both logs, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, posexplode

from sessionrank.config import PRICE_SPLITS
from sessionrank.functions.events import composite_key
from sessionrank.functions.frames import union_non_null
from sessionrank.operators import prices
from sessionrank.operators.encoding import fit_label_encoding
from sessionrank.plans.job import job
from sessionrank.session import run_concurrently
from sessionrank.sources.tables import TEST, TRAIN, Tables

ALL_PLATFORMS = "(all)"


@job
def item_price_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    n_splits: int = PRICE_SPLITS,
    work_dir: str | None = None
) -> DataFrame:
    """Compute each item's mean displayed price and exact quantile bin, and save them as model features."""
    tables = Tables(spark, data_dir, work_dir)
    binned_df = prices.bin_item_prices(tables.both_logs(), n_splits)
    return tables.workspace("item_price_bins", [TRAIN, TEST], n_splits).save(
        "item_prices", binned_df
    )


@job
def approx_item_price_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    n_splits: int = PRICE_SPLITS,
    work_dir: str | None = None
) -> DataFrame:
    """Bin items by mean price without a sort, using edges from a quantile sketch (rank error within 0.1%)."""
    tables = Tables(spark, data_dir, work_dir)
    binned_df = prices.bin_item_prices(
        tables.both_logs(), n_splits, estimate=True
    ).drop("impression_count")
    return tables.workspace("approx_item_price_bins", [TRAIN, TEST], n_splits).save(
        "item_prices", binned_df
    )


@job
def impression_price_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    n_splits: int = PRICE_SPLITS,
    work_dir: str | None = None
) -> DataFrame:
    """Assign each displayed price to its exact quantile bin, and save the result with the logs' label encodings."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("impression_price_bins", [TRAIN, TEST], n_splits)
    log = tables.both_logs()
    impressions = prices.priced_impressions(
        log, [composite_key().alias("clickout_key")]
    )
    binned_df, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "impression_prices", prices.bin_impression_prices(impressions, n_splits)
        ),
        lambda: workspace.save("labels", fit_label_encoding(log)),
    )
    return binned_df


@job
def price_distribution_summary(
    spark: SparkSession, data_dir: str, *, n_splits: int = PRICE_SPLITS
) -> DataFrame:
    """Compute exact summary statistics and bin-edge quantiles for displayed prices and item mean prices."""
    impressions = prices.priced_impressions(Tables(spark, data_dir).both_logs())

    def summarise(population: str, df: DataFrame, column: str) -> DataFrame:
        return prices.price_summary(df, column, n_splits).select(
            lit(population).alias("population"), "*"
        )

    return union_non_null(
        *run_concurrently(
            spark,
            lambda: summarise("impression", impressions, "price"),
            lambda: summarise(
                "item_mean", prices.mean_item_price(impressions), "mean_price"
            ),
        )
    )


@job
def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, n_splits: int = PRICE_SPLITS
) -> DataFrame:
    """Estimate the price bin edges in one pass, overall and per platform (rank error within 0.1%)."""
    impressions = prices.priced_impressions(
        Tables(spark, data_dir).both_logs(), ["platform"]
    )
    rollup_df = impressions.rollup("platform").agg(
        count("*").alias("price_count"),
        prices.estimated_edges("price", n_splits).alias("edges"),
    )
    edges = rollup_df.fillna({"platform": ALL_PLATFORMS}).select(
        "*", posexplode("edges").alias("edge", "price")
    )
    return edges.select("platform", "edge", "price_count", "price")


@job
def click_rate_by_position_and_price(
    spark: SparkSession, data_dir: str, *, n_splits: int = PRICE_SPLITS
) -> DataFrame:
    """Compute click-through rate by position and price bin to assess their value as features."""
    return prices.click_rates(Tables(spark, data_dir).both_logs(), n_splits)
