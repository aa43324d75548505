"""Parse, validate and explode the packed prediction lists produced by scorers.

A *pool* is the group of rows that share a file name and event key. It almost always contains one
row, but this is not guaranteed, so aggregation and ranking support pools of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    signum,
    size,
    struct,
    when,
)

from sessionrank.config import DEFAULT_CONFIDENCE, ConfidenceConfig
from sessionrank.functions.frames import collect_at_most, evaluate_once
from sessionrank.functions.lists import split_on_spaces, join_with_spaces
from sessionrank.functions.numbers import (
    decimal_digits,
    has_catastrophic_cancellation,
    leading_exponent,
    shift_decimal_point,
    sign_of_digit_sum,
    sum_decimal_digits,
)
from sessionrank.operators.candidates import confidence_flags
from sessionrank.operators.skew import lookup, repartition_if_small, ensure_materialized
from sessionrank.operators.windows import group_rank
from sessionrank.schemas import POOL_KEY, UNREADABLE_ROW
from sessionrank.sources.scratch import materialize

MAX_FILES = 10_000

_FAULT_TYPES = ["missing_list", "unequal_lists", "bad_score"]
_LIST_COLUMNS = ["item_recommendations", "item_probs"]
# Scores with a base-10 exponent beyond +/- this value are rescaled before summation or division.
_EXTREME_EXPONENT = 280


def rows_per_file(predictions: DataFrame) -> dict[str, int]:
    """Return the row count per file, sorted by file name in code point order."""
    return dict(
        sorted(
            collect_at_most(
                predictions.groupBy("file_name").count(), MAX_FILES, "prediction files"
            )
        )
    )


def file_names(predictions: DataFrame) -> list[str]:
    """Return the prediction file names in code point order."""
    return list(rows_per_file(predictions))


def truncate_to_equal_length(predictions: DataFrame) -> DataFrame:
    """Truncate each row's item and score lists to the shorter length, so a mismatch does not reject the row."""
    arrays = {name: split_on_spaces(name) for name in _LIST_COLUMNS}
    length = least(*map(size, arrays.values()))
    return predictions.withColumns(
        {
            name: join_with_spaces(F.slice(array, 1, length))
            for name, array in arrays.items()
        }
    )


def parse_predictions(predictions: DataFrame) -> DataFrame:
    """Add the ``items``, ``numbers`` (raw score strings) and ``scores`` arrays, and a ``fault`` for invalid rows.

    Input that is already parsed is returned unchanged, so each file only needs to be parsed once.
    """
    if "fault" in predictions.columns:
        return predictions
    raw_scores = split_on_spaces("item_probs")
    tokenized = evaluate_once(
        repartition_if_small(predictions),
        items=split_on_spaces("item_recommendations"),
        numbers=raw_scores,
    )
    parsed = evaluate_once(tokenized, scores=col("numbers").try_cast("array<double>"))
    fault_sql = """
        CASE WHEN size(items) = 0 OR size(numbers) = 0 THEN 'missing_list'
             WHEN size(items) != size(numbers) THEN 'unequal_lists'
             WHEN item_probs RLIKE '[^0-9eE+. -]' OR sort_array(scores)[0] IS NULL
                  OR greatest(array_max(scores), -array_min(scores)) = double('inf') THEN 'bad_score'
        END
    """
    return parsed.withColumn("fault", expr(fault_sql))


def filter_well_formed(predictions: DataFrame) -> DataFrame:
    """Return the parsed rows with non-empty, equal-length lists and only finite scores."""
    return (
        parse_predictions(predictions)
        .where(isnull("fault"))
        .drop("fault", UNREADABLE_ROW, *_LIST_COLUMNS)
    )


def filter_rejected(predictions: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw columns and ``fault``."""
    return (
        parse_predictions(predictions)
        .where(isnotnull("fault"))
        .drop("items", "numbers", "scores")
    )


def filter_by_pools(predictions: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the well-formed rows that belong to ``pools``, with their original columns."""
    parsed = parse_predictions(lookup(predictions, pools, POOL_KEY, "left_semi"))
    return parsed.where(isnull("fault")).select(*predictions.columns)


def _magnitude() -> Column:
    return greatest(array_max("scores"), -array_min("scores"))


def _is_extreme() -> Column:
    """Check whether a row's scores are large or small enough to risk double overflow or underflow in totals."""
    has_nonzero_score = array_join("numbers", " ").rlike("(^| )[+-]?[0.]*[1-9]")
    return (_magnitude() > 10.0**_EXTREME_EXPONENT) | (
        _magnitude() < 10.0**-_EXTREME_EXPONENT
    ) & has_nonzero_score


def drop_unused_text(parsed: DataFrame) -> DataFrame:
    """Clear the raw strings that row-wise blending does not read, before parsed rows are materialized.

    Only rejected rows need their raw lists. Score strings are only needed for scores that can cancel or are extreme.
    """
    raw_lists = {name: when(isnotnull("fault"), col(name)) for name in _LIST_COLUMNS}
    is_numerically_safe = (array_min("scores") >= 0) & array_max("scores").between(
        10.0**-_EXTREME_EXPONENT, 10.0**_EXTREME_EXPONENT
    )
    return parsed.withColumns(
        raw_lists
        | {"numbers": when(is_numerically_safe, F.array()).otherwise(col("numbers"))}
    )


def _rescale_scores(parsed: DataFrame) -> DataFrame:
    """Divide scores by ``10 ** _place`` in rows where ``_place`` is not null."""
    needs_rescale = isnotnull("_place")
    shifted_numbers = shift_decimal_point("numbers", "_place")
    rescaled = {
        "numbers": shifted_numbers,
        "scores": shifted_numbers.try_cast("array<double>"),
    }
    updates = {
        name: when(needs_rescale, value).otherwise(col(name))
        for name, value in rescaled.items()
    }
    return parsed.withColumns(updates).drop("_place")


def rescale_rows(parsed: DataFrame) -> DataFrame:
    """Rescale rows with extreme scores to a magnitude near 1, preserving normalized scores and the total's sign."""
    return _rescale_scores(
        evaluate_once(parsed, _place=when(_is_extreme(), leading_exponent("numbers")))
    )


def rescale_pools(parsed: DataFrame) -> DataFrame:
    """Rescale as in ``rescale_rows``, with one factor per pool. Rescaled rows keep the originals in ``given_scores``."""
    parsed = ensure_materialized(parsed)
    extreme_keys = parsed.where(_is_extreme()).select(*POOL_KEY)
    if extreme_keys.isEmpty():
        return parsed.withColumn("given_scores", lit(None).cast("array<double>"))
    pools = lookup(parsed, extreme_keys.distinct(), POOL_KEY, "left_semi").groupBy(
        *POOL_KEY
    )
    exponents = pools.agg(F.max(leading_exponent("numbers")).alias("_place")).where(
        F.abs("_place") >= _EXTREME_EXPONENT
    )
    with_exponent = lookup(parsed, exponents, POOL_KEY)
    return _rescale_scores(
        with_exponent.withColumn(
            "given_scores", when(isnotnull("_place"), col("scores"))
        )
    )


def with_row_total(parsed: DataFrame) -> DataFrame:
    """Add ``row_total``, falling back to exact decimal summation on catastrophic cancellation."""
    exact_sum = sum_decimal_digits(decimal_digits("numbers"))
    total = aggregate(
        "scores",
        lit(0.0),
        lambda acc, score: acc + score,
        lambda acc: when(
            has_catastrophic_cancellation(acc, _magnitude()), exact_sum
        ).otherwise(acc),
    )
    return evaluate_once(parsed, row_total=total)


def summarise_pools(
    parsed: DataFrame, confidence: ConfidenceConfig = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute ``row_count``, ``entry_count``, ``best_score``, exact ``total_score`` and confidence flags per pool."""
    pools = with_row_total(parsed).groupBy(*POOL_KEY)
    pools = materialize(
        pools.agg(
            count("*").alias("row_count"),
            F.sum(size("scores")).alias("entry_count"),
            F.max(array_max("scores")).alias("best_score"),
            F.sum("row_total").alias("total_score"),
            has_catastrophic_cancellation(
                F.sum("row_total"), F.sum(F.abs("row_total"))
            ).alias("cancelled"),
        )
    )
    imprecise_pools = pools.where("cancelled")
    if not imprecise_pools.isEmpty():
        digits = lookup(parsed, imprecise_pools, POOL_KEY, "left_semi").select(
            *POOL_KEY, inline(decimal_digits("numbers"))
        )
        digit_sums = digits.groupBy(*POOL_KEY, "place").agg(
            F.sum("digit").alias("digit")
        )
        exact_sum = sum_decimal_digits(collect_list(struct("place", "digit")))
        exact_totals = digit_sums.groupBy(*POOL_KEY).agg(exact_sum.alias("total_score"))
        pools = pools.where("NOT cancelled").unionByName(
            imprecise_pools.drop("total_score").join(exact_totals, POOL_KEY)
        )
    return pools.drop("cancelled").withColumns(
        confidence_flags(col("best_score"), col("total_score"), confidence)
    )


def unpack_predictions(parsed: DataFrame) -> DataFrame:
    """Explode well-formed rows into one row per entry, with a 1-based ``position``, ``item_id`` and ``score``."""
    entries = parsed.select("*", posexplode("items").alias("position", "item_id"))
    entries = entries.withColumns(
        {"score": get("scores", "position"), "position": col("position") + 1}
    )
    return entries.drop("items", "numbers", "scores")


def rank_entries(parsed: DataFrame) -> DataFrame:
    """Explode well-formed rows and rank within each pool by descending score, then position, then item ID string."""
    order = [desc("score"), "position", "item_id"]
    return group_rank(
        parsed.drop("numbers"),
        POOL_KEY,
        order,
        prepare=unpack_predictions,
        weight=size("items"),
    )


def with_pool_columns(
    parsed: DataFrame, *columns: str, confidence: ConfidenceConfig = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Join the given ``summarise_pools`` columns back onto each pool's rows."""
    parsed = ensure_materialized(parsed)
    return lookup(
        parsed,
        summarise_pools(parsed, confidence).select(*POOL_KEY, *columns),
        POOL_KEY,
    )


def normalize_scores(entries: DataFrame, total_column: str) -> DataFrame:
    """Add ``share``: the score divided by its total, even a tiny or negative one, or 0 if the total is 0."""
    total = col(total_column)
    return entries.withColumn(
        "share", when(total != 0, col("score") / total).otherwise(0.0)
    )


def count_rows_by_status(predictions: DataFrame) -> DataFrame:
    """Count each file's rows by validation status, along with its duplicate event keys."""
    parsed = parse_predictions(predictions).withColumn(
        "scores", when(isnull("fault"), col("scores"))
    )
    sign = when(
        col("row_total") == 0, sign_of_digit_sum(decimal_digits("numbers"))
    ).otherwise(signum("row_total"))
    status = coalesce(
        "fault",
        when(sign == 0, "zero_total")
        .when(sign < 0, "negative_total")
        .otherwise("good"),
    )
    statuses = [*_FAULT_TYPES, "zero_total", "negative_total", "good"]
    pools = (
        with_row_total(rescale_rows(parsed))
        .withColumn("state", status)
        .groupBy(*POOL_KEY)
    )
    pools = pools.agg(
        count("*").alias("rows"),
        *[count_if(col("state") == name).alias(name) for name in statuses],
    )
    return pools.groupBy("file_name").agg(
        F.sum("rows").alias("row_count"),
        *[F.sum(name).alias(name) for name in statuses],
        count_if(col("rows") > 1).alias("repeated_keys"),
    )
