"""Tests that approximate price quantiles and distinct counts stay within their documented error bounds."""

import random
from collections import defaultdict

import numpy as np
import pytest

from sessionrank.operators.prices import edge_fractions
from sessionrank.plans import preparation, prices
from sessionrank.plans.shared_sql import CLICKOUT, LOGS, PRICES, entries
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.sample_data import START_TIMESTAMP, event, write_folder


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with enough distinct values that the sketches cannot retain them all."""
    rng = random.Random(8)

    def make_clickout(index):
        impressions = "|".join(str(rng.randrange(60_000)) for _ in range(10))
        item_prices = "|".join(str(int(rng.lognormvariate(9, 1))) for _ in range(10))
        context = {
            "user_id": f"u{index // 2}",
            "timestamp": START_TIMESTAMP + 9 * index,
            "platform": rng.choice(["AT", "NA"]),
        }
        return event(
            f"s{index}",
            1,
            reference=impressions[:4],
            impressions=impressions,
            prices=item_prices,
            **context,
        )

    return write_folder(
        tmp_path_factory.mktemp("crowded"),
        {"train_log": list(map(make_clickout, range(20_000)))},
    )


@pytest.fixture(params=["crowded_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    prices_sql = f"""
        WITH {LOGS}, {PRICES}
        SELECT coalesce(platform, '(all)'), list(price) FROM priced GROUP BY ROLLUP (platform)"""
    groups = dict(
        zip(*[column.to_pylist() for column in run_sql(prices_sql, folder).columns])
    )
    edges = defaultdict(list)
    for platform, edge, count, price in collect_sorted_rows(
        prices.approx_price_quantiles(spark, folder)
    ):
        values = np.array(groups[platform])
        fraction = edge_fractions()[edge]
        assert count == len(values)
        assert price in values
        assert np.mean(values < price) <= fraction + 0.001
        assert np.mean(values <= price) >= fraction - 0.001
        edges[platform].append(price)
    assert edges.keys() == groups.keys()
    for platform, actual in edges.items():
        assert actual == [
            min(groups[platform]),
            *sorted(actual[1:10]),
            max(groups[platform]),
        ]


def test_approx_bins_are_ordered_and_have_expected_proportions(
    spark, crowded_dir, work_dir
):
    binned_df = prices.approx_item_price_bins(spark, crowded_dir, work_dir=work_dir)
    means = run_sql(
        f"WITH {LOGS}, {PRICES} SELECT item_id, mean_price FROM item_means", crowded_dir
    )
    assert_same_rows(binned_df.drop("price_bin").toArrow(), means)
    bins = np.array(
        [row[1] for row in collect_sorted_rows(binned_df, "mean_price", "price_bin")]
    )
    assert np.all(np.diff(bins) >= 0)
    assert [np.mean(bins <= edge) for edge in range(11)] == pytest.approx(
        list(map(float, edge_fractions())), abs=0.001
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        WITH {LOGS}
        SELECT source, coalesce(day, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT session_id),
               count(DISTINCT reference) FILTER ({CLICKOUT}),
               coalesce(list_unique(flatten(list({entries("impressions")}) FILTER ({CLICKOUT}))), 0)
        FROM (SELECT *, make_timestamp(timestamp * 1000000)::DATE::VARCHAR AS day FROM logs)
        GROUP BY source, ROLLUP (day)"""
    expected = {("test", "all"): (0,) * 5}
    expected |= {
        row[:2]: row[2:]
        for row in zip(
            *[column.to_pylist() for column in run_sql(exact_sql, folder).columns]
        )
    }
    actual = {
        row[:2]: row[2:]
        for row in preparation.approx_log_cardinalities(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for period, (row_count, *distinct_counts) in expected.items():
        assert actual[period] == (
            row_count,
            *[pytest.approx(count, rel=0.05) for count in distinct_counts],
        )
