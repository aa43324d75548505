"""Tests that token budgets are hierarchical and each leaf takes the shortest seeded prefix that meets its budget."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from sessionrank.llm import queries
from sessionrank.llm.mixing import (
    MixtureConfig,
    allocate_token_budgets,
    sample_mixture,
    distribute_budget,
)
from tests.comparison import physical_plan
from tests.llm import corpus

RECIPE = MixtureConfig(domain_of_source={"wiki": "books"}, tokens=400, max_epochs=1)


@pytest.mark.parametrize(
    ("available", "expected"),
    [
        ((999, 999, 999, 999), (50, 50, 100, 200)),
        ((10, 999, 999, 999), (10, 90, 100, 200)),
        ((10, 30, 999, 999), (10, 30, 160, 200)),
        ((10, 30, 60, 999), (10, 30, 60, 300)),
        ((10, 30, 60, 70), (10, 30, 60, 70)),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(available, expected):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", None, "a"),
        ("books", "en", "wiki"),
    ]
    assert allocate_token_budgets(dict(zip(leaves, available)), RECIPE) == dict(
        zip(leaves, expected)
    )


def test_path_weight_overrides_name_weight_and_zero_weight_excludes_leaf():
    available = {
        ("web", "en", "a"): 999,
        ("web", "de", "a"): 999,
        ("books", "de", "wiki"): 999,
    }
    config = replace(RECIPE, language_weights={"de": 0, ("web", "de"): 3})
    assert list(allocate_token_budgets(available, config).values()) == [100, 300, 0]


@settings(database=None)
@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 200)), min_size=1),
)
def test_distributes_full_budget_up_to_capacity(budget, children):
    weights, capacities = zip(*children)
    allocations = distribute_budget(budget, [*map(Fraction, weights)], capacities)
    assert sum(allocations) == min(budget, sum(capacities))
    assert all(
        0 <= allocation <= capacity
        for allocation, capacity in zip(allocations, capacities)
    )


def test_sample_mixture_matches_sequential_reference(spark, corpus_dir, corpus_rows):
    config = replace(queries.TRAINING_MIX, max_epochs=2.5)
    docs = queries.read_table(spark, corpus_dir, "documents")
    epoch_hashes = expr(
        f"transform(sequence(0, 2), e -> xxhash64({config.seed}, e, doc_id))"
    )
    sort_keys = dict(docs.select("doc_id", epoch_hashes).collect())
    token_counts = defaultdict(lambda: defaultdict(list))
    for doc_id, text, lang, source in corpus_rows:
        token_counts[config.path(lang, source)][doc_id].append(
            len(corpus.split_words(text))
        )
    expected = Counter()
    for path, budget in allocate_token_budgets(
        {path: sum(map(sum, counts.values())) for path, counts in token_counts.items()},
        config,
    ).items():
        for epoch in range(3):
            total_tokens = sum(map(sum, token_counts[path].values()))
            is_full_epoch = 0 < total_tokens <= budget
            for doc_id in sorted(
                token_counts[path], key=lambda doc_id: sort_keys[doc_id][epoch]
            ):
                if is_full_epoch or budget > 0:
                    expected[doc_id, *path[1:], epoch] = len(token_counts[path][doc_id])
                    budget -= sum(token_counts[path][doc_id])
    mixed = sample_mixture(docs, config)
    assert mixed.columns == docs.columns
    assert (
        Counter(map(tuple, mixed.select("doc_id", "lang", "source", "epoch").collect()))
        == expected
    )
    assert {epoch for *_, epoch in expected} == {
        0,
        1,
        2,
    } and "hashpartitioning" not in physical_plan(mixed)


def test_training_mixture_matches_domain_weights(spark, small_dir):
    totals = dict(
        queries.training_mixture(spark, small_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: tokens / sum(totals.values()) for domain, tokens in totals.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "reference": 0.3, "forums": 0.2}, abs=0.03
    )


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.training_mixture(spark, empty_corpus_dir).collect() == []
