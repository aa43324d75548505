"""Tests for the neural networks and property forecast: gradients, held-out accuracy and checkpoints."""

import random

import numpy as np
import pytest

from sessionrank.config import TrainingConfig
from sessionrank.models import forecast
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.evaluation import accuracy
from sessionrank.schemas import CLICKOUT
from sessionrank.sources.tables import ITEMS, TEST, TRAIN
from tests.comparison import collect_sorted_rows
from tests.sample_data import (
    IMAGE,
    START_TIMESTAMP,
    as_frame,
    event,
    items,
    write_folder,
)

FAST_TRAINING_CONFIG = TrainingConfig(
    epochs=4, shards=2, learning_rate=0.01, weight_penalty=0.1
)


@pytest.fixture(scope="module")
def ordered_dir(tmp_path_factory):
    """Write sessions that end in a clickout exactly when item 1 precedes item 2, so order is the only signal."""
    rng = random.Random(4)

    def make_log(num_sessions):
        rows = []
        for i in range(num_sessions):
            visited = rng.sample("12345", 5)
            last_action = CLICKOUT if visited.index("1") < visited.index("2") else IMAGE
            for step, item in enumerate(visited, 1):
                action = last_action if step == 5 else IMAGE
                rows.append(
                    event(f"s{i}", step, action, item, timestamp=START_TIMESTAMP + i)
                )
        return rows

    catalogue = items({item: f"common|only {item}" for item in range(1, 6)})
    return write_folder(
        tmp_path_factory.mktemp("ordered"),
        {TRAIN: make_log(1501), TEST: make_log(200), ITEMS: catalogue},
    )


def test_forecast_captures_long_range_dependency(spark):
    """Each session ends with a click on its first item, viewed eight events earlier."""
    first_items = {f"s{i}": str(1 + i % 2) for i in range(200)}
    rows = [
        event(session_id, step, IMAGE, "3" if step > 1 else first_items[session_id])
        for session_id in first_items
        for step in range(1, 9)
    ]
    log_df = as_frame(
        spark,
        TRAIN,
        rows
        + [
            event(session_id, 9, reference=item)
            for session_id, item in first_items.items()
        ],
    )
    catalogue = Catalogue.encode(
        as_frame(spark, ITEMS, items({1: "one", 2: "two", 3: "filler"}))
    )
    examples = forecast.build_forecast_examples(log_df, catalogue)
    forecasts_df = forecast.apply_forecast(
        examples, forecast.fit_forecast(examples, catalogue.vocabulary), 3
    )
    (_, score_when_absent), (_, score_when_present) = collect_sorted_rows(
        forecasts_df.where("property = 'one'").select("actual", "forecast").distinct()
    )
    assert score_when_present > score_when_absent + 0.01
