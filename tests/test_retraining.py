"""Tests for promoting and rejecting monthly candidates for the basic quote model."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from fareline.models import estimators, trees
from fareline.models.features import BASIC_QUOTE_FEATURES, LABEL
from fareline.models.growing import build_expanding_windows
from fareline.models.quotes import BASIC
from fareline.models.training import TrainingSet, score
from fareline.sources.sinks import load_model
from tests.samples import report

FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))

# Price per mile by arrival month: rises in February, stays flat in March, and reverts in April.
PRICES_BY_MONTH = {1: 2.0, 2: 4.0, 3: 4.0, 4: 2.0}
MILES = np.array([1.0, 2.0, 3.0])
RMS_MILES = float(np.sqrt(np.mean(MILES**2)))


def is_serving_model_for_month(spark, warehouse, month):
    serving_model, promoted_model = (
        load_model(spark, path)
        for path in (warehouse.quote_model(BASIC), warehouse.promoted_model(month))
    )
    return serving_model.uid == promoted_model.uid


@pytest.fixture
def rides(spark):
    """Generate 30,000 synthetic trips for each of three months, including 6,000 identical rows in January."""
    seed = F.when(F.col("id") >= 6_000, F.col("id")).otherwise(0)
    cardinalities = dict(
        zip(
            [*BASIC_QUOTE_FEATURES.numbers, "weight"],
            [2_000, 260, 260, 24, 7, 3],
            strict=True,
        )
    )
    df = spark.range(90_000).select(
        *(
            (F.pmod(F.xxhash64(seed, F.lit(name)), F.lit(size)) + 1).alias(name)
            for name, size in cardinalities.items()
        ),
        F.expr("make_date(2024, int(id / 30000) + 1, 1)").alias("month"),
    )
    df = df.withColumn("trip_distance", F.col("trip_distance") / 100)
    return df.withColumn(
        LABEL, F.expr("2.5 * trip_distance + pulocationid / 9 + hour % 5")
    )


def test_candidate_matches_model_trained_only_on_its_window(rides):
    (skewed_window,), learner = build_expanding_windows(
        rides, BASIC_QUOTE_FEATURES, "month", [FEBRUARY]
    ), estimators.boosted(1, 4)
    deduped_windows = build_expanding_windows(
        rides.distinct(), BASIC_QUOTE_FEATURES, "month", [FEBRUARY, MARCH, APRIL]
    )
    assert skewed_window.shared is None and all(
        window.shared for window in deduped_windows
    )
    for window in (skewed_window, *deduped_windows[:2]):
        standalone_model = TrainingSet(window.rows, BASIC_QUOTE_FEATURES).fit(learner)
        assert score(window.fit(learner), rides) == pytest.approx(
            score(standalone_model, rides), rel=1e-12
        )
