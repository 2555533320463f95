"""Check that quote queries parse the raw trips only once, regardless of how many training steps use them."""

from pathlib import Path

import pytest

from fareline.operators import requests as tools
from fareline.plans import quotes as queries
from fareline.plans import streams
from tests.samples import make_tool_call, report, make_tariff_trips

CALLS = [make_tool_call(1, tools.COMPARE_MODELS)]


@pytest.fixture
def readable_once(tables, monkeypatch):
    """Return a table writer whose raw trips file is deleted on the first `_history` call, so a rescan fails."""

    def write_tables(**rows):
        input_dir = tables(
            taxi_trips=make_tariff_trips(60), daily_weather=[report()], **rows
        )
        original_history = queries._history

        def history_without_raw_trips(*args):
            Path(input_dir, "taxi_trips.parquet").unlink(missing_ok=True)
            return original_history(*args)

        monkeypatch.setattr(queries, "_history", history_without_raw_trips)
        return input_dir

    return write_tables


def test_backtest_scans_raw_trips_once(spark, readable_once):
    assert (
        queries.quote_backtest(spark, readable_once()).filter("rmse >= 0").count() == 4
    )


def test_rain_comparisons_scan_raw_trips_once(spark, readable_once):
    (quote,) = queries.compare_rain_quotes(
        spark, readable_once(fare_requests=CALLS)
    ).collect()
    assert quote.basic_estimate > 0 and quote.rain_effect == 0


def test_streaming_replies_scan_raw_trips_once(spark, readable_once):
    (reply,) = streams.stream_tool_replies(
        spark, readable_once(fare_requests=CALLS)
    ).collect()
    assert reply.status == "ok"
