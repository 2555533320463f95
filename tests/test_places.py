"""Tests for place name resolution and tool call validation."""

import random
from collections import Counter

import pytest

from fareline.errors import InvalidInputError
from fareline.operators import requests as tools
from fareline.operators.places import build_place_index, with_location
from fareline.plans import requests as queries
from fareline.plans.quotes import request_features
from fareline.sources import schemas
from fareline.sources.tables import DEFAULT_ALIASES, read_aliases
from tests.comparing import collect_sorted_rows
from tests.samples import (
    ZONES,
    alias,
    make_tool_call,
    create_df,
    report,
    make_trip,
    make_zone,
)


def resolve(spark, texts, zones, aliases_df):
    input_df = create_df(
        spark, [{"text": text} for text in texts], schemas.schema(text=schemas.STRING)
    )
    resolved_rows = with_location(
        input_df,
        build_place_index(create_df(spark, zones, schemas.ZONES_SCHEMA), aliases_df),
        "text",
    ).collect()
    assert len(resolved_rows) == len(texts)
    return {row.text: (row.locationid, row.match_kind) for row in resolved_rows}


def test_match_precedence_is_alias_exact_substring_fallback(spark):
    zones = [
        make_zone(9, "Town"),
        make_zone(5, "Old Town"),
        make_zone(7, "OLD TOWN"),
        make_zone(4, "Quay 100%"),
        make_zone(3, None),
    ]
    aliases_df = create_df(
        spark,
        [alias("ot", "Old Town"), alias("quay", "Lost"), alias("o", "ot")],
        schemas.ALIASES_SCHEMA,
    )
    expected = {
        " OT\n": (5, "alias"),
        "town": (9, "exact"),
        "old town": (5, "exact"),
        "own": (5, "contains"),
        "0%": (4, "contains"),
        **dict.fromkeys(
            ["quay", "o", "t_wn", ".*", "old town road", " ", "", None], (1, "fallback")
        ),
    }
    assert resolve(spark, list(expected), zones, aliases_df) == expected


def test_default_aliases_resolve_to_target_zones(spark):
    ids_by_name = {
        name: zone_id
        for zone_id, name in enumerate(sorted(set(DEFAULT_ALIASES.values())), 10)
    }
    zones = [make_zone(zone_id, name) for name, zone_id in ids_by_name.items()]
    resolved = resolve(spark, list(DEFAULT_ALIASES), zones, read_aliases(spark, None))
    assert resolved == {
        text: (ids_by_name[target], "alias") for text, target in DEFAULT_ALIASES.items()
    }


def test_index_lookup_matches_brute_force_search(spark):
    rng = random.Random(11)

    def make_random_text(max_length):
        return "".join(rng.choices("aAb é🚕", k=rng.randint(0, max_length)))

    names_by_id = {zone_id: make_random_text(9).lower() for zone_id in range(2, 60)}
    texts = list({make_random_text(5) for _ in range(1500)})
    resolved = resolve(
        spark,
        texts,
        [make_zone(*entry) for entry in names_by_id.items()],
        create_df(spark, [], schemas.ALIASES_SCHEMA),
    )
    for text in texts:
        key = text.strip().lower()
        matches = sorted(
            (name != key, zone_id)
            for zone_id, name in names_by_id.items()
            if key and key in name
        )
        assert resolved[text][0] == (matches[0][1] if matches else 1), text


def test_unresolved_texts_share_ranks_on_ties(spark, tables):
    rng = random.Random(2)
    text_counts = Counter(
        {
            f"street {number}": rng.choice([1, 1, 2, 3, 4, 7, 8, 9, 64, 300])
            for number in range(60)
        }
    )
    calls = [
        make_tool_call(request_id, None, origin=text)
        for request_id, text in enumerate(text_counts.elements())
    ]
    ranked_df = queries.unresolved_place_texts(spark, tables(fare_requests=calls))
    expected = {
        text: 1 + sum(other > count for other in text_counts.values())
        for text, count in text_counts.items()
    }
    assert dict(collect_sorted_rows(ranked_df, "place_text", "use_rank")) == expected


def test_zone_lookup_audit_rejects_duplicate_ids(spark, tables):
    with pytest.raises(InvalidInputError, match="ids 2"):
        queries.zone_lookup_audit(
            spark, tables(taxi_zones=[*ZONES, make_zone(2, "Twin")])
        )


def test_request_validation_reports_first_failed_rule(spark, tables):
    calls = [
        make_tool_call(1, tools.WEATHER_FARE, destination="", distance_text="far"),
        make_tool_call(
            2, tools.BASIC_FARE, origin="", destination="", distance_text="far"
        ),
        make_tool_call(
            3, tools.COMPARE_MODELS, origin="", destination="", distance_text="far"
        ),
        make_tool_call(4, tools.WEATHER_STATS.upper()),
    ]
    assert collect_sorted_rows(
        queries.validate_fare_requests(spark, tables(fare_requests=calls))
    ) == [
        (1, "missing_argument", "origin,travel_hour,weather"),
        (2, "bad_distance", None),
        (3, "ok", None),
        (4, "unknown_tool", None),
    ]


def test_distance_falls_back_from_request_to_route_history_to_default(spark, tables):
    known_route = {"origin": "harbour", "destination": "old town"}
    calls = [
        make_tool_call(1, tools.BASIC_FARE, **known_route, distance_text="-3.5"),
        make_tool_call(
            2, tools.WEATHER_FARE, **known_route, distance_text="abc", weather="No RAIN"
        ),
        make_tool_call(3, tools.COMPARE_MODELS, **known_route, distance_text="9"),
        make_tool_call(4, tools.TRAVEL_TIME, origin="old town", destination="harbour"),
        make_tool_call(5, tools.ZONE_METRICS, **known_route),
    ]
    features_df = request_features(
        spark,
        tables(fare_requests=calls, taxi_trips=[make_trip()], daily_weather=[report()]),
    )
    assert sorted(
        collect_sorted_rows(
            features_df, "request_id", "hour", "distance", "distance_source", "prcp"
        )
    ) == [
        (1, 14, -3.5, "request", None),
        (2, 14, 2.0, "history", 0.5),
        (3, 17, 2.0, "history", 0.5),
        *[(4, hour, 5.0, "default", 0.0) for hour in (9, 14, 19)],
    ]
