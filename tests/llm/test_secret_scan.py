"""Tests for separating secrets from false positives. All credentials are synthetic and grant no access."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.llm.secret_candidates import (
    DICTIONARY,
    candidate_features,
    find_candidates,
)
from fareline.llm.secret_scan import (
    classify_candidates,
    fit_secret_forest,
    load_secret_forest,
)
from tests.comparing import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, create_df, with_conflicting_columns

FILES_SCHEMA = "doc_id long, source string, text string"


def made_up_file(number):
    """Generate a file row containing a secret if ``number`` is even, or a false positive if it is odd."""
    rng = random.Random(number)
    key = "".join(
        rng.choices(
            rng.choice(["0123456789abcdef", string.ascii_letters + string.digits]),
            k=rng.randint(20, 48),
        )
    )
    words = rng.sample([word for word in DICTIONARY if len(word) > 4], 4)
    true_positives = [
        ("app/config.py", f'api_key = "{key}"'),
        ("deploy.yaml", f"password: {key}"),
        ("notes", f"Bearer {key}"),
    ]
    false_positives = [
        ("app/config.py", f'api_key = "{"_".join(words)}"'),
        ("notes", f"commit {key}"),
        ("notes", "".join(map(str.title, words))),
        ("tests/fixtures.py", f'api_key = "{key}"'),
    ]
    path, line = rng.choice(false_positives if number % 2 else true_positives)
    return (
        number,
        path,
        f"{generate_text(number, 8)}\n{line}\n{generate_text(-number, 8)}",
    )


def scan_synthetic_files(spark, doc_ids):
    return find_candidates(create_df(spark, map(made_up_file, doc_ids), FILES_SCHEMA))


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    return str(tmp_path_factory.mktemp("secrets") / "forest")


@pytest.fixture(scope="module")
def forest(spark, stored):
    return fit_secret_forest(
        scan_synthetic_files(spark, range(1000)).withColumn(
            "is_secret", F.col("doc_id") % 2 == 0
        ),
        stored,
    )


def test_separates_held_out_secrets_from_false_positives(spark, forest):
    predictions = collect_sorted_rows(
        classify_candidates(scan_synthetic_files(spark, range(1000, 1400)), forest),
        "doc_id",
        "is_secret",
    )
    assert len(predictions) == 400
    assert (
        sum(is_secret == (doc_id % 2 == 0) for doc_id, is_secret in predictions) >= 392
    )


def test_column_expression_scores_match_saved_model(spark, forest, stored):
    candidates_df = scan_synthetic_files(spark, range(1000, 1100))
    features_df = candidates_df.withColumn(
        "features", array_to_vector(F.array(*candidate_features().values()))
    )
    expected_df = RandomForestClassificationModel.load(f"{stored}/trees").transform(
        features_df
    )
    scored_df = classify_candidates(candidates_df, load_secret_forest(spark, stored))
    assert_same_rows(
        collect_sorted_rows(scored_df, "doc_id", "score"),
        expected_df.select("doc_id", vector_to_array("probability")[1]).collect(),
    )


def test_report_omits_secret_values_and_uses_no_python_udfs(spark, forest):
    report_df = classify_candidates(scan_synthetic_files(spark, [0]), forest)
    assert report_df.columns == [
        "doc_id",
        "path",
        "start",
        "end",
        "preview",
        "score",
        "is_secret",
    ]
    assert not any(
        name in report_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "Pandas", "InArrow")
    )


def test_locates_candidates_in_edge_case_rows(spark, forest):
    key = "q7Zp3Lw9Xb2Rt5Yh8Kd1"
    text = f'é🚕\0 pw="a;b,c@d!e$1" db://me:s3cr3t!pw@host/x short=abc {key}==\n{generate_text(1, 100_000)} TOKEN={key}'
    rows = [
        *[(1, None, text)] * 2,
        (1, None, key),
        (None, "a", key),
        (2, "a", None),
        (3, "a", ""),
    ]
    candidates_df = find_candidates(
        with_conflicting_columns(create_df(spark, rows, FILES_SCHEMA))
    )
    values_by_offset = {
        text.index("a;b"): "a;b,c@d!e$1",
        text.index("s3c"): "s3cr3t!pw",
        text.index(key): f"{key}==",
        text.rindex(key): key,
    }
    expected = [
        (1, "", start, start + len(value), value)
        for start, value in values_by_offset.items()
    ]
    assert collect_sorted_rows(
        candidates_df, "doc_id", "path", "start", "end", "value"
    ) == sort_rows([*expected, (1, "", 0, 20, key), (None, "a", 0, 20, key)])
    assert all(
        0 <= row.score <= 1
        for row in classify_candidates(candidates_df, forest).collect()
    )


def test_empty_tables(spark, forest):
    assert classify_candidates(scan_synthetic_files(spark, []), forest).collect() == []
    with pytest.raises(InvalidInputError, match="both"):
        fit_secret_forest(
            scan_synthetic_files(spark, []).withColumn("is_secret", F.lit(True))
        )
