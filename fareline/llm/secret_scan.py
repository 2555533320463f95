"""Detect credentials in documents: a broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib and then evaluated as a SQL expression. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.llm.secret_candidates import DICTIONARY, candidate_features
from fareline.sources import storage
from fareline.sources.workspace import materialize, new_work_dir

PREVIEW_CHARACTERS = 4


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as flat node arrays, indexed consecutively across trees.

    A leaf is its own child. ``shares`` holds the fraction of real secrets at each node.
    """

    dictionary: tuple[str, ...]
    depth: int
    roots: list[int]
    features: list[int]
    thresholds: list[float]
    lefts: list[int]
    rights: list[int]
    shares: list[float]

    def score(self, features: Column) -> Column:
        """Return the mean leaf probability for a feature array. The expression size does not grow with the forest."""
        feature = _array_literal(self.features)
        threshold = _array_literal(self.thresholds)
        left = _array_literal(self.lefts)
        right = _array_literal(self.rights)
        probability = _array_literal(self.shares)

        def descend(node: Column, _: Column) -> Column:
            return F.when(
                features[feature[node]] <= threshold[node], left[node]
            ).otherwise(right[node])

        def add_tree_score(total: Column, root: Column) -> Column:
            return (
                total
                + probability[
                    F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                ]
            )

        return F.aggregate(
            _array_literal(self.roots), F.lit(0.0), add_tree_score
        ) / len(self.roots)


def fit_secret_forest(
    findings: DataFrame,
    path: str | None = None,
    label_col: str = "is_secret",
    max_examples: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 8,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train a forest on labeled findings (value, before, after, path and a boolean label) and save it to ``path``.

    Samples at most ``max_examples`` findings by hash, up to half per class. Findings are deduplicated and those
    with a null label are ignored. Both classes must be present.
    """
    spark = findings.sparkSession
    path = path or new_work_dir(findings.sparkSession, "secret-forest")
    label_expr = F.col(label_col).cast("boolean").alias("label")
    labeled = findings.select("value", "before", "after", "path", label_expr).distinct()
    hashed = labeled.withColumn("draw", F.xxhash64("*"))
    samples = [
        hashed.filter(F.col("label") == label).orderBy("draw").limit(max_examples // 2)
        for label in (True, False)
    ]
    features = F.array(*candidate_features(dictionary).values())
    examples = (
        samples[0]
        .union(samples[1])
        .select(features.alias("features"), F.col("label").cast("double"), "draw")
    )
    # MLlib samples by partition and row position, so fix the bounded sample's order for reproducibility on any cluster.
    examples = materialize(
        examples.repartition(1).sortWithinPartitions("draw"), "secret-examples"
    )
    if examples.select("label").distinct().count() < 2:
        raise InvalidInputError(
            "The findings must include both real secrets and false alarms"
        )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
    )
    classifier.fit(
        examples.withColumn("features", array_to_vector("features"))
    ).write().save(f"{path}/trees")
    storage.write_metadata(
        spark,
        f"{path}/settings.json",
        {"dictionary": list(dictionary), "depth": max_depth},
    )
    return load_secret_forest(spark, path)


def load_secret_forest(spark: SparkSession, path: str) -> SecretForest:
    """Load a forest saved by ``fit_secret_forest``."""
    storage.require_inputs_exist(spark, f"{path}/settings.json")
    settings = storage.read_metadata(spark, f"{path}/settings.json")
    nodes = (
        spark.read.parquet(f"{path}/trees/data")
        .select("treeID", "nodeData.*")
        .orderBy("treeID", "id")
        .collect()
    )
    roots = [index for index, node in enumerate(nodes) if node.id == 0]
    return SecretForest(
        tuple(settings["dictionary"]),
        settings["depth"],
        roots,
        features=[max(node.split.featureIndex, 0) for node in nodes],
        thresholds=[
            (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
        ],
        lefts=[roots[node.treeID] + max(node.leftChild, node.id) for node in nodes],
        rights=[roots[node.treeID] + max(node.rightChild, node.id) for node in nodes],
        shares=[node.impurityStats[1] / sum(node.impurityStats) for node in nodes],
    )


def classify_candidates(
    candidates: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``is_secret`` to the output of ``find_candidates``. The threshold is inclusive.

    The value and its context are replaced with a ``preview`` of the value's first characters so that the report
    can be shared. Nulls are scored as empty strings.
    """
    features = F.array(*candidate_features(forest.dictionary).values())
    # Bind the features to a lambda argument so they are computed once rather than at every node.
    score = F.transform(F.array(features), forest.score)[0]
    scored = candidates.withColumns(
        {"preview": F.left("value", F.lit(PREVIEW_CHARACTERS)), "score": score}
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold).drop(
        "value", "before", "after"
    )


def _array_literal(values: Sequence[float]) -> Column:
    """Build an array literal that is sent to Spark as a single SQL expression."""
    return F.expr(
        f"array({', '.join(f'{value!r}D' if isinstance(value, float) else str(value) for value in values)})"
    )
