"""Grown trees, and their form as MLlib models, which score, explain, save and load as any other."""

import json
import time
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.models.histograms import Bins, Route
from fareline.sources import storage
from fareline.sources.sinks import write_table
from fareline.sources.workspace import get_shared_dir

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class Node:
    """A node of a tree. If it is split, ``at`` a bin, the rows with ``feature`` above ``threshold`` go to the right."""

    mean: float = 0.0
    at: int = -1
    feature: int = -1
    threshold: float = 0.5
    gain: float = -1.0
    children: list["Node"] = field(default_factory=list)
    moments: np.ndarray | None = None

    def split(
        self, bins: Bins, at: int, gain: float, left: complex, right: complex
    ) -> list["Node"]:
        """Split at a bin if that gains anything; return the children, the lighter one first."""
        self.mean = _mean(left + right)
        if gain > 0:
            self.at, self.feature, self.gain = at, int(bins.features[at]), gain
            if self.feature < len(bins.thresholds):
                self.threshold = float(
                    bins.thresholds[self.feature][at - bins.starts[self.feature]]
                )
            self.children = [Node(_mean(left)), Node(_mean(right))]
        return self.children if left.real <= right.real else self.children[::-1]

    def nodes(self) -> list["Node"]:
        """This node and all below it, parents first."""
        return [self, *(node for child in self.children for node in child.nodes())]

    def leaves(self) -> list["Node"]:
        """The nodes that are not split."""
        return [node for node in self.nodes() if not node.children]

    def depth(self) -> int:
        """The number of levels below this node."""
        return max((child.depth() + 1 for child in self.children), default=0)

    def cut(self, depth: int) -> "Node":
        """A copy of a measured tree that ends so many levels below this node."""
        if depth and self.children:
            return replace(
                self, children=[child.cut(depth - 1) for child in self.children]
            )
        return Node(self.mean, moments=sum(leaf.moments for leaf in self.leaves()))

    def route(self, deepest: list["Node"] | None = None) -> Route:
        """The way from this root to some of its ``deepest`` nodes, no two of them siblings, or else to all leaves."""
        levels, nodes, places = [], [self], {id(self): 0}
        while split := [node for node in nodes if node.children]:
            levels.append(np.full(2 ** len(levels), -1))
            for node in split:
                levels[-1][places[id(node)]] = node.at
                for side, child in enumerate(node.children):
                    places[id(child)] = places[id(node)] + side * len(levels[-1])
            nodes = [child for node in split for child in node.children]
        wanted = np.array([places[id(node)] for node in deepest or self.leaves()])
        last = levels.pop() if deepest and levels else None
        numbers = np.zeros(2 ** len(levels), np.min_scalar_type(len(wanted)))
        numbers[wanted % len(numbers)] = np.arange(len(wanted))
        is_left = None if last is None else np.isin(np.arange(len(last)), wanted)
        return Route(levels, numbers, len(wanted), last, is_left)


def as_mllib_model(
    spark: SparkSession, learner: Estimator, roots: list[Node], width: int
) -> Model:
    """The learner's model with these trees. MLlib takes finished trees only in its saved form."""
    is_boosted = isinstance(learner, GBTRegressor)
    kind = GBTRegressionModel if is_boosted else RandomForestRegressionModel

    def description(name: str, uid: str, settings: dict, **more: int) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        named = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "paramMap": settings,
            "defaultParamMap": {},
        }
        return json.dumps(origin | named | more)

    settings = {param.name: value for param, value in learner.extractParamMap().items()}
    shared = {
        name: settings[name] for name in ("labelCol", "maxBins", "maxDepth", "seed")
    }
    rate = learner.getStepSize() if is_boosted else 1.0
    trees = [
        (
            tree,
            description("DecisionTreeRegressionModel", f"{learner.uid}_{tree}", shared),
            rate if tree else 1.0,
        )
        for tree in range(len(roots))
    ]
    nodes = [
        (tree, node) for tree, root in enumerate(roots) for node in _node_rows(root)
    ]
    whole = description(
        kind.__name__, learner.uid, settings, numFeatures=width, numTrees=len(roots)
    )
    with storage.temporary_folder(spark, get_shared_dir(spark)) as folder:
        storage.write_bytes(spark, f"{folder}/metadata/part-00000", whole.encode())
        write_table(
            _create_dataframe(spark, trees, _TREE_METADATA_SCHEMA),
            f"{folder}/treesMetadata",
        )
        write_table(_create_dataframe(spark, nodes, _NODE_SCHEMA), f"{folder}/data")
        return kind.load(folder)


def read_trees(
    spark: SparkSession, folder: str, numbers: int, zones: int
) -> tuple[list[Node], Bins] | None:
    """The trees of a saved MLlib model with bins between all their thresholds; None if any splits by category."""
    stored = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    columns = [
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "split.numCategories",
    ]
    rows = (
        stored.selectExpr(
            *columns, "get(split.leftCategoriesOrThreshold, 0) AS threshold"
        )
        .toArrow()
        .to_pylist()
    )
    splits = [row for row in rows if row["leftChild"] >= 0]
    if any(row["numCategories"] >= 0 for row in splits):
        return None
    tested = [
        [row["threshold"] for row in splits if row["featureIndex"] == column]
        for column in range(numbers)
    ]
    bins = Bins.of(list(map(np.unique, tested)), zones, range(zones - 1))
    nodes = {(row["treeID"], row["id"]): Node(row["prediction"]) for row in rows}
    for row in splits:
        node = nodes[row["treeID"], row["id"]]
        feature = row["featureIndex"]
        node.children = [
            nodes[row["treeID"], row[side]] for side in ("leftChild", "rightChild")
        ]
        node.feature, node.threshold = feature, row["threshold"]
        within = (
            bins.thresholds[feature].searchsorted(node.threshold)
            if feature < numbers
            else feature - numbers
        )
        node.at = int(bins.starts[min(feature, numbers)] + within)
    return [nodes[tree, number] for tree, number in sorted(nodes) if number == 0], bins


def _mean(total: complex) -> float:
    return total.imag / total.real if total.real else 0.0


def _node_rows(root: Node) -> list[tuple]:
    nodes, rows = root.nodes(), []
    numbers = {id(node): number for number, node in enumerate(nodes)}
    for node in reversed(nodes):
        if node.children:
            node.moments = sum(child.moments for child in node.children)
        weight, total, squares, count = node.moments.tolist()
        mean, variance = (
            (total / weight, max(squares - total**2 / weight, 0.0) / weight)
            if weight
            else (0.0, 0.0)
        )
        left, right = [numbers[id(child)] for child in node.children] or (-1, -1)
        split = (node.feature, [node.threshold] if node.children else [], -1)
        moments = [weight, total, squares]
        rows.append(
            (
                numbers[id(node)],
                mean,
                variance,
                moments,
                int(count),
                node.gain,
                left,
                right,
                split,
            )
        )
    return rows


def _create_dataframe(
    spark: SparkSession, rows: list[tuple], columns: str
) -> DataFrame:
    records = pa.array(
        rows, pa.struct(list(to_arrow_schema(StructType.fromDDL(columns))))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(records)).coalesce(1)
