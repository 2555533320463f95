"""Model training, evaluation and cross-validation."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.errors import InvalidInputError
from fareline.functions.measures import r_squared, rmse
from fareline.models import batch_scoring, least_squares, trees
from fareline.models.features import LABEL, FeatureSet, get_zone_labels, row_weight
from fareline.models.placement import Census, task_count
from fareline.operators.sampling import FOLDS
from fareline.sources.schemas import DOUBLE, schema
from fareline.sources.sinks import load_model
from fareline.sources.workspace import checkpoint_rows, stored_meanwhile, new_work_dir

# Each concurrent tree fit caches its own binned copy of the training data on the executors.
CONCURRENT_FITS_SETTING = "spark.fareline.concurrentFits"
DEFAULT_CONCURRENT_FITS = 4


class RegressionMetrics(NamedTuple):
    """Evaluation metrics for a regression model. Undefined metrics are None."""

    rows: int
    rmse: float | None
    r2: float | None


class FittedModel(PipelineModel):
    """A pipeline model whose last stage also has a scoring function (``formula``) for ``batch_scoring.predict``."""

    def __init__(
        self,
        encoding: PipelineModel,
        features: FeatureSet,
        regressor: Model,
        formula: Callable,
    ) -> None:
        super().__init__([*encoding.stages, regressor])
        self._features, self._formula = features, formula

    def predictions(
        self,
        rows: DataFrame,
        names: Sequence[str] = ("prediction",),
        kept: Sequence[str] = (LABEL,),
    ) -> DataFrame:
        """Return the ``kept`` columns and the same predictions as ``transform``, at a fraction of the cost.

        With N output ``names``, boosted trees return staged predictions for the last N iterations.
        """
        numeric_cols = [
            F.col(name).cast("double").alias(f"input_{name}")
            for name in self._features.numbers
        ]
        zone_cols = (
            [F.col("pu_zone").alias("input_zone")] if self._features.has_zone else []
        )
        predict = partial(
            batch_scoring.predict,
            formula=self._formula,
            zones=get_zone_labels(self),
            kept=kept,
            names=names,
        )
        output_schema = schema(
            rows.select(*kept).schema, **dict.fromkeys(names, DOUBLE)
        )
        return rows.select(*kept, *numeric_cols, *zone_cols).mapInArrow(
            predict, output_schema
        )


def load_fitted_model(
    spark: SparkSession, path: str, features: FeatureSet
) -> PipelineModel:
    """Load a saved model trained on ``features``, enabling batch scoring if it is a supported random forest."""
    model = load_model(spark, path)
    *encoders, regressor = model.stages
    if not isinstance(regressor, RandomForestRegressionModel):
        return model
    stage_dir = PipelineSharedReadWrite.getStagePath(
        regressor.uid, len(encoders), len(model.stages), f"{path}/stages"
    )
    formula = trees.load_forest_scorer(
        spark, stage_dir, len(features.numbers), len(get_zone_labels(model))
    )
    return (
        FittedModel(PipelineModel(encoders), features, regressor, formula)
        if formula
        else model
    )


def predict_rows(model: PipelineModel, rows: DataFrame, *kept: str) -> DataFrame:
    """Some columns of the rows with their ``prediction``. Rows of zones that the model never learned are skipped."""
    if isinstance(model, FittedModel):
        return model.predictions(rows, kept=kept)
    return model.transform(rows).select(*kept, "prediction")


def score(model: PipelineModel, rows: DataFrame) -> RegressionMetrics:
    """Measure a model in one pass. Rows of zones that it never learned are skipped."""
    actual = F.col(LABEL)
    predicted = F.col("prediction")
    scored = predict_rows(model, rows, LABEL)
    return RegressionMetrics(
        *scored.agg(
            F.count("*"), rmse(actual, predicted), r_squared(actual, predicted)
        ).first()
    )


def get_max_concurrent_fits(spark: SparkSession) -> int:
    """Return the maximum number of models a job may fit concurrently."""
    return int(spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS)))


def run_fits(spark: SparkSession, fit_fns: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run model fits concurrently, starting them in order up to the concurrency limit."""
    return run_concurrently(spark, fit_fns, at_most=get_max_concurrent_fits(spark))


class Placed(NamedTuple):
    """Rows stored in ``folder`` as ``tasks`` partitions, with one bounded, sorted file per non-empty partition."""

    rows: DataFrame
    folder: str
    tasks: int

    @classmethod
    def store(cls, rows: DataFrame, row_stats: Census, width: int) -> "Placed":
        """Partition the rows using ``row_stats`` and write them to shared storage, so they survive executor loss."""
        return cls.write(
            row_stats.place(rows, width), task_count(row_stats.rows, width)
        )

    @classmethod
    def write(cls, rows: DataFrame, tasks: int) -> "Placed":
        """Write rows that are already split into ``tasks`` partitions and sorted."""
        path = new_work_dir(rows.sparkSession, "examples")
        output_df = rows.withColumn("task", F.spark_partition_id())
        output_df.write.option("maxRecordsPerFile", 0).parquet(path)
        return cls(
            rows.sparkSession.read.schema(output_df.schema).parquet(path), path, tasks
        )

    def files(self) -> RDD:
        """Return an RDD with the binary contents of each file."""
        return self.rows.sparkSession.sparkContext.binaryFiles(
            self.folder, self.tasks
        ).values()


class EncodedDataset:
    """Partitioned training data and its feature encoding, shared across learners. ``without`` is the held-out fold."""

    def __init__(
        self,
        dataset: Placed,
        features: FeatureSet,
        encoding: PipelineModel,
        without: int | None,
    ) -> None:
        self._placed = dataset
        self._features = features
        self.encoding = encoding
        self._without = without

    def fit(self, learner: Estimator) -> PipelineModel:
        """Fit a learner. The returned pipeline includes the encoding stages, so it accepts unencoded rows."""
        if trees.can_grow(learner):
            return self._grow([learner])[0]
        regressor = learner.copy().fit(self._vectors(learner))
        if least_squares.is_ordinary_least_squares(learner):
            slopes, zone_offsets = np.split(
                regressor.coefficients.toArray(), [len(self._features.numbers)]
            )
            scorer = partial(
                batch_scoring.of_line,
                intercept=regressor.intercept,
                prices=slopes,
                premiums=zone_offsets,
            )
            return FittedModel(self.encoding, self._features, regressor, scorer)
        return PipelineModel([*self.encoding.stages, regressor])

    def fit_nested(self, learners: Sequence[Estimator]) -> list[PipelineModel]:
        """Fit each learner, sharing one training run if all the others are subforests of the last."""
        if trees.can_grow(learners[-1]) and all(
            trees.is_subforest_of(learner, learners[-1]) for learner in learners[:-1]
        ):
            return self._grow(learners)
        return [self.fit(learner) for learner in learners]

    def _grow(self, learners: Sequence[Estimator]) -> list[PipelineModel]:
        spark = self._placed.rows.sparkSession
        features = self._features
        files = self._placed.files()
        ensemble = trees.grow(
            spark,
            learners[-1],
            files,
            features.numbers,
            get_zone_labels(self.encoding),
            self._without,
        )
        return [
            FittedModel(
                self.encoding, features, *trees.finish(spark, learner, *ensemble)
            )
            for learner in learners
        ]

    def _vectors(self, learner: Estimator) -> DataFrame:
        df, _, num_partitions = self._placed
        if self._without is not None:
            df = df.filter(F.col("fold") != self._without)
        if least_squares.is_ordinary_least_squares(learner):
            df = least_squares.build_coreset(df, self._features)
        if learner.hasParam("seed"):
            df = checkpoint_rows(
                df.repartitionById(num_partitions, "task").sortWithinPartitions(
                    *df.columns
                )
            )
        if isinstance(learner, RandomForestRegressor):
            # Bootstrap sampling draws individual rows, so replicate each row according to its weight.
            df = df.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "weight"))
            ).withColumn("weight", F.lit(1))
        return self.encoding.transform(df).select("features", LABEL, "weight")


class Fold(NamedTuple):
    """A cross-validation split: one validation fold, and the remaining folds with their own zone encoding."""

    others: EncodedDataset
    validation: DataFrame

    def rmse(self, learner: Estimator) -> float | None:
        """Fit on the training folds and return the validation RMSE, or None if there are no rows to score."""
        return self.errors([learner])[0]

    def errors(self, learners: Sequence[Estimator]) -> list[float | None]:
        """Return the validation RMSE of each learner. The largest learner should come last."""
        score_fns = [
            partial(score, model, self.validation)
            for model in self.others.fit_nested(learners)
        ]
        return [
            metrics.rmse
            for metrics in run_concurrently(self.validation.sparkSession, score_fns)
        ]


class TrainingSet(EncodedDataset):
    """The full training dataset, shuffled once. Rows may have an integer ``weight`` column.

    Set ``folded`` if a ``fold`` column assigns each row to a validation fold. Set ``is_stored`` if the rows come
    directly from a table, so they can be scanned repeatedly without being materialized.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        folded: bool = False,
        is_stored: bool = False,
    ) -> None:
        self._spark = rows.sparkSession
        cv_columns = [*features.columns, "fold"] if folded else []
        rows = rows.select(
            *(cv_columns or features.columns), LABEL, row_weight(rows).alias("weight")
        )
        # With a zone feature the rows are scanned three times, so materializing is cheaper than recomputing.
        with (
            stored_meanwhile(rows)
            if features.has_zone and not is_stored
            else nullcontext(rows)
        ) as rows:
            jobs = [partial(Census.of, rows), partial(features.fit_encoding, rows)]
            row_stats, encoding = run_concurrently(self._spark, jobs)
            dataset = Placed.store(
                rows,
                row_stats,
                width=len(features.numbers) + len(get_zone_labels(encoding)),
            )
        self.rows: int = row_stats.weight
        super().__init__(dataset, features, encoding, without=None)

    @property
    def stored(self) -> DataFrame:
        """The materialized features, labels and weights of all rows; cheaper to read than to recompute."""
        return self._placed.rows

    def fit(self, learner: Estimator) -> PipelineModel:
        """Fit a learner on the full dataset."""
        if not self.rows:
            raise InvalidInputError("There are no rows to train on")
        return super().fit(learner)

    def fit_each(self, learners: Mapping[str, Estimator]) -> dict[str, PipelineModel]:
        """Fit several learners concurrently."""
        fit_fns = [partial(self.fit, learner) for learner in learners.values()]
        return dict(zip(learners, run_fits(self._spark, fit_fns), strict=True))

    def folds(self) -> list[Fold]:
        """Build the cross-validation folds by filtering the stored rows, without repartitioning.

        The folds are shared; MLlib's ``CrossValidator`` would reread and repartition the rows for every learner.
        """
        df = self._placed.rows

        def build_fold(index: int) -> Fold:
            train_df = df.filter(F.col("fold") != index)
            dataset = EncodedDataset(
                self._placed,
                self._features,
                self._features.fit_encoding(train_df),
                without=index,
            )
            return Fold(dataset, df.filter(F.col("fold") == index))

        return run_concurrently(
            self._spark, [partial(build_fold, index) for index in range(FOLDS)]
        )
