"""MLlib models for the two forecasts, their bundles and hold-out errors.

Demand uses one gradient-boosted tree regressor per product tier; the cleaning
interval uses a random forest. Training data is assembled with
``VectorAssembler`` and fitted by MLlib, which distributes the split search
over the cluster. Early stopping of the boosted trees watches a validation
slice taken from the end of the training period, never the test set.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from itertools import zip_longest

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.operators.features import CLEANING_FEATURES, DEMAND_FEATURES, TIERS
from crema.sources.tables import read_stored


@dataclass
class DemandParams:
    max_iter: int = 300
    step_size: float = 0.05
    max_depth: int = 6
    min_instances_per_node: int = 10
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    seed: int = 42
    validation_start: str = "2021-10-01"   # training rows from here on form the validation slice
    patience: int = 50                     # rounds without validation gain before stopping


@dataclass
class CleaningParams:
    num_trees: int = 200
    max_depth: int = 12
    min_instances_per_node: int = 5
    seed: int = 42


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def demand_matrix(df: DataFrame) -> DataFrame:
    """Demand features as doubles with NULL as 0, and the label."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}")
                            for c in DEMAND_FEATURES])


def cleaning_matrix(df: DataFrame) -> DataFrame:
    """Cleaning features as doubles with NULL as -1."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"x_{c}")
                            for c in CLEANING_FEATURES])


def best_rounds(errors: list[float], patience: int) -> int:
    """Number of boosting rounds to keep: the best round, stopping once ``patience``
    rounds in a row bring no gain."""
    best, best_at = float("inf"), 0
    for i, err in enumerate(errors):
        if err < best:
            best, best_at = err, i
        elif i - best_at >= patience:
            break
    return best_at + 1


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """A boosted model as it was after its first ``rounds`` rounds."""
    assembler, boosted = model.stages
    whole = boosted._java_obj
    shorter = SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        whole.uid(), whole.trees()[:rounds], whole.treeWeights()[:rounds])
    return PipelineModel([assembler, GBTRegressionModel(shorter.copy(whole.extractParamMap()))])


def fit_demand(train: DataFrame, params: DemandParams | None = None) -> PipelineModel:
    """Fit one tier's boosted trees with patience-based early stopping.

    Trees are fitted on the training rows before ``validation_start``; the error
    of every round on the later training rows (the validation slice, never the
    test period) picks the number of rounds, stopping after ``patience`` rounds
    without gain. The model keeps exactly that many of its rounds.
    """
    p = params or DemandParams()
    data = demand_matrix(train).withColumn("label", F.col("target_7d").cast("double"))
    in_validation = F.col("date") >= F.lit(p.validation_start).cast("date")
    fit_rows, validation = data.where(~in_validation).cache(), data.where(in_validation)
    if not fit_rows.limit(1).count():
        fit_rows, validation = data.cache(), None

    def fit(rounds: int) -> PipelineModel:
        gbt = GBTRegressor(
            featuresCol="features", labelCol="label", maxIter=rounds, stepSize=p.step_size,
            maxDepth=p.max_depth, minInstancesPerNode=p.min_instances_per_node,
            subsamplingRate=p.subsampling_rate, featureSubsetStrategy=p.feature_subset, seed=p.seed,
        )
        return Pipeline(stages=[_assembler([f"x_{c}" for c in DEMAND_FEATURES]), gbt]).fit(fit_rows)

    if validation is None or not validation.limit(1).count():
        return fit(p.max_iter)
    # Each round costs several jobs. A first fit is long enough to see boosting stop if its best round comes early,
    # within the patience; only if not, all rounds are grown, once.
    for window in sorted({min(p.max_iter, p.patience + max(p.patience, 10)), p.max_iter}):
        model = fit(window)
        errors = list(model.stages[-1].evaluateEachIteration(model.stages[0].transform(validation), "squared"))
        rounds = best_rounds(errors, p.patience)
        if len(errors) - rounds >= p.patience:
            break
    return first_rounds(model, rounds)


def fit_cleaning(train: DataFrame, params: CleaningParams | None = None) -> PipelineModel:
    p = params or CleaningParams()
    data = cleaning_matrix(train).withColumn("label", F.col("hours_until_next_cleaning").cast("double"))
    rf = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=p.num_trees, maxDepth=p.max_depth,
        minInstancesPerNode=p.min_instances_per_node, featureSubsetStrategy="all", seed=p.seed,
        # Every task holds the statistics of a whole batch of nodes, so larger batches save passes over
        # the data but fill the executors. Cached node ids cut the passes' cost; the fitted trees are the same.
        maxMemoryInMB=256, cacheNodeIds=True,
    )
    pipeline = Pipeline(stages=[_assembler([f"x_{c}" for c in CLEANING_FEATURES]), rf])
    return pipeline.fit(data.cache())


def predict(model: PipelineModel, rows: DataFrame, matrix, out: str = "prediction") -> DataFrame:
    """Model output floored at 0 (a NULL prediction stays NULL)."""
    scored = model.transform(matrix(rows))
    keep = [c for c in rows.columns]
    return scored.select(*keep, F.when(F.col("prediction").isNotNull(),
                                       F.greatest(F.col("prediction"), F.lit(0.0))).alias(out))


def importances(spark: SparkSession, name: str, model: PipelineModel, features: list[str]) -> DataFrame:
    """The model's feature importances (scaled to sum to 1) as a table; bounded by the feature count."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    # The values may end with the last feature that a tree uses.
    rows = [(name, f, float(v) / total) for f, v in zip_longest(features, values, fillvalue=0.0)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


@dataclass
class Bundle:
    """A trained model with what scoring needs: features, tier codes, periods and errors."""
    name: str
    model: PipelineModel
    features: list[str]
    meta: dict = field(default_factory=dict)

    def save(self, root: str, errors: DataFrame | None = None) -> str:
        """Write the bundle under ``root/<name>``; an existing bundle there is an error, not replaced."""
        path = os.path.join(root, self.name)
        self.model.write().save(os.path.join(path, "model"))
        spark = SparkSession.getActiveSession()
        info = {"name": self.name, "features": self.features, **self.meta}
        spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode("errorifexists").json(
            os.path.join(path, "info"))
        if errors is not None:
            errors.write.mode("errorifexists").parquet(os.path.join(path, "errors"))
        return path

    @staticmethod
    def load(root: str, name: str) -> tuple["Bundle", DataFrame | None]:
        spark = SparkSession.getActiveSession()
        path = os.path.join(root, name)
        model = PipelineModel.load(os.path.join(path, "model"))
        info = json.loads(spark.read.json(os.path.join(path, "info")).first()["info"])
        errors = read_stored(spark, os.path.join(path, "errors"))
        meta = {k: v for k, v in info.items() if k not in ("name", "features")}
        return Bundle(info["name"], model, info["features"], meta), errors


def whole_drinks(prediction: Column) -> Column:
    """A predicted number of drinks as a whole number, halves to even."""
    return F.rint(prediction).cast("long")


TIER_CODES = {tier: list(codes) for tier, codes in TIERS.items()}
