"""Random forest fitted to an additive model's residuals to capture patterns such as interactions.

Trees cannot handle factors with millions of levels, so the additive model fits those and its
effects become numeric features. Training uses out-of-fold effects and residuals; otherwise the
forest would learn to undo the shrinkage of rare levels.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite
from starcast.models.additive import AdditiveModel, fit
from starcast.models.split import SEED
from starcast.models.tuning import NUM_FOLDS, tune_across_folds
from starcast.operators.cells import row_count, aggregate_to_cells
from starcast.operators.counting import hash_bucket
from starcast.session import run_concurrently, small_table
from starcast.sources.scratch import checkpoint
from starcast.sources.table import Output

NUM_TREES = 12
CANDIDATE_DEPTHS = (5, 8)
MIN_ROWS_PER_LEAF = 20

# Start with a few small partitions, and add more only once those reach the maximum row count.
_FIRST_TASKS = 16
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 500_000

# Lower than any real feature value, so a single tree split can isolate missing values.
_MISSING_SENTINEL = -1e9


@dataclass(frozen=True)
class ResidualForest:
    """An additive ``base`` model plus ``weight`` times a forest's predicted residual.

    ``forest`` is ``None`` if the training set was empty.
    """

    base: AdditiveModel
    features: Sequence[str]
    forest: RandomForestRegressionModel | None = None
    weight: float = 0.0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, which is finite even for missing features or unseen levels."""
        examples_df, input_columns = _build_examples(self.base, df, self.features)
        prediction = F.col("base")
        if self.forest:
            examples_df = self.forest.transform(
                _with_feature_vector(examples_df, input_columns)
            )
            prediction += self.weight * F.col("prediction")
        return examples_df.select(*df.columns, prediction.alias("pred"))

    def save(self, output: Output) -> None:
        """Write the artifacts to a new directory, then point the ``forest_model`` table at it."""
        model_dir = f"forest_parts/{uuid.uuid4().hex}"
        writes = [partial(self.base.save, output.table(f"{model_dir}/base"))]
        if self.forest:
            writes.append(
                partial(self.forest.save, f"{output.path}/{model_dir}/forest")
            )
        run_concurrently(output.spark, writes)
        metadata = [
            (model_dir, list(self.features), self.weight if self.forest else None)
        ]
        schema = "parts string, features array<string>, weight double"
        output.table("forest_model").replace(
            small_table(output.spark, metadata, schema)
        )

    @classmethod
    def load(cls, output: Output) -> "ResidualForest":
        """Load the most recently saved model from ``output``."""
        model_dir, features, weight = output.table("forest_model").read().first()
        base = AdditiveModel.load(output.table(f"{model_dir}/base"))
        path = f"{output.path}/{model_dir}/forest"
        forest = RandomForestRegressionModel.load(path) if weight is not None else None
        return cls(base, features, forest, weight or 0.0)


def fit_residual_forest(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    features: Sequence[str],
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    seed: int = SEED,
    id_column: str = "row_id",
) -> ResidualForest:
    """Tune the forest's depth and weight on a holdout fold, then refit on all of ``df``.

    The base model's penalties are cross-validated. ``features`` must be numeric. ``df`` is scanned
    twice. The result depends on the data and seed, not on storage layout or cluster size.
    """
    spark = df.sparkSession
    folds_df = df.withColumn("fold", hash_bucket([F.lit(seed), id_column], NUM_FOLDS))
    cells = checkpoint(
        aggregate_to_cells(
            folds_df, [*factors, F.col("fold").alias("own_fold")], target
        )
    )
    tuning = tune_across_folds(cells, factors, NUM_FOLDS)
    base = fit(cells, tuning.model.penalties)
    out_of_fold_model = tuning.model
    fold_sizes = dict(cells.groupBy("own_fold").agg(row_count()).collect())
    num_rows = sum(fold_sizes.values())
    if not num_rows:
        return ResidualForest(base, features)
    # Hold out the second-largest fold so the training set is never empty, even for tiny inputs.
    is_holdout = (
        F.col("fold")
        == sorted(range(NUM_FOLDS), key=lambda fold: fold_sizes.get(fold, 0))[-2]
    )

    # The forest samples rows by position, so make partitioning and row order deterministic.
    features_df, input_columns = _build_examples(out_of_fold_model, folds_df, features)
    label = F.zeroifnull(F.col(target) - F.col("base")).alias("label")
    sorted_df = (
        features_df.select(id_column, "fold", *input_columns, label)
        .repartition(_task_count(num_rows), id_column)
        .sortWithinPartitions(id_column)
    )
    examples_df = _with_feature_vector(checkpoint(sorted_df), input_columns)

    def fit_forest(train_df: DataFrame, depth: int) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            numTrees=NUM_TREES,
            maxDepth=depth,
            minInstancesPerNode=min(MIN_ROWS_PER_LEAF, math.isqrt(num_rows) // 3 + 1),
            featureSubsetStrategy="0.5",
            seed=seed,
        ).fit(train_df)

    def evaluate_depth(depth: int) -> tuple[float, float, int]:
        scored_df = fit_forest(examples_df.where(~is_holdout), depth).transform(
            examples_df.where(is_holdout)
        )
        sum_products, sum_squares = scored_df.selectExpr(
            "zeroifnull(sum(prediction * label))",
            "zeroifnull(sum(prediction * prediction))",
        ).first()
        weight = min(max(sum_products / sum_squares, 0.0), 1.0) if sum_squares else 0.0
        return weight * (2 * sum_products - weight * sum_squares), weight, depth

    trials = run_concurrently(
        spark, [partial(evaluate_depth, depth) for depth in depths]
    )
    _, weight, depth = max(trials, key=lambda result: result[0])
    return ResidualForest(base, features, fit_forest(examples_df, depth), weight)


def _task_count(num_rows: int) -> int:
    initial_tasks = min(_FIRST_TASKS, math.ceil(num_rows / _FEWEST_ROWS_PER_TASK))
    return max(initial_tasks, math.ceil(num_rows / _MOST_ROWS_PER_TASK))


def _build_examples(
    model: AdditiveModel, df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with the additive prediction ``base`` and forest inputs, plus input names."""
    inputs = {}
    for name in (*(term.column for term in model.terms), *features):
        value = F.col(name).cast("float")
        inputs[f"input_{name}"] = F.when(is_finite(value), value).otherwise(
            _MISSING_SENTINEL
        )
    base_prediction = model.predictions(unknown=0.0)[-1]
    return model.explain(df).withColumns({"base": base_prediction, **inputs}), list(
        inputs
    )


def _with_feature_vector(df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*input_columns)))
