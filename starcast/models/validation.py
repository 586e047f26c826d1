"""Model validation across folds, seeds, factor orders, predefined holdouts and segments.

Each experiment tags the cells with a model key and fits all models at once. This takes the same
number of Spark jobs as a single fit and replicates only the cells, never the input rows.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.additive import AdditiveModel, fit
from starcast.models.evaluation import error_summary, leaderboard_steps, stage_errors
from starcast.models.levels import level_text
from starcast.models.tuning import NUM_FOLDS, PenaltyGrid, tune, tune_across_folds
from starcast.operators.cells import mean_target, rmse, row_count, aggregate_to_cells
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows
from starcast.session import run_concurrently, small_table
from starcast.sources.scratch import checkpoint


def cross_validate(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    grid: PenaltyGrid = PenaltyGrid(),
    num_folds: int = NUM_FOLDS,
    id_column: str = "row_id",
) -> DataFrame:
    """Run k-fold cross-validation and return ``(stage, factor, lam, rmse)`` with out-of-fold RMSE."""
    fold_id = F.pmod(id_column, num_folds).alias("own_fold")
    cells = checkpoint(aggregate_to_cells(df, [*factors, fold_id], target))
    return tune_across_folds(cells, factors, num_folds, grid).choices(df.sparkSession)


def compare_seeds(
    cells: DataFrame,
    factors: Sequence[str],
    seeds: Sequence[int],
    grid: PenaltyGrid = PenaltyGrid(),
) -> DataFrame:
    """Return a ``(seed, step, n_holdout, lam, rmse)`` leaderboard for each seed's split."""
    spark = cells.sparkSession
    holdout_cells = cells.where("held")
    zero_penalties = dict.fromkeys(factors, 0.0)
    tuning, unregularised_errors, holdout_sizes = run_concurrently(
        spark,
        [
            lambda: tune(cells, factors, grid, by=["seed"]),
            lambda: stage_errors(
                fit(cells.where("NOT held"), zero_penalties, by=["seed"]), holdout_cells
            ),
            lambda: dict(holdout_cells.groupBy("seed").agg(row_count()).collect()),
        ],
    )
    rows = [
        (seed, step, holdout_sizes.get(seed, 0), *result)
        for seed in seeds
        for step, result in enumerate(
            leaderboard_steps(unregularised_errors, tuning, seed), start=1
        )
    ]
    return small_table(
        spark, rows, "seed int, step int, n_holdout bigint, lam double, rmse double"
    )


def compare_orders(
    cells: DataFrame, factors: Sequence[str], grid: PenaltyGrid = PenaltyGrid()
) -> DataFrame:
    """Return ``(factor_order, lam_1, lam_2, ..., rmse)`` for every permutation of the factors."""
    orders = list(permutations(factors))
    stages = [f"stage_{i}" for i in range(1, len(factors) + 1)]
    order_structs = [
        F.struct(
            F.lit(order_id).alias("order_no"),
            *(level_text(factor).alias(stage) for factor, stage in zip(order, stages)),
        )
        for order_id, order in enumerate(orders)
    ]
    order_cells = cells.select(
        "held", "n", "mean", "spread", F.inline(F.array(*order_structs))
    )
    sweeps = tune(order_cells, stages, grid, by=["order_no"]).sweeps
    rows = []
    for order_id, order in enumerate(orders):
        penalties, errors = zip(*(sweep.best(order_id) for sweep in sweeps))
        rows.append((",".join(order), *penalties, errors[-1]))
    penalty_columns = ", ".join(f"lam_{i} double" for i in range(1, len(factors) + 1))
    schema = f"factor_order string, {penalty_columns}, rmse double"
    return small_table(cells.sparkSession, rows, schema)


def evaluate_listed_holdouts(
    df: DataFrame,
    holdout_ids_df: DataFrame,
    target: str,
    penalties: Mapping[str, float],
    id_column: str = "row_id",
    list_column: str = "list_name",
) -> DataFrame:
    """For each ID list in ``holdout_ids_df``, train on all other rows and evaluate on the listed ones.

    ``df`` is scanned once and aggregated into cells by the factors and list membership. Each list's
    training set excludes the cells on that list, so its ratings never leak into the fit.
    """
    numbered_df = number_rows(
        holdout_ids_df.select(list_column).distinct(), [list_column], "list_no"
    )
    list_lookup = Lookup.of(numbered_df, [list_column])
    list_ids = F.array_sort(F.collect_set("list_no")).alias("lists")
    membership_df = (
        join_lookups(holdout_ids_df.select(list_column, id_column), list_lookup)
        .groupBy(id_column)
        .agg(list_ids)
    )
    joined_df = df.select(id_column, target, *penalties).join(
        membership_df, id_column, "left"
    )
    cells = checkpoint(aggregate_to_cells(joined_df, [*penalties, "lists"], target))

    other_lists_expr = f"array_except(sequence(1L, {list_lookup.table.count() or 1}), coalesce(lists, array()))"
    train_cells = cells.withColumn("list_no", F.explode(F.expr(other_lists_expr))).drop(
        "lists"
    )
    holdout_cells = cells.withColumn("list_no", F.explode("lists")).drop("lists")
    predictions_df = fit(train_cells, penalties, by=["list_no"]).predict(holdout_cells)
    errors_df = predictions_df.groupBy("list_no").agg(*error_summary())
    total_rows = cells.agg(row_count()).first()[0]
    return (
        list_lookup.table.join(errors_df, "list_no", "left")
        .fillna(0, ["n", "n_scored"])
        .withColumn("n_train", total_rows - F.col("n"))
        .select(list_column, "n_train", "n", "n_scored", "rmse_scored", "rmse")
    )


def compare_segment_models(
    cells: DataFrame,
    segment: str,
    penalties: Mapping[str, float],
    shared_model: AdditiveModel,
) -> DataFrame:
    """Compare each segment's holdout RMSE under a segment-specific model and ``shared_model``."""
    segment_model = fit(cells.where("NOT held"), penalties, by=[segment])
    predictions_df = shared_model.predict(
        segment_model.predict(cells.where("held"), "own", unknown=0.0), "shared"
    )
    combined_df = cells.where("NOT held").unionByName(
        predictions_df, allowMissingColumns=True
    )
    return combined_df.groupBy(segment).agg(
        row_count("NOT held").alias("n_train"),
        row_count("held").alias("n_holdout"),
        mean_target("NOT held").alias("mu"),
        rmse(F.col("own"), "held").alias("own_rmse"),
        rmse(F.col("shared"), "held").alias("shared_rmse"),
    )
