"""Expanding-window backtest comparing a frozen model with one retrained for each period."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.additive import AdditiveModel, extend, fit
from starcast.operators.cells import pool_cells, rmse, row_count
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows, running_total
from starcast.session import run_concurrently
from starcast.sources.scratch import checkpoint


def backtest(
    cells: DataFrame, period: str, penalties: Mapping[str, float]
) -> DataFrame:
    """Return per-period row counts, rows scored by each model, and RMSE on rows scored by both.

    Cells with a null period are the initial training set, used to fit the frozen model. Each
    period's retrained model uses these plus all earlier periods. ``cells`` should be materialized.
    """
    initial_df = cells.where(F.isnull(period))
    counts_df = (
        cells.where(F.isnotnull(period)).groupBy(period).agg(row_count().alias("n"))
    )
    periods_df = number_rows(
        running_total(counts_df, [period], "n", "so_far"), [period], "step"
    )
    step_lookup = Lookup.of(periods_df.select(period, "step"), [period])
    df = join_lookups(cells, step_lookup).drop(period).fillna(0, ["step"])
    frozen, retrained, n_initial = run_concurrently(
        cells.sparkSession,
        [
            lambda: fit(initial_df, penalties),
            lambda: _retrain(df, step_lookup.table.count(), penalties),
            lambda: initial_df.agg(row_count()).first()[0],
        ],
    )

    scored_df = retrained.predict(
        frozen.predict(df.where("step > 0"), "frozen"), "retrained"
    )
    scored_by_both = "frozen IS NOT NULL AND retrained IS NOT NULL"
    model_names = ("frozen", "retrained")
    metrics_df = scored_df.groupBy("step").agg(
        *(row_count(f"{name} IS NOT NULL").alias(f"n_{name}") for name in model_names),
        *(
            rmse(F.col(name), scored_by_both).alias(f"rmse_{name}")
            for name in model_names
        ),
    )
    n_train = (n_initial + F.col("so_far") - F.col("n")).alias("n_train")
    return (
        periods_df.select("step", period, n_train, "n")
        .join(metrics_df, "step")
        .drop("step")
    )


def _retrain(
    cells: DataFrame, last_step: int, penalties: Mapping[str, float]
) -> AdditiveModel:
    """Fit one model per step on all earlier steps, without replicating every cell for each step.

    The leading factors only need cells aggregated over the last factor, which should have the
    highest cardinality. Its effects are fitted only for the steps in which each level occurs.
    """
    *leading, last = penalties
    later_steps = F.expr(f"explode(sequence(step + 1, {last_step}))")
    df = checkpoint(
        pool_cells(cells.where(F.col("step") < last_step), [*leading, "step"])
    )
    model = fit(
        df.withColumn("step", later_steps),
        {k: penalties[k] for k in leading},
        by=["step"],
    )

    steps_df = (
        cells.where("step > 0").groupBy(last).agg(F.collect_set("step").alias("asking"))
    )
    joined_df = join_lookups(cells, Lookup.of(steps_df, [last]))
    train_df = joined_df.withColumn(
        "step", F.expr("explode(filter(asking, each -> each > step))")
    )
    return extend(model, train_df.drop("asking"), {last: penalties[last]})
