"""Tests for splitting a catalog by a large list of selected row IDs."""

from starcast.catalog import subsets
from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from starcast.sources.table import Table
from tests.support import assert_same_rows, get_physical_plan, session_settings


def test_large_selection_does_not_shuffle_or_materialize_listings(
    spark, output, monkeypatch
):
    written_dfs, original_replace = [], Table.replace

    def replace_spy(table, df):
        written_dfs.append(df)
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_spy)
    listings_df = spark.range(5000).selectExpr("id AS row_id", "string(id) AS app")
    selected_ids_df = spark.range(0, 6000, 3).toDF("row_id")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        flagged_df = subsets.write_picked_rows(
            listings_df, selected_ids_df.union(selected_ids_df), output
        )
    assert_same_rows(flagged_df, [(n, str(n), n % 3 == 0) for n in range(5000)])
    assert len(written_dfs) == 2
    for subset_df in written_dfs:
        assert not subset_df.inputFiles()
        assert "Exchange hashpartitioning" not in get_physical_plan(subset_df)
