"""Tests for soft-deleting listings, including request order, idempotency and crash recovery."""

import math

import pytest

from starcast.catalog.withdrawal import SoftDeleteCatalog, batch_requests
from starcast.sources.inputs import read_listings, read_row_picks
from tests import brute_force
from tests.odd_tables import make_listing, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    simulate_interrupted_write,
    get_physical_plan,
)


def test_delete_updates_both_tables_and_model_incrementally(input_table, frame, output):
    rows = [
        make_listing("Kept", row_id=1, rating=3.0),
        make_listing("Kept", row_id=2),
        make_listing(None, row_id=3, rating=1e30, category="JUNK"),
        make_listing(None, row_id=4, rating=math.nan),
        make_listing(None, row_id=5),
        make_listing(None, row_id=6, rating=5.0),
        make_listing("Gone", row_id=7, genres="Rare"),
        *(make_listing(f"App {number}", row_id=number) for number in range(100, 200)),
    ]
    catalog = SoftDeleteCatalog(output, input_table("app_listings", rows))
    for _ in range(2):
        catalog.withdraw(frame(zip([2, 3, 3, 5, 7, 99]), "row_id bigint"))

    outcomes_df = catalog.outcomes().where("old_row_id < 100").drop("old_pred")
    expected = [
        (1, "Kept", "kept", 1, 3.0, 4.0),
        (3, None, "replaced", 6, 5.0, 4.0),
        (7, "Gone", "removed", None, None, None),
    ]
    assert_same_rows(outcomes_df, expected)
    assert_same_rows(
        catalog.listings().where("row_id < 100").select("row_id"), zip([1, 4, 6])
    )
    level_counts_df = catalog.model().effects().select("level_text", "n")
    assert_same_rows(level_counts_df, [("TOOLS", 102), ("100", 102), ("Tools", 102)])
    for table, num_changed_rows in (catalog.rows, 4), (catalog.apps, 2):
        _, delta_version = table.journal.versions()
        assert table.journal.read([delta_version]).count() == num_changed_rows


@pytest.mark.parametrize(
    "lost", [["listings"], ["listings", "model", "ratings"]], ids=" and ".join
)
def test_deletes_can_be_replayed_in_any_order_after_crash(
    spark, odd_data, output, tmp_path, lost
):
    listings_df = read_listings(spark, odd_data)
    first_batch_df, second_batch_df = batch_requests(read_row_picks(spark, odd_data), 2)
    SoftDeleteCatalog(output, listings_df).withdraw(first_batch_df)
    for name in lost:
        simulate_interrupted_write(output.journal(f"remaining_{name}"))
    restarted = SoftDeleteCatalog(output, listings_df.limit(0))
    for requests_df in second_batch_df, first_batch_df, second_batch_df:
        restarted.withdraw(requests_df)
    assert_matches_sql(restarted.outcomes(), "listing_withdrawal", odd_data)

    deleted_ids = {
        request["row_id"] for request in brute_force.read_table(odd_data, "row_picks")
    }
    rows = brute_force.read_table(odd_data, "app_listings")
    remaining_rows = [row for row in rows if row["row_id"] not in deleted_ids]
    data_dir = write_tables(tmp_path / "remaining", app_listings=remaining_rows)
    assert_same_rows(restarted.listings(), [row.values() for row in remaining_rows])
    assert_matches_sql(restarted.catalog(), "catalog_clean", data_dir)
    assert_matches_sql(
        restarted.model().effects().drop("lam"), "shrunk_effects", data_dir
    )


def test_all_rows_can_be_deleted(spark, odd_data, output, many_tasks):
    listings_df = read_listings(spark, odd_data)
    catalog = SoftDeleteCatalog(output, listings_df)
    catalog.withdraw(listings_df)
    assert_same_rows(
        catalog.outcomes().select("outcome", "pred").distinct(), [("removed", None)]
    )
    assert catalog.listings().isEmpty() and catalog.model().effects().isEmpty()


def test_successive_deletes_promote_next_duplicate_and_reads_avoid_sort(
    input_table, frame, output
):
    rows = [
        make_listing("Repeated", row_id=number, rating=float(number))
        for number in range(1, 5)
    ]
    rows += [make_listing(f"App {number}", row_id=number) for number in range(100, 120)]
    catalog = SoftDeleteCatalog(output, input_table("app_listings", rows))
    for row_id in 1, 2, 3:
        catalog.withdraw(frame([(row_id,)], "row_id bigint"))

    changed_df = catalog.outcomes().where("outcome != 'kept'").drop("old_pred", "pred")
    assert_same_rows(changed_df, [(1, "Repeated", "replaced", 4, 4.0)])
    for df in catalog.listings(), catalog.catalog():
        assert_same_rows(df.select("row_id"), zip([4, *range(100, 120)]))
        assert "Sort" not in get_physical_plan(df)
    assert (
        len(catalog.rows.journal.versions())
        == len(catalog.apps.journal.versions())
        == 2
    )
