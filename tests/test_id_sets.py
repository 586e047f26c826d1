"""Test that IdSet matches the same rows with packed, broadcast and shuffled IDs."""

import pytest

from starcast.operators.id_sets import IdSet
from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support import assert_same_rows, session_settings

BOUNDARY_IDS = [
    -(2**63),
    -1025,
    -1024,
    -64,
    -1,
    0,
    31,
    32,
    63,
    64,
    1023,
    1024,
    2**40,
    2**63 - 1,
]


@pytest.mark.parametrize(
    ("limit", "shuffled"), [("100000", False), ("800", False), ("-1", True)]
)
def test_membership_is_exact_for_boundary_and_nearby_ids(spark, frame, limit, shuffled):
    ids = [
        None,
        0,
        *(id_ ^ mask for id_ in BOUNDARY_IDS for mask in (0, 1, 2, 32, 64, 1024)),
    ]
    df = frame(zip(ids), "row_id bigint")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        id_set = IdSet.of(frame(zip([*BOUNDARY_IDS, 63, None]), "row_id bigint"))
        assert id_set.needs_shuffle() == shuffled
        assert_same_rows(
            id_set.mark(df, "listed"), [(id_, id_ in BOUNDARY_IDS) for id_ in ids]
        )
        assert_same_rows(
            id_set.keep(df), [(id_,) for id_ in ids if id_ in BOUNDARY_IDS]
        )
        assert_same_rows(
            id_set.drop(df), [(id_,) for id_ in ids if id_ not in BOUNDARY_IDS]
        )
