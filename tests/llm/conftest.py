"""Fixtures for building document DataFrames and forcing multi-hop key routing."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from starcast.llm import routing
from tests.llm.support import EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds documents from ``(doc_id, text)``, adding conflicting columns."""
    return lambda rows: with_conflicting_columns(
        frame(rows, "doc_id bigint, text string")
    )


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def odd_rows(request: pytest.FixtureRequest) -> list[tuple]:
    """Parametrize a test over edge-case rows and an empty table."""
    return request.param


@pytest.fixture
def through_relays(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the fan-out so that a few blocks trigger the multi-hop key routing used at scale."""
    monkeypatch.setattr(routing, "FAN_OUT", 3)
