"""Test that every registered query returns no rows for an empty season."""

import pytest

from pitchside.plans import QUERIES
from pitchside.plans.definitions import defined_names
from tests.seasons import write_season

pytestmark = pytest.mark.side_by_side

QUERIES_WITH_REFERENCE_SQL = [
    name for name in reversed(QUERIES) if name in defined_names()
]


@pytest.mark.parametrize("name", list(reversed(QUERIES)))
def test_empty_season_returns_no_rows(spark, new_folder, name):
    assert QUERIES[name](spark, write_season(new_folder())).collect() == []
