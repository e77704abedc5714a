"""Edit disputes and the table function behind them."""

import pytest

from tidemark.operators.userfn import table_function
from tidemark.plans import disputes

from .oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_disputes_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(disputes.edit_disputes(spark, folder), folder, disputes.EDIT_EXCHANGES_SQL)


class Reverts:
    """A user's own finder: the same user twice in a row."""

    def __init__(self):
        self.last = None

    def eval(self, edit):
        if self.last and self.last.user == edit.user:
            yield edit.title, edit.user, edit.user, self.last.event_time, edit.event_time
        self.last = edit


def test_finder_is_a_parameter(spark, sf001):
    found = disputes.edit_disputes(spark, sf001, Reverts).collect()
    assert found and all(row.user_1 == row.user_2 for row in found)


class Totals:
    """Yields nothing for a row, and one row at the end of each key."""

    def __init__(self):
        self.key, self.seen = None, []

    def eval(self, row):
        self.key = row.key
        self.seen.append(row.place)

    def terminate(self):
        yield self.key, self.seen


def test_rows_come_in_order_and_by_key(spark):
    rows = [(key, place) for place in (3, 1, 2) for key in ("a", "b", None)]
    found = table_function(spark.createDataFrame(rows, "key string, place int"), Totals, "key string, places array<int>", ["key"], ["place"])
    assert sorted(map(tuple, found.collect()), key=str) == [("a", [1, 2, 3]), ("b", [1, 2, 3]), (None, [1, 2, 3])]
