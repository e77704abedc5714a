"""Sales sums before and after puts, and day by day."""

import pytest

from tidemark.plans import sales
from tidemark.sources.cell_store import CellStore
from tidemark.tables import read_table

from .oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(sales.sales_refresh, sales.SALES_BEFORE_AND_AFTER_SQL), (sales.sales_timeline, sales.SALES_PER_DAY_SQL)])
def test_sales_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_the_same_puts_change_nothing(spark, sf0001, scratch):
    first = sorted(map(tuple, sales.sales_refresh(spark, sf0001, scratch).collect()), key=repr)
    store, sums = CellStore(spark, f"{scratch}/cells"), CellStore(spark, f"{scratch}/sums")
    contents = [sorted(map(tuple, some.read().collect()), key=repr) for some in (store, sums)]
    assert sorted(map(tuple, sales.sales_refresh(spark, sf0001, scratch).collect()), key=repr) == first
    again = sales.refresh_sales(store, sums, read_table(spark, sf0001, "cell_puts"), 2)
    assert all(row.total_before == row.total_after for row in again.collect())
    assert [sorted(map(tuple, some.read().collect()), key=repr) for some in (store, sums)] == contents
