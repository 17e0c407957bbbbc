"""SQL over the registered views answers the same questions as the operators."""

from __future__ import annotations

import os

from compare import assert_same, data_root
from tallyframe.plans import sql_views


def test_view_row_counts_match_reference(spark):
    tables = os.path.join(data_root(), "sf0.01")
    assert_same(sql_views.sql_views(spark, tables), tables, sql_views.VIEW_ROWS_SQL)
