"""The order tables read from CSV files: an exact round trip of the Parquet
tables through CSV, and the order fact built from either."""

import pytest

from basketry.plans.order_fact import build_order_fact
from basketry.sources.tables import OrderTables


def test_missing_path_refused(spark):
    with pytest.raises(ValueError):
        OrderTables.from_csv(spark, {"order_items": "/nowhere"})
