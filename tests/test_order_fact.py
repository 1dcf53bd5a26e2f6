import pytest

from basketry.plans import order_fact as of
from basketry.operators.reviews import valid_reviews
from basketry.sources.tables import OrderTables
from tests.compare import duck


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return OrderTables.load(spark, sf001)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_dropped_plus_fact_is_all_orders(tables):
    fact_orders = of.build_order_fact(tables).select("order_id").distinct().count()
    dropped = of.build_dropped_order_reasons(tables).count()
    assert fact_orders + dropped == tables.order_headers.select("order_id").distinct().count()


def test_order_fact_plan_has_no_python_or_cartesian(tables):
    plan = of.build_order_fact(tables)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_per_order_multiply(spark, data_root, folder):
    """Fact rows of an order = its payment rows x valid review rows x item
    groups with a known seller and product, for orders of known customers."""
    from pyspark.sql import functions as F
    t = OrderTables.load(spark, f"{data_root}/{folder}")
    count = lambda df, name: df.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
    groups = of.build_item_side(t.order_items, t.sellers, t.products)
    located = (t.order_headers.join(t.customers.select("customer_id"), "customer_id", "left_semi")
               .groupBy("order_id").agg(F.count(F.lit(1)).alias("headers")))
    expected = (located.join(count(t.order_payments, "payments"), "order_id")
                .join(count(valid_reviews(t.order_reviews), "reviews"), "order_id")
                .join(count(groups, "groups"), "order_id")
                .select("order_id", (F.col("headers") * F.col("payments") * F.col("reviews")
                                     * F.col("groups")).alias("rows")))
    got = count(of.build_order_fact(t, "2018-10-18"), "rows")
    diff = (expected.alias("e").join(got.alias("g"), "order_id", "full_outer")
            .where(~F.col("e.rows").eqNullSafe(F.col("g.rows"))))
    assert diff.count() == 0
    assert got.count() > 0
