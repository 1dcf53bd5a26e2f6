"""The sales cube on rows with repeated, missing and unknown ids, counted one by one."""

import datetime as dt
from decimal import Decimal
from itertools import product

from basketry.plans.scorecards import build_sales_cube_monthly

ITEMS = "order_id string, order_item_id int, product_id string, price decimal(18,2), freight_value decimal(18,2)"
HEADERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"
CUSTOMERS = "customer_id string, customer_unique_id string, customer_state string"
PRODUCTS = "product_id string, product_category_name string"


def day(month, day=1):
    return dt.datetime(2018, month, day)


def cube_of(spark, items, headers, customers, products):
    return build_sales_cube_monthly(
        spark.createDataFrame(items, ITEMS), spark.createDataFrame(headers, HEADERS),
        spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(products, PRODUCTS))


def test_counts_orders_and_buyers_once_per_subtotal(spark):
    customers = [("c1", "ann", "SP"), ("c2", "ann", "RJ"), ("c3", "bob", "SP"), ("c4", None, "SP"), ("c5", "eve", None)]
    products = [("p1", "toys"), ("p2", "books"), ("p3", None)]
    headers = [("o1", "c1", day(1)), ("o1", "c1", day(1)), ("o2", "c2", day(1, 9)), ("o3", "c1", day(2)),
               ("o4", "c3", day(2)), ("o5", "c4", day(2)), ("o6", "gone", day(1)), ("o7", "c5", day(3)),
               ("o8", "c1", day(1)), ("o8", "c3", day(3)), (None, "c1", day(1))]
    one = Decimal("1.50")
    items = [(f"o{o}", n, p, one * n, None if n == 2 else one) for o, n, p in (
        (1, 1, "p1"), (1, 1, "p1"), (1, 2, "p2"), (1, 3, "p1"), (2, 1, "p1"), (3, 1, "p1"), (3, 2, "p3"), (4, 1, "p2"),
        (5, 1, "p1"), (6, 1, "p4"), (7, 1, "p2"), (7, 2, "p3"), (8, 1, "p1"), (8, 2, "p2"), (9, 1, "p1"))]
    items.append((None, 1, "p1", one, one))

    people, kinds = {c[0]: c[1:] for c in customers}, dict(products)
    sales = []
    for (order, _, item, price, freight), (bought, who, when) in product(set(items), set(headers)):
        if order is not None and order == bought:
            buyer, state = people.get(who, (None, None))
            sales.append((when.date().replace(day=1), state, kinds.get(item), order, buyer, price, freight))
    expected = set()
    for kept in product([True, False], repeat=3):
        groups = {}
        for row in sales:
            groups.setdefault(tuple(v if k else None for v, k in zip(row, kept)), []).append(row)
        expected |= {(*kept, *values, len({r[3] for r in rows}), len({r[4] for r in rows} - {None}), len(rows),
                      sum(r[5] for r in rows), sum(r[6] or Decimal(0) for r in rows))
                     for values, rows in groups.items()}
    found = [tuple(r) for r in cube_of(spark, items, headers, customers, products).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_no_sales_give_no_rows(spark):
    assert cube_of(spark, [], [("o1", "c1", day(1))], [("c1", "ann", "SP")], [("p1", "toys")]).count() == 0


def test_only_sums_are_repeated_for_the_subtotals(spark):
    """Repeating single orders and buyers for each subtotal fills the memory of large runs."""
    plan = cube_of(spark, [], [], [], [])._jdf.queryExecution().sparkPlan().toString()
    expands = [line for line in plan.splitlines() if "Expand [" in line]
    assert len(expands) == 1 and "order_id" not in expands[0] and "customer_unique_id" not in expands[0]
