"""Approximate reports against exact answers computed by DuckDB, within
each report's stated error, on sf0.01 and on the odd tables."""

import math

import pytest

from basketry.plans import approximate
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r["customer_state"], r["month"]): r for r in
           approximate.approx_distinct_buyers_by_state_month(spark, base).collect()}
    exact = duck(base).sql("""
        SELECT c.customer_state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
               count(DISTINCT c.customer_unique_id) AS buyers, count(DISTINCT o.order_id) AS orders
        FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(s, m) for s, m, _, _ in exact}
    for state, month, buyers, orders in exact:
        row = got[(state, month)]
        assert row["orders_seen"] == orders
        assert abs(row["buyers"] - buyers) <= max(0.05 * buyers, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["product_category_name"]: r for r in
           approximate.approx_price_quantiles_by_category(spark, base).collect()}
    rows = duck(base).sql("""
        SELECT p.product_category_name, list(i.price ORDER BY i.price)
        FROM (SELECT DISTINCT * FROM order_items) i
        JOIN (SELECT DISTINCT * FROM products) p ON i.product_id = p.product_id
        GROUP BY 1""").fetchall()
    assert set(got) == {c for c, _ in rows}
    for category, prices in rows:
        n = len(prices)
        row = got[category]
        assert row["items"] == n
        for q, value in ((0.5, row["median_price"]), (0.9, row["p90_price"])):
            first = sum(1 for p in prices if p < value) + 1
            last = sum(1 for p in prices if p <= value)
            target, slack = math.ceil(q * n), 0.01 * n + 1
            assert last >= first, f"{value} is not a price of {category}"
            assert first - slack <= target <= last + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_within_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["seller_id"]: r["est_rows"] for r in
           approximate.approx_heavy_hitter_sellers(spark, base).collect()}
    con = duck(base)
    total = con.sql("SELECT count(*) FROM order_items").fetchall()[0][0]
    counts = dict(con.sql("SELECT seller_id, count(*) FROM order_items GROUP BY 1").fetchall())
    for seller, f in counts.items():
        if f >= 0.012 * total:
            assert seller in got
        if f < 0.008 * total:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - counts[seller]) <= 0.002 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_rate_and_repeatability(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    first = approximate.stratified_order_sample(spark, base, seed=7)
    rows = first.collect()
    assert len(rows) == len({r["order_id"] for r in rows})
    again = approximate.stratified_order_sample(spark, base, seed=7).collect()
    assert sorted(rows) == sorted(again)
    population = duck(base).sql("""
        SELECT c.customer_state, count(DISTINCT o.order_id) FROM order_headers o
        JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1""").fetchall()
    sampled = {}
    for r in rows:
        sampled[r["customer_state"]] = sampled.get(r["customer_state"], 0) + 1
    for state, n in population:
        assert abs(sampled.get(state, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
