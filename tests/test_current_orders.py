"""The stored table of current orders: merges in any order, again, and of few orders."""

import os

import pytest

from basketry.plans.drop_files import ingest_order_lines
from basketry.session import work_dir
from basketry.sources.current_orders import merge_orders, newest_orders, read_current_orders
from basketry.sources.versions import _commits, publish, published
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def orders(spark, data_root):
    return ingest_order_lines(spark, os.path.join(data_root, "odd")).cache()


def test_merges_in_any_order_give_the_newest_records(spark, orders):
    root = work_dir(spark, "current-orders-test")
    later, earlier = orders.where("drop_date >= '2018-10-13'"), orders.where("drop_date < '2018-10-13'")
    assert merge_orders(later, root, 8) and merge_orders(earlier, root, 8)
    expected = spark_rows(newest_orders(orders))
    assert spark_rows(read_current_orders(spark, root)) == expected
    before = published(spark, root)
    assert merge_orders(orders, root, 8) == set() and published(spark, root) == before

    one = orders.limit(1).selectExpr("* except (drop_date)", "date'2030-01-01' as drop_date")
    changed = merge_orders(one, root, 8)
    after = published(spark, root)
    assert len(changed) == 1 and {name for name in after if after[name] != before.get(name)} == changed
    assert read_current_orders(spark, root).count() == sum(expected.values())
    assert read_current_orders(spark, root).where("drop_date = '2030-01-01'").count() == 1


def test_publishing_passes_over_a_commit_that_was_never_finished(spark, tmp_path):
    root = str(tmp_path)
    publish(spark, root, {"a": "first"})
    os.makedirs(f"{_commits(root)}/version=2/_temporary")
    publish(spark, root, {"a": "second"}, patience=0)
    assert published(spark, root) == {"a": "second"}
