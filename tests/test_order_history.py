"""Order states and snapshot changes over the daily drops."""

from collections import Counter

import pytest
from basketry.plans.drop_files import ingest_order_lines, order_fact_from_drop_files, orders_current_state_merge
from basketry.plans.order_fact import build_order_fact
from basketry.plans.order_history import (STATE_COLUMNS, add_drops, order_fact_snapshot_diff,
                                          order_state_history)


def test_states_follow_the_records_and_replays_change_nothing(spark, data_root, tmp_path):
    base, table = f"{data_root}/sf0.01", str(tmp_path / "history")
    got = order_state_history(spark, base, table).collect()
    last = {}
    for r in ingest_order_lines(spark, base).orderBy("line_no", "file_name").collect():
        last[r.order_id, r.drop_date] = tuple(r[c] for c in STATE_COLUMNS)
    want, open_state = [], {}
    for (order, day), state in sorted(last.items()):
        if order in open_state and open_state[order][0] == state:
            continue
        if order in open_state:
            want.append((*open_state[order][0], open_state[order][1], day))
        open_state[order] = (state, day)
    want += [(*state, day, None) for state, day in open_state.values()]
    assert Counter(map(tuple, got)) == Counter(want)
    current = {r.order_id: tuple(r[c] for c in STATE_COLUMNS)
               for r in orders_current_state_merge(spark, base).collect()}
    assert {r.order_id: tuple(r)[:8] for r in got if r.valid_to is None} == current
    orders = ingest_order_lines(spark, base)
    before = spark.read.parquet(table).count()
    add_drops(orders.where("drop_date = date '2018-10-14'"), table)
    assert spark.read.parquet(table).count() == before


def test_snapshot_changes_equal_multiset_differences(spark, data_root):
    base, days = f"{data_root}/sf0.01", ["2018-10-15", "2018-10-17"]
    a, b = (Counter(tuple(r)[:-1] for r in order_fact_from_drop_files(spark, base, d).collect()) for d in days)
    want = {}
    for place, rows in enumerate([a, b, b - a, a - b]):
        for row, n in rows.items():
            want.setdefault(row[0], [0, 0, 0, 0])[place] += n
    want = {order: tuple(counts) for order, counts in want.items() if counts[2] or counts[3]}
    got = order_fact_snapshot_diff(spark, base, *days).collect()
    assert want and {r.order_id: tuple(r)[1:] for r in got} == want
    back = order_fact_snapshot_diff(spark, base, *days[::-1]).collect()
    assert {r.order_id: (r.rows_after, r.rows_before, r.removed_rows, r.added_rows) for r in back} == want
    assert order_fact_snapshot_diff(spark, base, days[0], days[0]).isEmpty()
