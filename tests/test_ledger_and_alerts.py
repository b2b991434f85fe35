"""Corrections merged into the stored ledger, and alerts that late rows withdraw."""

import os

import pytest
from pyspark.sql import functions as F

from ordersight.plans import ledger, ledger_sql
from ordersight.plans.planning import order_ledger
from ordersight.sources.tables import Tables, read_table_stream
from ordersight.streaming import alerts, streams_sql
from tests.support import assert_same_bag, bag


@pytest.mark.parametrize("job,sql", [
    (ledger.order_ledger_correct_job, ledger_sql.ORDER_LEDGER_CORRECT), (alerts.stuck_order_alerts_job, streams_sql.STUCK_ORDER_ALERTS),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    for _ in range(2):  # a second run changes nothing
        assert_same_bag(job(spark, base), base, sql, job.__name__)


def files_of(path: str) -> dict[str, set[str]]:
    return {month: {f for f in os.listdir(os.path.join(path, month)) if f.endswith(".parquet")} for month in os.listdir(path) if "=" in month}


def test_merge_rewrites_only_touched_months(spark, odd, scratch_dir):
    t, path = Tables(spark, odd), os.path.join(scratch_dir, "ledger")
    ledger.store_ledger(order_ledger(t.customer_orders, t.runner_orders, t.pizza_prices), path)
    before, rows = files_of(path), ledger.read_ledger(spark, path).collect()
    order = next(r for r in rows if r.order_time is not None and r.outcome == "delivered")
    correction = spark.createDataFrame([(2, order.order_id, 7, "null", None, None, "made up for the test"), (1, order.order_id, 8, "x", "3km", "1", None)], t.trip_corrections.schema)
    for _ in range(2):
        assert ledger.merge_corrections(path, t.customer_orders, t.pizza_prices, correction) == [order.order_time.strftime("%Y-%m")]
        after = {r.order_id: r for r in ledger.read_ledger(spark, path).collect()}
        assert len(after) == len(rows)
        assert (after[order.order_id].outcome, after[order.order_id].runner_id, after[order.order_id].margin) == ("cancelled", 7, 0)
        assert all(after[r.order_id] == r for r in rows if r.order_id != order.order_id)
    changed = {month for month, files in files_of(path).items() if files != before[month]}
    assert changed == {f"order_month={order.order_time:%Y-%m}"}
    assert ledger.merge_corrections(path, t.customer_orders, t.pizza_prices, correction.limit(0)) == []


def test_late_rows_withdraw_alerts_after_a_restart(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    source, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "orders")
    late = F.col("order_id") % 3 == 0
    found = []
    for part in (~late, late):
        for name in ("customer_orders", "runner_orders", "order_cancellations"):
            rows = t.get(name) if name == "customer_orders" else t.get(name).where(part)
            rows.write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))
        stream = lambda name: read_table_stream(spark, source, name, max_files_per_trigger=1)
        signals = alerts.order_signals(stream("customer_orders"), stream("runner_orders"), stream("order_cancellations"))
        alerts.start_order_watch(signals, table, os.path.join(scratch_dir, "checkpoint"), compact_every=2).awaitTermination()
        found.append(bag(alerts.store_alerts(spark, table, os.path.join(scratch_dir, "alerts")).collect()))
    assert found[1] == bag(alerts.stuck_orders(alerts.fold_orders(alerts.order_signals(t.customer_orders, t.runner_orders, t.order_cancellations))).collect())
    assert sum((found[0] - found[1]).values()) > 100  # orders whose pickup came late
