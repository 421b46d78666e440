"""Reported figures against a plain sum over random lines and requests."""

import datetime as dt
import random

from shelfline.operators.reported import reported_kpi_audit

LINES = "order_id string, order_date date, store_id string, quantity int, revenue double, received_at timestamp"
REQUESTS = "request_id long, requested_at timestamp, range_start date, range_end date"


def test_audit_equals_plain_sums(spark):
    chance = random.Random(8)
    day, start = dt.timedelta(days=1), dt.datetime(2024, 2, 25, tzinfo=dt.timezone.utc)
    lines = [(str(i), (start + day * chance.randrange(40)).date(), "S", 1, float(chance.randrange(1, 900)),
              start + day * chance.randrange(60) + dt.timedelta(hours=chance.randrange(0, 24, 6))) for i in range(400)]
    # A huge line before all ranges, and one that landed after all requests.
    lines += [("x", dt.date(2020, 1, 1), "S", 1, 1e300, start), ("y", start.date(), "S", 1, 1e300, start + day * 900)]
    requests = []
    for i in range(120):
        a, b = (start + day * chance.randrange(-3, 43) for _ in range(2))
        at = chance.choice([chance.choice(lines)[5], start + day * chance.randrange(-2, 70)])
        requests.append((i, at, chance.choice([a.date()] * 9 + [None]), b.date()))
    got = {r.request_id: r for r in reported_kpi_audit(spark.createDataFrame(lines, LINES), spark.createDataFrame(requests, REQUESTS)).collect()}
    assert len(got) == len(requests)
    for i, at, a, b in requests:
        fits = [line for line in lines if a is None or a <= line[1] <= b]
        then = [line[4] for line in fits if line[5] < at]
        assert (got[i].revenue_then, got[i].orders_then) == (sum(then), len(then))
        assert (got[i].revenue_now, got[i].orders_now) == (sum(line[4] for line in fits), len(fits))


def test_no_lines_give_zeros(spark):
    requests = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), None, None)], REQUESTS)
    assert tuple(reported_kpi_audit(spark.createDataFrame([], LINES), requests).first()) == (1, 0.0, 0, 0.0, 0)
