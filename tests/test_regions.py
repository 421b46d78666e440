"""Regions and categories come from the record that held on the day of the order."""

import datetime as dt

from shelfline.operators.regions import region_category_kpis
from tests.lines import silver_rows

D = [dt.date(2024, 3, d) for d in range(1, 6)]


def test_records_hold_from_their_day_until_the_next(spark):
    silver = silver_rows(spark, [
        ("A", D[0], "ST1", "SKU-1", 1, 10.0),   # before the store's first record
        ("B", D[1], "ST1", "SKU-1", 2, 10.0),   # North
        ("C", D[3], "ST1", "SKU-1", 1, 5.0),    # moved: South, entered twice, the later entry counts
        ("D", D[3], "ST2", "SKU-1", 1, 5.0),    # South as well
        ("E", D[4], "ST1", "SKU-9", 1, 1.0),    # last record without a region; unknown product
    ])
    stores = spark.createDataFrame([
        (1, D[1], " st1 ", " north"), (2, D[3], "ST1", "East"), (3, D[3], "ST1", "South"), (4, D[0], "ST2", "SOUTH"),
        (5, D[4], "ST1", None), (6, D[0], None, "West"), (7, D[0], "", "West")],
        "record_id long, valid_from date, store_id string, region string")
    products = spark.createDataFrame([(1, D[0], "sku-1", "Tea ")],
                                     "record_id long, valid_from date, sku string, category string")
    got = {tuple(r) for r in region_category_kpis(silver, stores, products).collect()}
    assert got == {(D[0], "UNKNOWN", "TEA", 10.0, 1, 1, 1), (D[1], "NORTH", "TEA", 20.0, 1, 2, 1),
                   (D[3], "SOUTH", "TEA", 10.0, 2, 2, 2), (D[4], "UNKNOWN", "UNKNOWN", 1.0, 1, 1, 1)}
    empty = region_category_kpis(silver, stores.limit(0), products.limit(0)).collect()
    assert {(r.region, r.category) for r in empty} == {("UNKNOWN", "UNKNOWN")} and sum(r.orders for r in empty) == 5
