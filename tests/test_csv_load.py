"""Loading CSV deliveries: awkward text, line breaks, wrong values and missing files; all rows are made up."""

from __future__ import annotations

import os

import pytest

from stylepulse.plans.csv_load import load_csv_delivery, read_delivered_csv
from stylepulse.sources import sinks

FILES = {
    "products": '''brand,product_id,category,gender,collection,silhouette,color,list_price
"a,b",1,NA, padded ,"say ""hi""","line
break",,10.5
É×,2,,W,"",x,back\\slash,
É×,2,,W,"",x,back\\slash,
''',
    "inventory_receipts": "product_id,week_start,units_received\n1,2026-02-02,-3\n1,2026-02-02,\n",
    "web_events": "ts,date,user_id,session_id,region,event_type,product_id\n2026-02-02 23:59:59.000001,2026-02-02,,s1,NA,page_view,1\n",
    "shop_orders": "order_id,order_ts,user_id,region,discount_pct\n7,2026-02-02 10:00:00,5,EU,0.125\n",
    "order_items": "order_id,product_id,quantity,unit_price,markdown_pct,is_returned\n7,1,2,9.99,0.1,0\n",
}


def _write(folder: str, **changed: str | None) -> str:
    os.makedirs(folder)
    for name, text in (FILES | changed).items():
        if text is not None:
            with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
                file.write(text)
    return folder


def test_text_survives_and_columns_are_described(spark, scratch):
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_csv_delivery(spark, _write(f"{scratch}/in"), scratch).collect()}
    rows = sorted(map(tuple, sinks.read_table(spark, scratch, "raw", "products").collect()), key=str)
    again = (2, "É×", None, "W", None, "x", "back\\slash", None)
    assert rows == [(1, "a,b", "NA", " padded ", 'say "hi"', "line\nbreak", None, 10.5), again, again]
    assert sinks.read_table(spark, scratch, "raw", "web_events").first()["ts"].microsecond == 1
    assert report[("products", "brand")] == (3, 0, 2) and report[("products", "category")] == (3, 2, 1)
    assert report[("inventory_receipts", "units_received")] == (2, 1, 1)
    assert len(report) == 29 and not [k for k, v in report.items() if v[0] < 1]


@pytest.mark.parametrize(
    "changed, message",
    [
        ({"order_items": FILES["order_items"].replace("9.99", "cheap")}, "unit_price must be double"),
        ({"inventory_receipts": FILES["inventory_receipts"].replace("-3", "1.5")}, "units_received must be bigint"),
        ({"shop_orders": FILES["shop_orders"].replace("2026-02-02 10", "2026")}, "order_ts must be timestamp"),
        ({"order_items": FILES["order_items"] + "7,1\n"}, "MALFORMED"),
        ({"order_items": FILES["order_items"].replace("unit_price", "price")}, "no column unit_price"),
        ({"shop_orders": None}, "missing inputs.*shop_orders"),
    ],
)
def test_a_failed_load_keeps_all_earlier_tables(spark, scratch, changed, message):
    load_csv_delivery(spark, _write(f"{scratch}/good"), scratch)
    more = {"products": FILES["products"] + "z,3,,W,,x,,\n"}
    with pytest.raises(Exception, match=message):
        load_csv_delivery(spark, _write(f"{scratch}/bad", **(more | changed)), scratch)
    assert sinks.read_table(spark, scratch, "raw", "products").count() == 3


def test_a_file_without_broken_lines_is_read_in_several_tasks(spark, scratch):
    lines = "".join(f"{i},{i % 7},1,1.5,,0\n" for i in range(200_000))
    folder = _write(f"{scratch}/in", order_items=FILES["order_items"] + lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        rows = read_delivered_csv(spark, folder, "order_items")
        assert rows.rdd.getNumPartitions() > 1 and rows.count() == 200_001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
