"""A log that arrives as CSV files gives the tables of its records in order of file name."""

from shelfline.plans.medallion import build_from_csv

HEADER = "order_id,order_date,store_id,sku,quantity,unit_price\n"


def test_first_record_of_the_log_is_kept(spark, database, tmp_path):
    # Made-up records: a repeated order id across files, a line break and a comma in a field.
    (tmp_path / "part-1.csv").write_text(HEADER + "ORD1,2024-03-01,ST1,SKU-1,1,2.5\n" + 'ORD2,2024-03-01,ST1,"SKU\n1, old",2,1\n')
    (tmp_path / "part-2.csv").write_text(HEADER + "ORD1,2024-03-02,ST2,SKU-2,9,9\n" + "ORD3,02/03/2024,st2,sku-2,3,1\n,,,,,\n")
    counts = {r.table_name: r.row_count for r in build_from_csv(spark, str(tmp_path), database).collect()}
    assert (counts["bronze_sales"], counts["silver_sales"], counts["silver_quarantine"]) == (5, 3, 2)
    silver = {r.order_id: r for r in spark.table(f"{database}.silver_sales").collect()}
    assert silver["ORD1"].revenue == 2.5 and silver["ORD2"].sku == "SKU\n1, OLD" and silver["ORD3"].store_id == "ST2"
