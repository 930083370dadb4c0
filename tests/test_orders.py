"""Order detection and repair rules on invented rows, including dirty edge cases."""

from __future__ import annotations

import datetime as dt

from refinery.plans import orders as O

COLS = ", ".join(f"{c} string" for c in O.ORDER_COLUMNS)


def raw(spark, rows):
    full = [tuple(list(r) + [None] * (10 - len(r))) for r in rows]
    return spark.createDataFrame(full, COLS)


# Made-up customers, addresses and phones for the test.
ROWS = [
    ("1", "o'neil  SMITH ", " A@B.COM ", "555-0100", " usa ", "2023-02-28", "3.0", "9.99", "120.9", "Shipped"),
    ("2", "mary-jo", "ab.example", "12-3", "United Kingdom", "2023-02-30", "-1", "$5", "-0.5", "Pending"),
    ("3", "ana", None, "+34600111222", "Gb", "02/28/2023", "0", "nan", "unknown", "Completed"),
    ("3", "ana", None, "+34600111222", "Gb", "02/28/2023", "0", "nan", "unknown", "Completed"),
    ("10", "ana", None, "+34600111222", "Gb", "02/28/2023", "0", "nan", "unknown", "Completed"),
    ("4", "zed", "z@q", None, "Mexico", None, None, "0", "121", "Returned"),
]


def ids(df):
    return sorted(r["OrderID"] for r in df.collect())


def test_invalid_predicates(spark):
    df = raw(spark, ROWS)
    assert ids(O.invalid_rows(df, "invalid_email")) == ["10", "2", "3", "3"]
    assert ids(O.invalid_rows(df, "invalid_phone")) == ["10", "3", "3", "4"]
    assert ids(O.invalid_rows(df, "invalid_quantity")) == ["10", "2", "3", "3"]
    assert ids(O.invalid_rows(df, "invalid_age")) == ["10", "3", "3", "4"]
    assert ids(O.invalid_rows(df, "invalid_date")) == ["2"]
    assert ids(O.invalid_rows(df, "invalid_price")) == ["10", "2", "3", "3", "4"]


def test_repair_and_dedup(spark):
    out = {r["OrderID"]: r for r in O.clean_orders(raw(spark, ROWS)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 10]
    a = out[1]
    assert (a["CustomerName"], a["Email"], a["Phone"], a["Country"]) == ("O'Neil  Smith", "a@b.com", "5550100", "USA")
    assert (a["OrderDate"], a["Quantity"], a["Price"], a["CustomerAge"]) == (dt.date(2023, 2, 28), 3, 9.99, 120)
    b = out[2]
    assert (b["Country"], b["OrderDate"], b["Quantity"], b["Price"], b["CustomerAge"], b["Phone"]) == ("UK", None, None, None, 0, None)
    assert out[3]["Country"] == "UK" and out[3]["OrderDate"] is None and out[3]["CustomerAge"] is None


def test_issue_report_and_summary(spark):
    df = raw(spark, ROWS)
    rep = O.issue_report(df, n=2).collect()
    email = sorted((r["rank"], r["OrderID"], r["total"]) for r in rep if r["check_name"] == "invalid_email")
    assert email == [(1, "2", 4), (2, "3", 4)]
    s = O.cleaning_summary(df).collect()[0]
    assert (s["rows_before"], s["rows_after"]) == (6, 5)


def test_dedup_by_content_and_identity(spark):
    clean = O.clean_orders(raw(spark, ROWS))
    kept = ids(O.dedup_by_content(clean))
    assert kept == [1, 2, 3, 4]
    groups = {r["OrderID"]: (r["customer_id"], r["group_size"]) for r in O.customer_groups(clean).collect()}
    # 3 and 10 keep no email or valid phone after repair, so each is alone.
    assert groups[10] == (10, 1) and groups[3] == (3, 1) and groups[1] == (1, 1)
    chain = raw(spark, [
        ("20", "a", "e1@x.org", None), ("21", "b", "E1@x.org ", "555 1234"), ("22", "c", None, "555-1234"),
        ("23", "d", "e2@x.org", "5551234"), ("24", "e", "e3@x.org", None),
    ])
    got = {r["OrderID"]: (r["customer_id"], r["group_size"]) for r in O.customer_groups(O.clean_orders(chain)).collect()}
    assert got == {20: (20, 4), 21: (20, 4), 22: (20, 4), 23: (20, 4), 24: (24, 1)}


def test_impute(spark):
    clean = O.clean_orders(raw(spark, ROWS))
    out = {r["OrderID"]: r for r in O.impute(clean).collect()}
    assert out[3]["OrderDate"] == dt.date(2023, 2, 28) and out[2]["OrderDate"] == dt.date(2023, 2, 28)
    assert out[4]["Email"] == "z@q" and out[3]["Email"] == "unknown" and out[4]["Phone"] == "unknown"
    assert out[2]["Price"] == 9.99 and out[2]["Quantity"] == 3


def test_feed_parsing_counts_fields_and_pads(spark):
    lines = [
        ("f1", 1, " orderid ,CustomerName,Email,Phone,Country,OrderDate,Quantity,Price,CustomerAge,OrderStatus\r"),
        ("f1", 2, '7,"Doe, Jane",j@d.org,555,USA,2023-01-01,1,2.5,30,Shipped\r'),
        ("f1", 3, "8,Short,NA,,Spain\r"),
        ("f1", 4, "\r"),
        ("f1", 5, "9,a,b,c,d,e,f,g,h,i,extra\r"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    rows, rejects = O.parse_feed(df)
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [2, 3]
    assert got[2]["OrderID"] == "7" and got[2]["CustomerName"] == "Doe, Jane" and got[2]["OrderStatus"] == "Shipped"
    assert got[3]["Email"] is None and got[3]["Phone"] is None and got[3]["Country"] == "Spain" and got[3]["OrderStatus"] is None
    rej = rejects.collect()
    assert [(r["line_no"], r["fields"]) for r in rej] == [(5, 11)]
    assert not rej[0]["line"].endswith("\r")


def test_status_by_month(spark):
    import datetime as dt

    # Invented clean orders: two statuses, one missing date, one missing price.
    rows = [
        (1, "Shipped", dt.date(2024, 1, 5), 2, 10.0),
        (2, "Shipped", dt.date(2024, 1, 20), 1, None),
        (3, "Pending", dt.date(2024, 2, 1), None, 5.0),
        (4, "Shipped", None, 3, 1.0),
        (5, "Shipped", dt.date(2024, 2, 29), 4, 2.5),
    ]
    df = spark.createDataFrame(rows, "OrderID bigint, OrderStatus string, OrderDate date, Quantity int, Price double")
    got = {(r["OrderStatus"], r["month"]): (r["orders"], r["units"], r["value"]) for r in O.status_by_month(df).collect()}
    assert got == {
        ("Shipped", dt.date(2024, 1, 1)): (2, 3, 20.0),
        ("Pending", dt.date(2024, 2, 1)): (1, None, None),
        ("Shipped", dt.date(2024, 2, 1)): (1, 4, 10.0),
    }


def test_quality_scorecard_before_cleaning(spark):
    got = {r["column_name"]: r for r in O.quality_scorecard(raw(spark, ROWS)).collect() if r["side"] == "before"}
    shares = {c: (got[c]["completeness"], got[c]["validity"]) for c in ("Email", "Quantity", "OrderID")}
    assert shares == {"Email": (3 / 6, 2 / 3), "Quantity": (5 / 6, 1 / 5), "OrderID": (1.0, 1.0)}
    assert {r["uniqueness"] for r in got.values()} == {5 / 6}
