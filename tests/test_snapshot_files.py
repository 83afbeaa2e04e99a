"""Ingest of delivered CSV lines: DuckDB statement, built edge cases, quarantine."""

from __future__ import annotations

from loyalist import jobs
from loyalist.sources import snapshot_files as sf
from tests.compare import assert_same


def test_matches_reference_sql(spark, medium_dir):
    assert_same(jobs.ingest_snapshot_files(spark, medium_dir), medium_dir,
                sf.SNAPSHOT_FILES_SQL["ingest_snapshot_files"])


HEADER = " customer id,AGE,Gender,Category,Purchase Amount (USD),Location,Season,Review Rating," \
    "Subscription Status,Shipping Type,Discount Applied,Promo Code Used,Previous Purchases," \
    "Payment Method,Frequency of Purchases,Store Note\r"


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f1.csv", i + 1, line) for i, line in enumerate([HEADER, *rows])],
        "file_name string, line_no int, line string",
    )


def test_edge_cases(spark):
    # made-up delivered lines: quoting, NaN, bad numbers, short and unclosed lines
    rows = [
        '1,30, male ,Clothing,20.5,Ohio,Winter,NaN,No,Express,Yes,Yes,3,Cash,Weekly,"a, ""b"""\r',
        "",
        "2,forty,Male,Clothing,20,Ohio,Winter,4,No,Express,Yes,Yes,3,Cash,Weekly,",
        "3,30,Male,Clothing,$59.00,Ohio,Winter,4,No,Express,Yes,Yes,3,Cash,Weekly,",
        "4,30,Male,Clothing,20,Ohio,Winter,4,No,Express",
        '5,30,Male,Clothing,20,Ohio,Winter,4,No,Express,Yes,Yes,3,Cash,Weekly,"open',
        "6,,Male,,20,Ohio,Winter,,No,Express,Yes,Yes,3,Cash,Weekly,",
    ]
    parsed = sf.parse_lines(_lines(spark, rows))
    ok = {r["customer_id"]: r for r in sf.accepted_rows(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in sf.rejected_lines(parsed).collect()}
    assert sorted(ok) == [1, 6]
    assert ok[1]["gender"] == " male " and ok[1]["review_rating"] is None
    assert ok[1]["store_note"] == 'a, "b"' and ok[1]["channel"] is None
    assert ok[1]["purchase_amount"] == 20.5
    assert ok[6]["age"] is None and ok[6]["category"] is None and ok[6]["store_note"] is None
    assert bad == {4: "bad number: age", 5: "bad number: purchase_amount", 6: "field count",
                   7: "malformed quoting"}


def test_reordered_header_binds_by_name(spark):
    # made-up file whose header lists the fields in another order
    header = "Age,Customer ID," + ",".join(
        h for h in sf.S.SOURCE_HEADERS if h not in ("Age", "Customer ID")
    )
    values = ["41", "77"] + ["x"] * 13
    values[2 + list(h for h in sf.S.SOURCE_HEADERS if h not in ("Age", "Customer ID")).index("Purchase Amount (USD)")] = "12"
    values[2 + list(h for h in sf.S.SOURCE_HEADERS if h not in ("Age", "Customer ID")).index("Review Rating")] = "3.5"
    values[2 + list(h for h in sf.S.SOURCE_HEADERS if h not in ("Age", "Customer ID")).index("Previous Purchases")] = "9"
    lines = spark.createDataFrame(
        [("g.csv", 1, header), ("g.csv", 2, ",".join(values))], "file_name string, line_no int, line string"
    )
    row = sf.ingest_snapshot_files(lines).first()
    assert row["customer_id"] == 77 and row["age"] == 41 and row["previous_purchases"] == 9


def test_few_splits_are_spread_over_the_cores(spark):
    # made-up single-file delivery held in one partition
    lines = _lines(spark, [
        f"{i},30,Male,Clothing,20,Ohio,Winter,4,No,Express,Yes,Yes,3,Cash,Weekly," for i in range(40)
    ]).coalesce(1)
    spread = sf.spread_lines(lines)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r["customer_id"] for r in sf.ingest_snapshot_files(spread).collect()) == list(range(40))
    wide = lines.repartition(spark.sparkContext.defaultParallelism)
    assert sf.spread_lines(wide) is wide
