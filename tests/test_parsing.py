"""Line parsers: valid rows, rejection reasons and number rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelearn.functions.numbers import is_number
from tablelearn.functions.text import distinct_items, word_tokens
from tablelearn.sources.delimited import with_category_text, with_dense, with_labelled_dense, with_positional_csv
from tablelearn.plans import plane
from tablelearn.sources.libsvm import labelled_points, with_libsvm
from tablelearn.sources.tables import rejected_rows, valid_rows


def test_number_rules(spark):
    cases = ["1", "-1.5", "+.5", "2e-3", "1.", " 1", "nan", "inf", "1e400", "0x10", "1d", "", None, "1,5"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_number(F.col("t")).alias("ok")).collect()}
    assert got == {
        "1": True, "-1.5": True, "+.5": True, "2e-3": True, "1.": True, " 1": False, "nan": False,
        "inf": False, "1e400": False, "0x10": False, "1d": False, "": False, None: False, "1,5": False,
    }


def test_libsvm_reasons_and_values(spark):
    lines = [
        (1, "1 1:2.5 3:4"),
        (2, "0  1:0 2:7 "),  # doubled and trailing spaces, explicit zero
        (3, None),
        (4, "   "),
        (5, "# comment"),
        (6, "x 1:2"),
        (7, "1 1:n/a"),
        (8, "1 0:1 2:2"),
        (9, "1 3:1 2:2"),
        (10, "1 2:1 2:2"),
        (11, "1 4:1"),
        (12, "1"),
        (13, "1 1:1e400"),
    ]
    df = spark.createDataFrame(lines, "id long, line string")
    parsed = with_libsvm(df, "line", 3)
    reasons = {r["id"]: r["reason"] for r in rejected_rows(parsed).collect()}
    assert reasons == {
        3: "null", 4: "empty", 5: "comment", 6: "bad_label", 7: "bad_token", 8: "index_range",
        9: "not_ascending", 10: "not_ascending", 11: "index_range", 13: "bad_token",
    }
    rows = {r["id"]: r for r in valid_rows(parsed).collect()}
    assert rows[1]["indices"] == [0, 2] and rows[1]["values"] == [2.5, 4.0]
    assert rows[2]["indices"] == [1] and rows[2]["values"] == [7.0]
    assert rows[1]["features"] == [2.5, 0.0, 4.0]
    assert rows[12]["features"] == [0.0, 0.0, 0.0]


def test_libsvm_width_inferred(spark):
    df = spark.createDataFrame([(1, "1 1:1 5:2"), (2, "0 2:1"), (3, "# c"), (4, "1 3:x")], "id long, line string")
    valid, rejected, width = labelled_points(df, keep=["id"])
    assert width == 5
    assert sorted(r["id"] for r in valid.collect()) == [1, 2]
    assert [(r["id"], r["reason"]) for r in rejected.collect()] == [(4, "bad_token")]


def test_positional_csv(spark):
    good = ",".join(str(i) for i in range(14))
    lines = [
        (1, good),
        (2, good + ",agent-1,resale"),
        (3, good + ","),
        (4, ",".join(["1"] * 9)),
        (5, good.replace("5", "NA", 1)),
        (6, " " + good.replace(",", ", ")),
        (7, ""),
        (8, None),
    ]
    df = spark.createDataFrame(lines, "id long, line string")
    parsed = with_positional_csv(df, list(range(13)), 13)
    ok = {r["id"]: r for r in valid_rows(parsed).collect()}
    assert sorted(ok) == [1, 2, 3, 6]
    assert ok[1]["label"] == 13.0 and ok[1]["features"] == [float(i) for i in range(13)]
    bad = {r["id"]: r["reason"] for r in rejected_rows(parsed).collect()}
    assert bad == {4: "field_count", 5: "bad_number", 7: "empty", 8: "null"}


def test_labelled_dense_and_dense(spark):
    lines = [
        (1, "0.5,1 2 3"),
        (2, " -1,1  2 3 "),
        (3, "marker,1 2 3"),
        (4, "1;1 2 3"),
        (5, "1,1 2"),
        (6, "1,2,1 2 3"),
    ]
    df = spark.createDataFrame(lines, "id long, line string")
    parsed = with_labelled_dense(df, 3)
    assert {r["id"]: r["features"] for r in valid_rows(parsed).collect()} == {1: [1.0, 2.0, 3.0], 2: [1.0, 2.0, 3.0]}
    assert {r["id"]: r["reason"] for r in rejected_rows(parsed).collect()} == {
        3: "bad_number", 4: "field_count", 5: "field_count", 6: "field_count",
    }
    pts = spark.createDataFrame([(1, "1 2 3"), (2, "1 nan 3"), (3, "1e400 1 1"), (4, "1 2"), (5, " 1  2 3 ")], "id long, line string")
    dense = with_dense(pts, 3)
    assert sorted(r["id"] for r in valid_rows(dense).collect()) == [1, 5]
    assert {r["id"]: r["reason"] for r in rejected_rows(dense).collect()} == {2: "bad_number", 3: "bad_number", 4: "field_count"}


def test_category_text_keeps_commas(spark):
    # Message lines below are made up for the test.
    lines = [(1, "ham,hi, there,  you"), (2, "label,message"), (3, "no comma"), (4, ""), (5, None), (6, "Ham ,x")]
    df = spark.createDataFrame(lines, "id long, line string")
    parsed = with_category_text(df)
    ok = {r["id"]: (r["category"], r["message"]) for r in valid_rows(parsed).collect()}
    assert ok == {1: ("ham", "hi, there,  you"), 2: ("label", "message"), 6: ("Ham ", "x")}
    assert {r["id"]: r["reason"] for r in rejected_rows(parsed).collect()} == {3: "field_count", 4: "empty", 5: "null"}


def test_word_tokens(spark):
    texts = [("a  b ",), (" \tx\ty\t ",), ("   ",), ("Ok, OK",), (None,)]
    df = spark.createDataFrame(texts, "t string")
    got = [r["w"] for r in df.select(word_tokens(F.col("t")).alias("w")).collect()]
    assert got == [["a", "", "b"], ["", "x\ty"], [], ["Ok,", "OK"], None]


def test_distinct_items_keep_text(spark):
    df = spark.createDataFrame([("bread,Bread, milk,,bread,",), ("",)], "line string")
    got = [r["i"] for r in df.select(distinct_items(F.col("line")).alias("i")).collect()]
    assert got == [["bread", "Bread", " milk"], []]


def test_category_text_truncate_option(spark):
    # A made-up message line.
    df = spark.createDataFrame([(1, "spam,win, now, free")], "id long, line string")
    row = valid_rows(with_category_text(df, truncate=True)).first()
    assert (row["category"], row["message"]) == ("spam", "win")


def test_libsvm_indices_of_any_size(spark):
    lines = [(1, "1 1:1 3000000000:2"), (2, "0 2:1 1000000:5"), (3, "1 99999999999999999999:1"), (4, "1")]
    valid, rejected, width = labelled_points(spark.createDataFrame(lines, "id long, line string"), keep=["id"])
    assert width == 1_000_000
    assert {r["id"]: (r["size"], r["indices"], r["values"]) for r in valid.collect()} == {
        2: (width, [1, 999_999], [1.0, 5.0]), 4: (width, [], []),
    }
    assert {r["id"]: r["reason"] for r in rejected.collect()} == {1: "index_range", 3: "bad_token"}


def test_each_part_of_a_split_parses_only_its_rows(spark, small_tables):
    train, _ = plane.train_test(spark, small_tables, "offset")
    plan = train._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("PushedFilters"):]
    assert "EqualTo(set_name,offset)" in scan[:200]
    assert plan.rindex("md5") > plan.rindex("regexp_extract_all")  # the plan lists the scan last
