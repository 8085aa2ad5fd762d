"""Tables stored as folders, late arrivals, inclusive cuts and odd lines."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from tablelearn.functions.text import word_tokens
from tablelearn.plans import car, health, labelled, sensor, sms, streams
from tablelearn.sources.libsvm import with_libsvm
from tablelearn.sources.tables import read_table
from tablelearn.streaming import scoring


def test_streams_read_tables_of_part_files(spark, small_tables, scratch):
    for table in ("cart_lines", "sensor_points", "saved_centres"):
        read_table(spark, small_tables, table, spread_narrow=False).repartition(4).write.parquet(f"{scratch}/{table}.parquet")
    streamed, stored = streams.sensor_assign(spark, scratch), sensor.score_saved(spark, scratch)
    assert streamed.count() == stored.select("point_id").distinct().count() > 0
    assert streams.cart_ingest(spark, scratch).count() == read_table(spark, scratch, "cart_lines").select("cart_id").distinct().count()


def test_late_readings_are_kept(spark, scratch):
    # Readings made up for the test; the last file lands a year behind the first.
    rows = [(1, "2026-06-01"), (2, "2026-06-02"), (1, "2026-06-01"), (3, "2025-06-01")]
    for k, (point, day) in enumerate(rows):
        row = spark.range(1).select(
            F.lit(point).cast("long").alias("point_id"), F.lit("D1").alias("device_code"),
            F.lit(day).cast("timestamp").alias("read_at"), F.lit(day).cast("timestamp").alias("received_at"), F.lit("1 2 3").alias("line"),
        )
        row.coalesce(1).write.parquet(f"{scratch}/landing/{k}")
    found = scoring.assign_readings(spark, [[0.0, 0.0, 0.0]], f"{scratch}/landing/*", f"{scratch}/state", files_per_batch=1)
    assert sorted(r.point_id for r in found.collect()) == [1, 2, 3]


def test_tokens_keep_inner_controls_before_a_last_line_break(spark):
    text = spark.range(1).select(word_tokens(F.lit("ab\t\u0085 x\t ")).alias("t")).first().t
    assert text == ["ab\t\u0085", "x\t "]


def test_long_libsvm_line(spark):
    line = "1 " + " ".join(f"{k}:1" for k in range(1, 20_001))
    row = with_libsvm(spark.createDataFrame([(line,)], "line string")).select("reason", F.size("indices").alias("n")).first()
    assert (row.reason, row.n) == (None, 20_000)


def test_vocabulary_of_common_terms(spark, small_tables):
    rows = {r.term: r for r in sms.common_vocabulary(spark, small_tables, min_df=3).collect()}
    messages: Counter = Counter()
    terms: Counter = Counter()
    for line in (r.line for r in read_table(spark, small_tables, "sms_inbox").filter("instr(line, ',') > 0").collect()):
        own = [t.strip("".join(map(chr, range(33)))) for t in line.split(",", 1)[1].split(" ")]
        terms.update(t for t in own if t)
        messages.update({t for t in own if t})
    order = sorted((t for t in terms if messages[t] >= 3), key=lambda t: (-terms[t], t.encode()))
    assert [(r.term, r.term_count, r.message_count) for r in sorted(rows.values())] == [(t, terms[t], messages[t]) for t in order]


def test_gini_tree_root_has_the_largest_gain(spark, small_tables):
    train, _ = car.train_test(spark, small_tables, car.TREE_SEED)
    rows = [(r.features, r.label) for r in train.select("features", "label").collect()]

    def gini(own):
        return 1 - sum((n / len(own)) ** 2 for n in Counter(label for _, label in own).values())

    def gain(k, cut):
        sides = [[r for r in rows if (r[0][k] <= cut) == left] for left in (True, False)]
        return gini(rows) - sum(len(side) * gini(side) for side in sides) / len(rows)

    gains = {(k, (a + b) / 2): gain(k, (a + b) / 2) for k in range(6) for a, b in pairwise(sorted({r[0][k] for r in rows}))}
    root = car.gini_tree_nodes(spark, small_tables).filter("node_id = 0").first()
    assert abs(root.gain - max(gains.values())) < 1e-9 and abs(gains[root.feature_index, root.threshold] - root.gain) < 1e-9


def test_products_fit_no_worse(spark, small_tables):
    plain, products = health.pair_products_job(spark, small_tables).orderBy("feature_set").collect()
    assert (plain.width, products.width) == (6, 21) and plain.n == products.n > 0
    assert products.train_log_loss <= plain.train_log_loss + 1e-6
