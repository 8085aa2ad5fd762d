"""Checkout carts: baskets, frequent item sets, rules and store reports.

A basket is the latest landed version of a cart (greatest ``loaded_at``),
its line split on commas with empty pieces dropped and repeats removed;
item text is exact.  Carts whose latest line is null or empty are not
baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.patterns import (
    applying_rules,
    association_rules,
    frequent_itemsets,
    frequent_itemsets_by_group,
    item_support_by_group,
    rules_by_group,
)
from tablelearn.operators.sketches import approx_distinct
from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.baskets import CART_COLUMNS, CART_SCHEMA, baskets, landed_baskets
from tablelearn.sources.files import read_text_folder, write_text_folder
from tablelearn.sources.tables import read_table
from tablelearn.sources.versions import VersionedTable
from tablelearn.workspace import materialize

TABLE = "cart_lines"
# Default thresholds for whole-table mining.
MIN_SUPPORT, MIN_CONFIDENCE = 0.3, 0.8
# Per-store mining: share of a store's baskets, with a floor in baskets.
STORE_SHARE, STORE_FLOOR, STORE_CONFIDENCE = 0.05, 10, 0.5
# Items reported by the support estimate, and its error bound.
SUPPORT_REPORT_CUT = 0.01


def carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE, CART_COLUMNS, spread_narrow=False)


def all_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets(carts(spark, tables_dir))


def basket_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed version as ``(cart_id, store_code, loaded_at, items)``;
    the number of null lines is written beside it."""
    out = JobOutputs(spark, "cart-parse")
    raw = carts(spark, tables_dir)
    out.write(raw.agg(F.sum(F.col("line").isNull().cast("long")).alias("null_lines")), "null_lines")
    return landed_baskets(raw)


def latest(spark: SparkSession, tables_dir: str, target: str | None = None, number: int = 0) -> DataFrame:
    """Exactly the latest version of each cart, every column as landed.

    The landed rows are merged into the cart table in the folder ``target``, a new
    one unless given, as its upsert with this ``number``.  Merging the same rows
    again changes nothing, and an older row never replaces a newer one.
    """
    table = VersionedTable(target or JobOutputs(spark, "cart-table").folder, CART_SCHEMA, "cart_id", "loaded_at")
    table.upsert(carts(spark, tables_dir), number)
    return table.rows(spark).select(*CART_COLUMNS)


def frequent(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``(items, freq)`` at the given minimum support share."""
    return frequent_itemsets(all_baskets(spark, tables_dir), min_support)


def rule_mining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets and single-consequent rules at support 0.3 and confidence
    0.8; both tables are written and the rules returned."""
    out = JobOutputs(spark, "cart-rules")
    b = materialize(all_baskets(spark, tables_dir).select("items"))
    itemsets, rules = association_rules(b, MIN_SUPPORT, MIN_CONFIDENCE)
    out.write(itemsets, "itemsets")
    return out.write(rules, "rules")


def store_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_baskets(spark, tables_dir).select("store_code", "items")


def store_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, sets in at least max(ceil(5% of its baskets), 10) baskets."""
    b = materialize(store_baskets(spark, tables_dir))
    return frequent_itemsets_by_group(b, "store_code", STORE_SHARE, STORE_FLOOR).drop("n_g")


def store_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, rules at confidence 0.5 from its own frequent sets."""
    b = materialize(store_baskets(spark, tables_dir))
    sets = materialize(frequent_itemsets_by_group(b, "store_code", STORE_SHARE, STORE_FLOOR))
    return rules_by_group(sets, "store_code", "n_g", STORE_CONFIDENCE)


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items to offer each loyalty customer: ``(customer_id, item, confidence)``.

    The rules of a store suggest them from the customer's baskets there; items
    that the customer has bought anywhere are left out.  Guests' baskets count for
    the rules, which are written per store.
    """
    out = JobOutputs(spark, "cart-recommendations")
    b = materialize(all_baskets(spark, tables_dir).select("store_code", "customer_id", "items"))
    sets = materialize(frequent_itemsets_by_group(b.select("store_code", "items"), "store_code", STORE_SHARE, STORE_FLOOR))
    rules = out.write(rules_by_group(sets, "store_code", "n_g", STORE_CONFIDENCE), "rules")
    known = b.filter("customer_id is not null")
    offers = applying_rules(known, rules, sets, "store_code").groupBy("customer_id", F.col("consequent").alias("item"))
    # Only items that some rule suggests can be left out.
    suggested = rules.select(F.col("consequent").alias("item")).distinct()
    bought = known.select("customer_id", F.explode("items").alias("item")).join(suggested, "item", "left_semi").distinct()
    return offers.agg(F.max("confidence").alias("confidence")).join(bought, ["customer_id", "item"], "left_anti")


# Rules are mined on baskets before this moment and tested on later ones.
BACKTEST_FROM = "2026-01-01 00:00:00+00:00"


def rule_backtest(spark: SparkSession, tables_dir: str, since: str = BACKTEST_FROM) -> DataFrame:
    """Whether each store's past rules still hold: ``(store_code, antecedent,
    consequent, confidence, later_baskets, later_confidence)``.

    ``later_baskets`` are the store's later baskets with the whole antecedent, and
    ``later_confidence`` is the share of them with the consequent, null if there
    are none.  Later baskets never change which rules there are.
    """
    is_past = F.col("checkout_ts") < F.lit(since).cast("timestamp")
    b = materialize(all_baskets(spark, tables_dir).select("store_code", "items", is_past.alias("past")))
    sets = materialize(frequent_itemsets_by_group(b.filter("past").select("store_code", "items"), "store_code", STORE_SHARE, STORE_FLOOR))
    rules = materialize(rules_by_group(sets, "store_code", "n_g", STORE_CONFIDENCE))
    rule = ["store_code", "antecedent", "consequent"]
    met = applying_rules(b.filter("not past").select("store_code", "items"), rules, sets, "store_code").groupBy(*rule)
    met = met.agg(F.count("*").alias("later"), F.count_if(F.array_contains("items", F.col("consequent"))).alias("held"))
    return rules.join(met, rule, "left").select(
        *rule, "confidence", F.coalesce("later", F.lit(0)).alias("later_baskets"), (F.col("held") / F.col("later")).alias("later_confidence")
    )


def store_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(store_code, item, baskets, support)``."""
    return item_support_by_group(store_baskets(spark, tables_dir), "store_code")


def item_support(spark: SparkSession, tables_dir: str, cut: float = SUPPORT_REPORT_CUT) -> DataFrame:
    """Share of baskets holding each item, for items at or above ``cut``.

    Counting is exact: one pass over the baskets with partial
    aggregation, whose state holds one counter per distinct item and task,
    so the result meets any error bound.  Each basket also contributes a
    null item, whose count is the number of baskets.
    """
    b = all_baskets(spark, tables_dir)
    rows = b.select(F.explode(F.concat("items", F.array(F.lit(None).cast("string")))).alias("item"))
    counts = materialize(rows.groupBy("item").agg(F.count("*").alias("c")))
    n = counts.filter(F.col("item").isNull()).first()
    total = float(n["c"]) if n is not None else 0.0
    found = counts.filter(F.col("item").isNotNull()).select("item", (F.col("c") / F.lit(total)).alias("support"))
    return found.filter(F.col("support") >= cut)


# Stores whose estimate is below this are counted exactly.
EXACT_BELOW = 200


def distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct loyalty customers per store (HyperLogLog++,
    about 1% error); stores with small estimates are counted exactly, so
    small counts are exact."""
    rows = carts(spark, tables_dir).select("store_code", "customer_id")
    est = rows.groupBy("store_code").agg(approx_distinct(F.col("customer_id")).alias("est"))
    small = est.filter(F.col("est") < EXACT_BELOW).select("store_code")
    exact = (
        rows.filter(F.col("customer_id").isNotNull())
        .join(small, "store_code", "left_semi")
        .groupBy("store_code", "customer_id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("store_code")
        .agg(F.count("*").alias("exact"))
    )
    return est.join(exact, "store_code", "left").select(
        "store_code", F.coalesce(F.col("exact"), F.when(F.col("est") < EXACT_BELOW, 0).otherwise(F.col("est"))).cast("bigint").alias("customers")
    )


def text_stage(spark: SparkSession, tables_dir: str, folder: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write every non-null line as a text folder and read it back."""
    out = JobOutputs(spark, "cart-text")
    path = folder or out.path("lines")
    write_text_folder(carts(spark, tables_dir), path, column="line", overwrite=overwrite)
    return read_text_folder(spark, path)


# Reference SQL (DuckDB).
_ITEMS = "list_transform(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '' AND list_position(p, p[i]) = i), lambda i: p[i])"

BASKET_PARSE_SQL = f"""SELECT cart_id, store_code, loaded_at, {_ITEMS} AS items
FROM (SELECT *, string_split(line, ',') AS p FROM {TABLE} WHERE line IS NOT NULL)"""

LATEST_SQL = f"""SELECT cart_id, store_code, customer_id, checkout_ts, loaded_at, line FROM {TABLE}
QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY loaded_at DESC) = 1"""

STORE_SUPPORT_SQL = f"""WITH {sql_parts.cart_baskets()},
sizes AS (SELECT store_code, count(*) AS n FROM baskets GROUP BY store_code)
SELECT b.store_code, u.item, count(*) AS baskets, count(*) / any_value(s.n) AS support
FROM baskets b, unnest(b.items) u(item) JOIN sizes s ON s.store_code = b.store_code
GROUP BY b.store_code, u.item"""

ITEM_SUPPORT_SQL = f"""WITH {sql_parts.cart_baskets()},
n AS (SELECT count(*)::DOUBLE AS n FROM baskets)
SELECT item, count(*) / any_value(n.n) AS support FROM baskets, unnest(items) u(item), n
GROUP BY item HAVING count(*) / any_value(n.n) >= {SUPPORT_REPORT_CUT}"""

FREQUENT_SQL = f"""WITH {sql_parts.cart_baskets()},
cut AS (SELECT ceil({MIN_SUPPORT} * count(*)) AS c FROM baskets),
e AS (SELECT cart_id, u.item FROM baskets, unnest(items) u(item)),
l1 AS (SELECT item, count(*) AS f FROM e GROUP BY item HAVING count(*) >= (SELECT c FROM cut)),
e1 AS (SELECT e.* FROM e JOIN l1 USING (item)),
l2 AS (
    SELECT a.item AS i1, b.item AS i2, count(*) AS f FROM e1 a JOIN e1 b ON a.cart_id = b.cart_id AND a.item < b.item
    GROUP BY a.item, b.item HAVING count(*) >= (SELECT c FROM cut)
),
l3 AS (
    SELECT a.item AS i1, b.item AS i2, c.item AS i3, count(*) AS f
    FROM e1 a JOIN e1 b ON a.cart_id = b.cart_id AND a.item < b.item JOIN e1 c ON c.cart_id = a.cart_id AND b.item < c.item
    WHERE (a.item, b.item) IN (SELECT (i1, i2) FROM l2)
    GROUP BY a.item, b.item, c.item HAVING count(*) >= (SELECT c FROM cut)
)
SELECT [item] AS items, f AS freq FROM l1
UNION ALL SELECT [i1, i2], f FROM l2
UNION ALL SELECT [i1, i2, i3], f FROM l3"""
