"""Quarantine reports: every rejected landing line with its reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.delimited import with_category_text, with_dense, with_labelled_dense, with_positional_csv
from tablelearn.sources.libsvm import with_libsvm
from tablelearn.sources.tables import read_table, rejected_rows

# LIBSVM landing tables: (table, id column, feature width).
LIBSVM_TABLES = [
    ("health_checks", "record_id", 6),
    ("plane_samples", "sample_id", 2),
    ("air_samples", "sample_id", 10),
    ("car_ratings", "rating_id", 6),
]
COLUMNS = ["table_name", "row_id", "reason", "line"]


def _tagged(df: DataFrame, table: str, id_col: str) -> DataFrame:
    return rejected_rows(df).select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), "reason", "line")


def libsvm_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected LIBSVM lines of the four labelled-point tables; the table
    and counts per table and reason are written out."""
    out = JobOutputs(spark, "libsvm-quarantine")
    parts = [
        _tagged(with_libsvm(read_table(spark, tables_dir, t, [i, "line"]), "line", w), t, i)
        for t, i, w in LIBSVM_TABLES
    ]
    table = out.write(reduce(DataFrame.unionByName, parts), "quarantine")
    out.write(table.groupBy("table_name", "reason").agg(F.count("*").alias("rejected")), "counts")
    return table


def delimited_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected house, biopsy, sensor and message lines; written out."""
    out = JobOutputs(spark, "delimited-quarantine")
    house = with_positional_csv(read_table(spark, tables_dir, "house_rows", ["row_id", "line"]), list(range(13)), 13)
    biopsy = with_labelled_dense(read_table(spark, tables_dir, "biopsy_lines", ["sample_id", "line"]), 8)
    sensor_raw = read_table(spark, tables_dir, "sensor_points", ["point_id", "line"], spread_narrow=False).dropDuplicates(["point_id"])
    sensor = with_dense(sensor_raw, 3)
    sms = with_category_text(read_table(spark, tables_dir, "sms_inbox", ["msg_id", "line"]))
    parts = [
        _tagged(house, "house_rows", "row_id"),
        _tagged(biopsy, "biopsy_lines", "sample_id"),
        _tagged(sensor, "sensor_points", "point_id"),
        _tagged(sms, "sms_inbox", "msg_id"),
    ]
    return out.write(reduce(DataFrame.unionByName, parts), "quarantine")


# Reference SQL (DuckDB).
def _libsvm_reasons_sql(table: str, id_col: str, width: int) -> str:
    token_ok = f"(regexp_full_match(p, '[+-]?[0-9]+:{sql_parts.NUM}') AND coalesce(isfinite(TRY_CAST(split_part(p, ':', 2) AS DOUBLE)), false))"
    return f"""SELECT '{table}' AS table_name, {id_col} AS row_id, reason, line FROM (
    SELECT {id_col}, line,
        CASE WHEN line IS NULL THEN 'null'
             WHEN t = '' THEN 'empty'
             WHEN starts_with(t, '#') THEN 'comment'
             WHEN NOT {sql_parts.is_number('toks[1]')} THEN 'bad_label'
             WHEN len(list_filter(toks[2:], lambda p: NOT {token_ok})) > 0 THEN 'bad_token'
             WHEN len(list_filter(idx, lambda i: i < 1 OR i > {width})) > 0 THEN 'index_range'
             WHEN NOT (list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)) THEN 'not_ascending'
        END AS reason
    FROM (SELECT *, list_transform(toks[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS BIGINT)) AS idx
          FROM (SELECT {id_col}, line, trim(line) AS t, string_split_regex(trim(line), ' +') AS toks FROM {table}))
) WHERE reason IS NOT NULL"""


LIBSVM_REJECTS_SQL = "\nUNION ALL\n".join(_libsvm_reasons_sql(t, i, w) for t, i, w in LIBSVM_TABLES)


def _reason(null_empty: str, count_ok: str, numbers_ok: str) -> str:
    return f"""CASE WHEN line IS NULL THEN 'null' WHEN {null_empty} THEN 'empty'
             WHEN NOT ({count_ok}) THEN 'field_count' WHEN NOT ({numbers_ok}) THEN 'bad_number' END"""


_HOUSE_FIELD = sql_parts.trimmed_piece("f[i]")
_HOUSE = f"""SELECT 'house_rows' AS table_name, row_id, {_reason(
    f"{sql_parts.trimmed_piece('line')} = ''",
    "len(f) >= 14",
    f"len(list_filter(range(1, 15), lambda i: NOT {sql_parts.is_number(_HOUSE_FIELD)})) = 0",
)} AS reason, line FROM (SELECT *, string_split(line, ',') AS f FROM house_rows)"""

_BIOPSY = f"""SELECT 'biopsy_lines', sample_id, {_reason(
    "trim(line) = ''",
    "len(p) = 2 AND len(x) = 8",
    f"{sql_parts.is_number('trim(p[1])')} AND len(list_filter(x, lambda v: NOT {sql_parts.is_number('v')})) = 0",
)}, line FROM (SELECT *, string_split_regex(trim(p[2]), ' +') AS x
               FROM (SELECT *, string_split(trim(line), ',') AS p FROM biopsy_lines))"""

_SENSOR = f"""SELECT 'sensor_points', point_id, {_reason(
    "trim(line) = ''",
    "len(x) = 3",
    f"len(list_filter(x, lambda v: NOT {sql_parts.is_number('v')})) = 0",
)}, line FROM (SELECT *, string_split_regex(trim(line), ' +') AS x
               FROM (SELECT DISTINCT point_id, line FROM sensor_points))"""

_SMS = f"""SELECT 'sms_inbox', msg_id, {_reason(
    f"{sql_parts.trimmed_piece('line')} = ''", "strpos(line, ',') > 0", "true",
)}, line FROM sms_inbox"""

DELIMITED_REJECTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join([_HOUSE, _BIOPSY, _SENSOR, _SMS]) + "\n) WHERE reason IS NOT NULL"
