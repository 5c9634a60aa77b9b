"""Upsert freshly ingested workbook rows into the month-partitioned ledger.

A store-month of one statement kind (P&L or balance) is replaced as a whole:
every ledger row of a (location, month, kind) that the new rows cover is
dropped and the new rows take its place. When several files cover the same
store-month-kind (a reissue), only the file with the latest modification
time counts (ties: the greatest path).

Kind of a row: 'bal' when account_num < 4000, otherwise 'pl' (a NULL
account number counts as P&L).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dims import bounded_broadcast
from ..session import checkpoint_dir
from ..sources import workbooks
from ..sources.month_tables import publish_months

MERGED_COLUMNS = ["location", "monthdt", "account", "account_num", "value", "controllable",
                  "source"]


def kind_of_account(num_col) -> F.Column:
    """'bal' for balance accounts (below 4000), else 'pl'."""
    return F.when(num_col < 4000, F.lit("bal")).otherwise(F.lit("pl"))


def ingested_rows(cells: DataFrame, overrides: DataFrame, cost_classes: DataFrame) -> DataFrame:
    """P&L and balance rows of every valid file (no scaffold) with the file's
    modification time and the row's kind. Each kind's files are indexed once;
    rows take the modification time from the index."""
    pl_index = workbooks.file_index(cells, workbooks.PL)
    bal_index = workbooks.file_index(cells, workbooks.BALANCE)
    pl = workbooks.ingest_pl_workbooks(cells, overrides, cost_classes, scaffold=False,
                                       index=pl_index, carried=("modified",))
    bal = (workbooks.ingest_balance_workbooks(cells, overrides, scaffold=False, index=bal_index,
                                              carried=("modified",))
           .withColumn("controllable", F.lit(None).cast("string")))
    return pl.unionByName(bal).withColumn("kind", kind_of_account(F.col("account_num")))


def latest_file_rows(rows: DataFrame) -> DataFrame:
    """Keep, per (location, monthdt, kind), only rows of the latest file.

    The rows of each store-month-kind (its account rows across the files that
    cover it, a bounded set) are gathered in one row, so that the ingested rows
    are computed once and a store's and file's name travel once for all of them.
    """
    keys = ["location", "monthdt", "kind"]
    rest = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys)
            .agg(F.max(F.struct("modified", "path")).alias("_latest"), F.collect_list(F.struct(*rest)).alias("_rows"))
            .select(*keys, F.expr("inline(filter(_rows, r -> r.path = _latest.path))")))


def _year_and_bit() -> tuple[F.Column, F.Column]:
    """The year of a row's monthdt, and one bit for its month and kind in that year."""
    slot = F.month("monthdt") * 2 + (F.col("kind") == "bal").cast("int")
    return F.year("monthdt"), F.call_function("shiftleft", F.lit(1), slot)


def without_covered(ledger: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of `ledger` whose (location, monthdt, kind) has no row in `fresh`.

    What `fresh` covers is put into one number per store and year, so that it
    stays small enough to send to every task and the ledger need not be shuffled.
    """
    year, bit = _year_and_bit()
    covered = bounded_broadcast(fresh.filter("location IS NOT NULL AND monthdt IS NOT NULL")
                                .groupBy("location", year.alias("_year")).agg(F.bit_or(bit).alias("_covered")))
    return (ledger.withColumn("_year", year).join(covered, ["location", "_year"], "left")
            .filter(F.coalesce(F.col("_covered").bitwiseAND(bit), F.lit(0)) == 0).drop("_year", "_covered"))


def ledger_month_replace(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ledger with every store-month-kind covered by `new_rows` replaced.

    `ledger` is the typed ledger plus its source_file; NULL locations never match.
    """
    checkpoint_dir(new_rows.sparkSession)
    # The fresh rows tell what to drop and are added in its place; save them once.
    fresh = latest_file_rows(new_rows).checkpoint(eager=True)
    old = ledger.withColumn("kind", kind_of_account(F.col("account_num")))
    return (without_covered(old, fresh).select("location", "monthdt", "account", "account_num", "value", "controllable",
                        F.col("source_file").alias("source"))
            .unionByName(fresh.select("location", "monthdt", "account", "account_num", "value",
                                      "controllable", F.col("path").alias("source"))))


def replace_months_in_table(merged: DataFrame, new_rows: DataFrame, table_path: str) -> None:
    """Publish the merged rows of the months the new rows touch in a ledger
    table of `sources.month_tables`.

    All these months change at once: readers see the ledger before or after the
    upsert, never a mix, also when a run stops half-way. Running again with the
    same files leaves the same rows.
    """
    months = new_rows.select("monthdt").distinct()
    publish_months(merged.join(months, "monthdt", "left_semi"), table_path)


def _ledger_month_replace_sql() -> str:
    pl = workbooks.ingest_body_sql(workbooks.PL)
    bal = workbooks.ingest_body_sql(workbooks.BALANCE)
    return f"""
WITH pl AS ({pl}),
bal AS ({bal}),
mod AS (SELECT path, max(modified) AS modified FROM workbook_cells GROUP BY path),
n AS (SELECT r.*, mod.modified, CASE WHEN r.account_num < 4000 THEN 'bal' ELSE 'pl' END AS kind
      FROM (SELECT path, location, monthdt, account, account_num, value, controllable FROM pl
            UNION ALL
            SELECT path, location, monthdt, account, account_num, value, NULL AS controllable FROM bal) r
      LEFT JOIN mod USING (path)),
pick AS (SELECT location, monthdt, kind, arg_max(path, (modified, path)) AS path
         FROM n GROUP BY ALL),
fresh AS (SELECT n.* FROM n JOIN pick ON n.location IS NOT DISTINCT FROM pick.location
          AND n.monthdt = pick.monthdt AND n.kind = pick.kind AND n.path = pick.path),
old AS (SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS monthdt, account, account_num,
               CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value, controllable,
               source_file, CASE WHEN account_num < 4000 THEN 'bal' ELSE 'pl' END AS kind
        FROM ledger)
SELECT location, monthdt, account, account_num, value, controllable, source_file AS source
FROM old WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.location = old.location
                           AND f.monthdt = old.monthdt AND f.kind = old.kind)
UNION ALL
SELECT location, monthdt, account, account_num, value, controllable, path AS source FROM fresh"""


# The merged ledger, for checking `ledger_month_replace` in DuckDB.
LEDGER_MONTH_REPLACE_SQL = _ledger_month_replace_sql()
