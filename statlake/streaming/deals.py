"""The commission feed as a stream.

The stream itself only appends: each micro-batch writes its own rows, reduced
to what later steps need, to a folder named by its batch id.  So its work
depends on the batch alone, however many deals there are, and a replayed
batch changes nothing.

``fold`` brings the tables up to date with the batches since its last run, at
whatever pace readers need.  It finds the deals whose latest version changed,
takes the replaced versions out of the totals and adds the new ones, and
writes every table for the newest batch.  A fold that was cut short starts
again from the last one that is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.operators import relational as rel
from statlake.plans.deals import FEED_COLUMNS
from statlake.plans.deals import rep_year_totals as shares_by_rep
from statlake.session import materialize
from statlake.streaming import state

FEED_SCHEMA = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("commission", T.IntegerType()),
    T.StructField("sales_reps", T.ArrayType(T.StringType())),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
LOG_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("late", T.BooleanType())])
REP_SCHEMA = T.StructType([
    T.StructField("sales_rep", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("total_share", T.DoubleType()), T.StructField("deals", T.LongType())])
DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("deals", T.LongType()),
    T.StructField("commission", T.LongType()), T.StructField("priced", T.LongType())])

#: Latest version per deal, latest on-time version per deal, rows loaded late, and totals.
TABLES = {"deals": FEED_SCHEMA, "on_time_deals": FEED_SCHEMA, "late_rows": FEED_SCHEMA,
          "rep_year_totals": REP_SCHEMA, "day_totals": DAY_SCHEMA}
ALL_TABLES = tuple(TABLES)
DEALS, REP_TOTALS, DAY_TOTALS = ("deals",), ("deals", "rep_year_totals"), ("on_time_deals", "late_rows", "day_totals")
LATE_DAYS = 7


def is_late(late_days: int = LATE_DAYS):
    return F.col("loaded_at") > F.col("booked_at") + F.expr(f"INTERVAL {int(late_days)} DAYS")


def _latest(df: DataFrame) -> DataFrame:
    return rel.latest_version(df, "deal_id", "loaded_at")


def apply_batch(root: str, late_days: int = LATE_DAYS):
    """The ``foreachBatch`` function that appends one micro-batch to the log in ``root``:
    the latest on-time version of each of its deals, and its late rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEED_COLUMNS, F.coalesce(is_late(late_days), F.lit(False)).alias("late"))
        on_time = _latest(rows.where(~F.col("late")))
        state.write_batch(on_time.unionByName(rows.where("late")), root, "log", batch_id)
    return apply


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          file_glob: str = "*.parquet", late_days: int = LATE_DAYS):
    """Start the feed stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(apply_batch(root, late_days)) \
                   .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def _changes(before: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winners, replaced): fresh rows that are now the latest of their deal, and the versions they replace."""
    newest = _latest(fresh)
    previous = before.join(newest.select("deal_id"), on="deal_id", how="left_semi")
    known = previous.select("deal_id", F.col("loaded_at").alias("__known"))
    winners = newest.join(known, on="deal_id", how="left").where(
        F.col("__known").isNull() | (F.col("loaded_at") > F.col("__known"))).drop("__known")
    return winners, previous.join(winners.select("deal_id"), on="deal_id", how="left_semi")


def _add_up(totals: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Totals with changes added; keys without a deal left are dropped."""
    sums = [c for c in totals.columns if c not in keys]
    return (totals.unionByName(changes).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
            .where(F.col("deals") > 0).select(totals.columns))


def _signed(winners: DataFrame, replaced: DataFrame, count) -> DataFrame:
    """``count`` of the winners, and that of the replaced versions taken away."""
    taken = count(replaced)
    negated = [(-F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.NumericType) else F.col(f.name)
               for f in taken.schema]
    return count(winners).unionByName(taken.select(negated))


def _by_day(deals: DataFrame) -> DataFrame:
    return deals.groupBy(F.to_date("booked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deals"), F.coalesce(F.sum("commission"), F.lit(0)).alias("commission"),
        F.count("commission").alias("priced"))


def _last_fold(spark: SparkSession, root: str, tables: tuple[str, ...]) -> int | None:
    """The newest batch for which every one of ``tables`` is written."""
    complete = set.intersection(*(set(state.committed_batches(spark, root, name)) for name in tables))
    return max(complete, default=None)


def fold(spark: SparkSession, root: str, tables: tuple[str, ...] = ALL_TABLES) -> None:
    """Bring ``tables`` up to date with the batches appended since their last fold.

    Fold and read a state folder with the same ``tables``: all, or one of the
    groups that belong together (``DEALS``, ``REP_TOTALS``, ``DAY_TOTALS``)."""
    last, batches = _last_fold(spark, root, tables), state.committed_batches(spark, root, "log")
    if not batches or batches[-1] == last:
        return
    newest, new = batches[-1], {}
    old = {name: state.read_as_of(spark, root, name, TABLES[name], last) for name in tables}
    fresh = state.read_log(spark, root, "log", LOG_SCHEMA).where(
        (F.col(state.BATCH_COL) > (-1 if last is None else last)) & (F.col(state.BATCH_COL) <= newest))
    on_time, late = (fresh.where(F.col("late") == flag).select(*FEED_COLUMNS) for flag in (False, True))
    if "deals" in tables:
        changed = _changes(old["deals"], fresh.select(*FEED_COLUMNS))[0]
        changed = materialize(changed)  # read by the table and by both sides of the totals
        new["deals"] = old["deals"].join(changed.select("deal_id"), "deal_id", "left_anti").unionByName(changed)
    if "rep_year_totals" in tables:
        replaced = old["deals"].join(changed.select("deal_id"), "deal_id", "left_semi")
        new["rep_year_totals"] = _add_up(old["rep_year_totals"], _signed(changed, replaced, shares_by_rep),
                                         ["sales_rep", "year"])
    if "day_totals" in tables:
        new["on_time_deals"] = _latest(old["on_time_deals"].unionByName(on_time))
        new["late_rows"] = old["late_rows"].unionByName(late).dropDuplicates(["deal_id", "loaded_at"])
        new["day_totals"] = _add_up(old["day_totals"], _signed(*_changes(old["on_time_deals"], on_time), _by_day), ["day"])
    for name, table in new.items():
        state.write_batch(table.select(TABLES[name].names), root, name, newest)


def _table(spark: SparkSession, root: str, name: str, tables: tuple[str, ...]) -> DataFrame:
    return state.read_as_of(spark, root, name, TABLES[name], _last_fold(spark, root, tables))


def deals_table(spark: SparkSession, root: str, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """The latest version of every deal, as of the last fold."""
    return _table(spark, root, "deals", tables)


def rep_year_totals(spark: SparkSession, root: str, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Total share and contributing deals per rep and year, as of the last fold."""
    return _table(spark, root, "rep_year_totals", tables)


def daily_totals(spark: SparkSession, root: str, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Deals and commission per booking day, with that day's late rows, as of the last fold."""
    late = _table(spark, root, "late_rows", tables).groupBy(F.to_date("booked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("late_rows"))
    return _table(spark, root, "day_totals", tables).join(late, on="day", how="left").select(
        "day", "deals", F.when(F.col("priced") > 0, F.col("commission")).alias("commission"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))


# ------------------------------------------------------------- SQL twins
# The maintained tables after the whole feed is processed, restated in SQL.

DEAL_STREAM_INGEST_SQL = """
SELECT deal_id, account, year, commission, sales_reps, booked_at, loaded_at
FROM commission_deals
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY loaded_at DESC) = 1
"""

DEAL_STREAM_REP_YEAR_TOTALS_SQL = """
WITH latest AS (
  SELECT * FROM commission_deals
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY loaded_at DESC) = 1),
kept AS (SELECT deal_id, year, commission / len(sales_reps) AS share, sales_reps FROM latest
         WHERE commission IS NOT NULL AND year IS NOT NULL AND len(sales_reps) > 0),
shares AS (SELECT deal_id, year, share,
                  lower(regexp_replace(unnest(sales_reps), '^\\s+|\\s+$', '', 'g')) AS sales_rep
           FROM kept)
SELECT sales_rep, year, sum(share) AS total_share, count(DISTINCT deal_id)::BIGINT AS deals
FROM shares WHERE sales_rep IS NOT NULL AND sales_rep <> ''
GROUP BY sales_rep, year
"""

DEAL_DAILY_COMMISSION_STREAM_SQL = """
WITH f AS (SELECT *, loaded_at > booked_at + INTERVAL 7 DAY AS late FROM commission_deals),
o AS (SELECT * FROM f WHERE NOT late
      QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT booked_at::DATE AS day, count(*)::BIGINT AS deals,
             sum(commission)::BIGINT AS commission FROM o GROUP BY 1),
l AS (SELECT booked_at::DATE AS day, count(*)::BIGINT AS late_rows
      FROM (SELECT DISTINCT deal_id, loaded_at, booked_at FROM f WHERE late) GROUP BY 1)
SELECT d.day, deals, commission, coalesce(late_rows, 0)::BIGINT AS late_rows
FROM d LEFT JOIN l USING (day)
"""
