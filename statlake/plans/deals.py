"""Jobs over ``commission_deals``: the raw commission feed as loaded.

The feed repeats deals: exact re-sends and corrections with a later
``loaded_at``.  Unless a job says it reads the raw feed, it first reduces
the feed to the latest version of every deal (one ``max_by`` aggregation,
combined map-side so a heavily corrected deal costs nothing extra).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions import random as rnd
from statlake.functions.text import normalize_name
from statlake.operators import relational as rel
from statlake.operators import sampling as sa
from statlake.operators import stats as st
from statlake.session import materialize
from statlake.sources import read_table

FEED_COLUMNS = ["deal_id", "account", "year", "commission", "sales_reps", "booked_at",
                "loaded_at"]
YEAR_FRACTIONS = {"2012": 0.1, "2013": 0.2, "2014": 0.3, "2015": 0.5, "2016": 0.7}


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commission_deals")


def latest_deals(spark: SparkSession, data_dir: str,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per deal_id: the version with the latest loaded_at.

    ``columns`` limits the carried columns (deal_id and loaded_at are always
    kept), so the scan reads only what the caller needs: versions of a deal
    with equal loaded_at are identical, so any subset picks the same row.
    """
    wanted = FEED_COLUMNS if columns is None else \
        [c for c in FEED_COLUMNS if c in set(columns) | {"deal_id", "loaded_at"}]
    return rel.latest_version(_feed(spark, data_dir).select(*wanted), "deal_id", "loaded_at")


def deal_commission_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of current deal commissions."""
    return st.moments(latest_deals(spark, data_dir, ["commission"]), "commission")


def deal_frequent_accounts(spark: SparkSession, data_dir: str,
                           support: float = 0.05) -> DataFrame:
    """Accounts (exactly as stored, null included) holding more than
    ``support`` of all current deals, with their exact counts."""
    counts = materialize(latest_deals(spark, data_dir, ["account"])
                         .groupBy("account").agg(F.count("*").alias("deals")))
    total = counts.agg(F.sum("deals")).first()[0] or 0
    return counts.where(F.col("deals") > F.lit(support * total)).select(
        "account", "deals", (F.col("deals") / F.lit(float(total))).alias("share"))


def deal_frequent_accounts_approx(spark: SparkSession, data_dir: str,
                                  support: float = 0.05) -> DataFrame:
    """One-pass frequent-item candidates of the raw feed's accounts: every
    account above ``support`` appears, at most 1/support rows in total."""
    items = _feed(spark, data_dir).freqItems(["account"], support)
    return items.select(F.explode("account_freqItems").alias("account"))


def deal_rep_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps listed on each current deal and the equal share of its commission."""
    deals = latest_deals(spark, data_dir, ["commission", "sales_reps"])
    reps = F.when(F.col("sales_reps").isNotNull(), F.size("sales_reps")).cast("int")
    return deals.select("deal_id", reps.alias("reps"),
                        F.try_divide(F.col("commission").cast("double"), reps).alias("share"))


def rep_shares(deals: DataFrame) -> DataFrame:
    """One row per (deal, listed rep entry): the rep's normalised name, the
    booking year and an equal share of the commission.  Deals without a
    commission, a year or any listed rep are skipped; entries that are
    empty after trimming count towards the split but give no row."""
    kept = deals.where(F.col("commission").isNotNull() & F.col("year").isNotNull()
                       & F.col("sales_reps").isNotNull() & (F.size("sales_reps") > 0))
    shared = kept.select("deal_id", "year",
                         (F.col("commission").cast("double") / F.size("sales_reps"))
                         .alias("share"),
                         F.explode("sales_reps").alias("entry"))
    return shared.select("deal_id", "year", "share",
                         normalize_name("entry").alias("sales_rep")) \
                 .where(F.col("sales_rep").isNotNull() & (F.col("sales_rep") != ""))


def commission_rep_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rep's summed commission share per booking year, one column per
    year (``y`` + year), ordered by rep.  The current deals feed both the
    year discovery and the pivot, so they are materialised once."""
    deals = materialize(latest_deals(spark, data_dir, ["year", "commission", "sales_reps"]).drop("loaded_at"))
    shares = rep_shares(deals)
    years = sorted(r[0] for r in deals.where(
        F.col("commission").isNotNull() & F.col("year").isNotNull()
        & F.col("sales_reps").isNotNull() & (F.size("sales_reps") > 0))
        .select("year").distinct().collect())
    wide = shares.groupBy("sales_rep").pivot("year", years).agg(F.sum("share"))
    return wide.select("sales_rep", *[F.col(f"`{y}`").cast("double").alias(f"y{y}")
                                      for y in years]).orderBy("sales_rep")


def rep_year_totals(deals: DataFrame) -> DataFrame:
    """Long form of the pivot: total share and contributing deals per
    (rep, year)."""
    return rep_shares(deals).groupBy("sales_rep", "year").agg(
        F.sum("share").alias("total_share"), F.count_distinct("deal_id").alias("deals"))


def deal_rep_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the rep-by-year pivot over current deals: total share and
    number of contributing deals per (rep, year)."""
    return rep_year_totals(latest_deals(spark, data_dir, ["year", "commission", "sales_reps"]))


def deal_rep_year_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of the equal rep shares of current deals per booking
    year: count, mean, sample standard deviation, minimum and maximum."""
    shares = rep_shares(latest_deals(spark, data_dir, ["year", "commission", "sales_reps"]))
    return shares.groupBy("year").agg(
        F.count("share").alias("count"), F.avg("share").alias("mean"),
        F.stddev_samp("share").alias("stddev"), F.min("share").alias("min"),
        F.max("share").alias("max"))


def commission_monthly_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every rep is paid per month: shares of newly loaded deals, less what corrections take back.

    A deal's version of a month is its last load in that month.  Its shares are
    earned then, and taken back in the month of the deal's next version.
    """
    # A month is grouped as a session that lasts an instant.  Spark sends rows to tasks by the keys
    # beside a session, so all months of a deal meet in one task, and the window needs no second shuffle.
    month = F.trunc(F.col("loaded_at").cast("date"), "month").cast("timestamp_ntz")
    versions = _feed(spark, data_dir).groupBy("deal_id", F.session_window(month, "1 microsecond").alias("load")).agg(
        F.max_by(F.struct("commission", "sales_reps"), "loaded_at").alias("v"))
    # At most one row per deal and month is left for this window.
    following = F.lead("load.start").over(Window.partitionBy("deal_id").orderBy("load"))
    shares = versions.withColumn("next_load", following).select(
        F.col("load.start").cast("date").alias("month"), F.col("next_load").cast("date").alias("next_month"),
        F.try_divide(F.col("v.commission").cast("double"), F.size("v.sales_reps")).alias("share"),
        F.explode("v.sales_reps").alias("entry")).where(F.col("share").isNotNull())
    named = shares.select(normalize_name("entry").alias("sales_rep"), "month", "next_month", "share")
    none = F.lit(0.0)
    booked = named.select("sales_rep", F.inline(F.array(
        F.struct("month", F.col("share").alias("earned"), none.alias("taken_back")),
        F.struct(F.col("next_month").alias("month"), none.alias("earned"), F.col("share").alias("taken_back")))))
    totals = booked.where("sales_rep != '' and month is not null").groupBy("sales_rep", "month").agg(
        F.sum("earned").alias("earned"), F.sum("taken_back").alias("taken_back"))
    return totals.withColumn("payout", F.col("earned") - F.col("taken_back"))


def top_accounts_by_commission(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k accounts (trimmed, lower-cased) with the highest total current
    commission; a top-k, planned as ``TakeOrderedAndProject``."""
    deals = latest_deals(spark, data_dir, ["account", "commission"]).where(
        F.col("account").isNotNull() & F.col("commission").isNotNull())
    totals = deals.groupBy(normalize_name("account").alias("account")).agg(
        F.sum("commission").cast("long").alias("total"), F.count("*").alias("deals"))
    top = rel.top_k(totals, k, [F.col("total").desc(), F.col("account").asc()])
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("account").asc()))
    return top.select(rank.cast("int").alias("rank"), "account", "total", "deals")


def deal_sample_bernoulli(spark: SparkSession, data_dir: str, fraction: float = 0.3,
                          seed: int = 31) -> DataFrame:
    """Each raw feed row kept independently with probability ``fraction``.
    Re-sent copies are told apart by their position in the source files."""
    feed = sa.with_row_identity(_feed(spark, data_dir))
    return sa.bernoulli(feed, fraction, seed, ["_src_file", "_src_row"]).select(*FEED_COLUMNS)


def deal_bootstrap_sample(spark: SparkSession, data_dir: str, fraction: float = 1.0,
                          seed: int = 37) -> DataFrame:
    """Bootstrap resample of current deals: Poisson(fraction) copies each."""
    return sa.with_replacement(latest_deals(spark, data_dir), fraction, seed, ["deal_id"])


def deal_commission_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 200,
                              seed: int = 53, level: float = 0.95) -> DataFrame:
    """Bootstrap standard error and percentile interval of the mean
    commission of current deals.

    Replicate b weights every deal with a seeded Poisson(1) count keyed by
    (deal, b), which is resampling with replacement without materialising
    the copies; replicate -1 has weight 1 and gives the plain estimate.
    The deals are small but each takes ``replicates`` draws, so they are dealt
    over all shuffle partitions, which a given number keeps from being merged.
    Each task reduces its rows to one partial sum per replicate before the
    shuffle, so the exchange carries replicates x tasks rows.
    """
    deals = latest_deals(spark, data_dir, ["commission"]).where(F.col("commission").isNotNull())
    deals = deals.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "deal_id")
    expanded = deals.select("deal_id", F.col("commission").cast("double").alias("x"),
                            F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1)))
                            .alias("replicate")).withColumn("u", rnd.uniform(seed, ["deal_id", "replicate"]))
    weight = F.when(F.col("replicate") < 0, F.lit(1.0)).otherwise(rnd.poisson_of(F.col("u"), 1.0).cast("double"))
    per = expanded.select("replicate", "x", weight.alias("w")).groupBy("replicate").agg(
        F.sum(F.col("w") * F.col("x")).alias("sx"), F.sum("w").alias("sw"))
    per = per.select("replicate", "sw", F.try_divide("sx", "sw").alias("m"))
    tail = (1.0 - level) / 2.0
    boot = F.when(F.col("replicate") >= 0, F.col("m"))
    return per.agg(
        F.max(F.when(F.col("replicate") < 0, F.col("sw"))).cast("long").alias("n"),
        F.max(F.when(F.col("replicate") < 0, F.col("m"))).alias("mean"),
        F.stddev_samp(boot).alias("std_error"),
        F.percentile(boot, F.lit(tail)).alias("ci_low"),
        F.percentile(boot, F.lit(1.0 - tail)).alias("ci_high"),
        F.count(boot).cast("int").alias("replicates"))


def deal_stratified_sample(spark: SparkSession, data_dir: str, seed: int = 41) -> DataFrame:
    """Current deals sampled with a fraction per booking year."""
    return sa.stratified(latest_deals(spark, data_dir), "year", YEAR_FRACTIONS, seed,
                         ["deal_id"])


def deal_load_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from booking to the first load of every deal."""
    first = rel.earliest_version(_feed(spark, data_dir).select(
        "deal_id", "booked_at", "loaded_at"), "deal_id", "loaded_at")
    lag = F.expr("timestampdiff(MICROSECOND, booked_at, loaded_at)") / F.lit(3.6e9)
    return first.select("deal_id", lag.alias("lag_hours"))


def deal_load_lag_ks_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of first-load lags against the exponential with their mean."""
    out = st.ks_exponential(deal_load_lags(spark, data_dir), "lag_hours")
    return out.select("n", F.col("mean").alias("mean_lag_hours"), "statistic", "p_value")


# ------------------------------------------------------------- SQL twins

_LATEST = """
WITH latest AS (
  SELECT * FROM commission_deals
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY loaded_at DESC) = 1)
"""

DEAL_COMMISSION_MOMENTS_SQL = _LATEST + """
SELECT count(commission)::BIGINT AS n, avg(commission) AS mean, var_pop(commission) AS var_pop
FROM latest
"""

DEAL_FREQUENT_ACCOUNTS_SQL = _LATEST + """
SELECT account, count(*)::BIGINT AS deals, count(*) / (SELECT count(*) FROM latest) AS share
FROM latest GROUP BY account
HAVING count(*) > 0.05 * (SELECT count(*) FROM latest)
"""

DEAL_REP_COUNTS_SQL = _LATEST + """
SELECT deal_id, len(sales_reps)::INT AS reps,
       CASE WHEN len(sales_reps) > 0 THEN commission / len(sales_reps) END AS share
FROM latest
"""

_SHARES = _LATEST + """,
kept AS (SELECT deal_id, year, commission / len(sales_reps) AS share, sales_reps FROM latest
         WHERE commission IS NOT NULL AND year IS NOT NULL AND len(sales_reps) > 0),
shares AS (
  SELECT deal_id, year, share,
         lower(regexp_replace(unnest(sales_reps), '^\\s+|\\s+$', '', 'g')) AS sales_rep
  FROM kept)
"""

COMMISSION_REP_YEAR_PIVOT_SQL = _SHARES + """
SELECT sales_rep,
       sum(share) FILTER (WHERE year = '2012') AS y2012,
       sum(share) FILTER (WHERE year = '2013') AS y2013,
       sum(share) FILTER (WHERE year = '2014') AS y2014,
       sum(share) FILTER (WHERE year = '2015') AS y2015,
       sum(share) FILTER (WHERE year = '2016') AS y2016
FROM shares WHERE sales_rep IS NOT NULL AND sales_rep <> ''
GROUP BY sales_rep
"""

DEAL_REP_YEAR_TOTALS_SQL = _SHARES + """
SELECT sales_rep, year, sum(share) AS total_share, count(DISTINCT deal_id)::BIGINT AS deals
FROM shares WHERE sales_rep IS NOT NULL AND sales_rep <> ''
GROUP BY sales_rep, year
"""

DEAL_REP_YEAR_DESCRIBE_SQL = _SHARES + """
SELECT year, count(share)::BIGINT AS count, avg(share) AS mean, stddev_samp(share) AS stddev,
       min(share) AS min, max(share) AS max
FROM shares WHERE sales_rep IS NOT NULL AND sales_rep <> ''
GROUP BY year
"""

COMMISSION_MONTHLY_PAYOUT_SQL = """
WITH v AS (SELECT deal_id, date_trunc('month', loaded_at)::DATE AS month, commission, sales_reps FROM commission_deals
           QUALIFY row_number() OVER (PARTITION BY deal_id, date_trunc('month', loaded_at) ORDER BY loaded_at DESC) = 1),
p AS (SELECT now.month, old.commission, old.sales_reps
      FROM v AS now ASOF JOIN v AS old ON now.deal_id = old.deal_id AND now.month > old.month),
s AS (SELECT month, commission / len(sales_reps) AS earned, 0 AS taken_back, unnest(sales_reps) AS entry FROM v
      WHERE commission IS NOT NULL AND len(sales_reps) > 0
      UNION ALL
      SELECT month, 0, commission / len(sales_reps), unnest(sales_reps) FROM p
      WHERE commission IS NOT NULL AND len(sales_reps) > 0)
SELECT lower(regexp_replace(entry, '^\\s+|\\s+$', '', 'g')) AS sales_rep, month, sum(earned) AS earned,
       sum(taken_back) AS taken_back, sum(earned) - sum(taken_back) AS payout
FROM s GROUP BY 1, 2 HAVING sales_rep <> ''
"""

TOP_ACCOUNTS_BY_COMMISSION_SQL = _LATEST + """,
t AS (SELECT lower(regexp_replace(account, '^\\s+|\\s+$', '', 'g')) AS account,
             sum(commission)::BIGINT AS total, count(*)::BIGINT AS deals
      FROM latest WHERE account IS NOT NULL AND commission IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total DESC, account))::INT AS rank, account, total, deals
FROM t ORDER BY total DESC, account LIMIT 10
"""

DEAL_LOAD_LAG_KS_EXPONENTIAL_SQL = """
WITH f AS (SELECT deal_id, arg_min(booked_at, loaded_at) AS booked_at, min(loaded_at) AS loaded_at
           FROM commission_deals GROUP BY deal_id),
l AS (SELECT date_diff('microsecond', booked_at, loaded_at) / 3.6e9 AS x FROM f),
m AS (SELECT avg(x) AS mu, count(*) AS n FROM l),
c AS (SELECT x, count(*) AS c FROM l GROUP BY x),
r AS (SELECT x, c, sum(c) OVER (ORDER BY x) AS cum FROM c),
g AS (SELECT greatest(CASE WHEN x >= 0 THEN 1 - exp(-x / mu) ELSE 0 END - (cum - c) / n,
                      cum / n - CASE WHEN x >= 0 THEN 1 - exp(-x / mu) ELSE 0 END) AS gap
      FROM r, m),
s AS (SELECT max(gap) AS statistic FROM g),
k AS (SELECT unnest(range(1, 101)) AS k)
SELECT n::BIGINT AS n, mu AS mean_lag_hours, statistic,
       least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
                                              * exp(-2 * k * k * n * statistic * statistic))
                                     FROM k))) AS p_value
FROM m, s
"""
