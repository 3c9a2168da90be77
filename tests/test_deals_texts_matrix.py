import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.functions import random as rnd
from statlake.plans import deals as d
from statlake.plans import matrix as mx
from statlake.plans import scores as sc
from statlake.plans import texts as tx
from tests.parity import assert_same

CASES = [
    (d.deal_commission_moments, d.DEAL_COMMISSION_MOMENTS_SQL, None),
    (d.deal_frequent_accounts, d.DEAL_FREQUENT_ACCOUNTS_SQL, ["account"]),
    (d.deal_rep_counts, d.DEAL_REP_COUNTS_SQL, ["deal_id"]),
    (d.commission_rep_year_pivot, d.COMMISSION_REP_YEAR_PIVOT_SQL, ["sales_rep"]),
    (d.top_accounts_by_commission, d.TOP_ACCOUNTS_BY_COMMISSION_SQL, ["rank"]),
    (d.deal_rep_year_describe, d.DEAL_REP_YEAR_DESCRIBE_SQL, ["year"]),
    (d.deal_load_lag_ks_exponential, d.DEAL_LOAD_LAG_KS_EXPONENTIAL_SQL, None),
    (tx.sentence_dedup, tx.SENTENCE_DEDUP_SQL, ["sentence_id"]),
    (tx.sentence_regex_tokenize, tx.SENTENCE_REGEX_TOKENIZE_SQL, ["sentence_id"]),
    (mx.matrix_entries_to_rows, mx.MATRIX_ENTRIES_TO_ROWS_SQL, ["row_index"]),
    (mx.matrix_dimensions, mx.MATRIX_DIMENSIONS_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[x[0].__name__ for x in CASES])
def test_jobs_match_sql(spark, sf001, odd_dir, job, sql, keys):
    for data_dir in (sf001, odd_dir):
        assert assert_same(job(spark, data_dir), data_dir, sql, keys) > 0


def test_rep_year_totals_long_form(spark, sf001):
    got = d.deal_rep_year_totals(spark, sf001)
    assert assert_same(got, sf001, d.DEAL_REP_YEAR_TOTALS_SQL, ["sales_rep", "year"]) > 0


def _java_split_tokens(s):
    """Brute-force twin of Java String.split on single white space."""
    if s is None:
        return None
    low = s.lower()
    if low == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenize_against_python(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        got = tx.sentence_tokenize(spark, data_dir).toPandas().set_index("sentence_id")
        raw = tx._sentences(spark, data_dir).toPandas().set_index("sentence_id")
        for sid, sentence in raw.sentence.items():
            want = _java_split_tokens(sentence)
            have = got.tokens[sid]
            assert (have is None and want is None) or list(have) == want, (sid, sentence)


def test_tokenize_edge_cases(spark):
    # Made-up sentences covering empty, blank and padded text.
    rows = [(1, ""), (2, "   "), (3, " A  b\t"), (4, None), (5, "x")]
    df = spark.createDataFrame(rows, "sentence_id long, sentence string")
    from statlake.operators.features import regex_tokenize, tokenize
    got = {r.sentence_id: r.tokens for r in tokenize(df, "sentence").collect()}
    assert got == {1: [""], 2: [], 3: ["", "a", "", "b"], 4: None, 5: ["x"]}
    got = {r.sentence_id: r.tokens for r in regex_tokenize(df, "sentence").collect()}
    assert got == {1: [], 2: [], 3: ["a", "b"], 4: None, 5: ["x"]}


def test_samples(spark, sf001):
    feed = d._feed(spark, sf001)
    n = feed.count()
    s1 = d.deal_sample_bernoulli(spark, sf001).toPandas()
    s2 = d.deal_sample_bernoulli(spark, sf001).toPandas()
    assert abs(len(s1) - 0.3 * n) < 5 * math.sqrt(n * 0.21)
    assert len(s1) == len(s2)
    latest = d.latest_deals(spark, sf001)
    m = latest.count()
    boot = d.deal_bootstrap_sample(spark, sf001).toPandas()
    assert abs(len(boot) - m) < 5 * math.sqrt(m)
    zero_share = 1 - boot.deal_id.nunique() / m
    assert abs(zero_share - math.exp(-1)) < 0.01 + 5 * math.sqrt(0.23 / m)
    strat = d.deal_stratified_sample(spark, sf001)
    per = {r.year: r["count"] for r in strat.groupBy("year").count().collect()}
    tot = {r.year: r["count"] for r in latest.groupBy("year").count().collect()}
    for year, f in d.YEAR_FRACTIONS.items():
        k, nn = per.get(year, 0), tot.get(year, 0)
        assert abs(k - f * nn) <= 5 * math.sqrt(nn * f * (1 - f)) + 1
    assert set(per) <= set(d.YEAR_FRACTIONS)


def test_frequent_accounts_approx(spark, sf001):
    cands = {r.account for r in d.deal_frequent_accounts_approx(spark, sf001).collect()}
    feed = d._feed(spark, sf001)
    n = feed.count()
    heavy = {r.account for r in feed.groupBy("account").count()
             .where(F.col("count") > 0.05 * n).collect()}
    assert heavy <= cands and len(cands) <= 20


def test_series(spark, sf001):
    e = tx.exponential_series(spark, sf001).toPandas()
    n = len(e)
    assert (e.value >= 0).all() and abs(e.value.mean() - 1) < 5 / math.sqrt(n)
    x = np.sort(e.value.to_numpy())
    emp = np.arange(1, n + 1) / n
    assert np.max(np.abs(emp - (1 - np.exp(-x)))) < 2 / math.sqrt(n)
    ln = sc.lognormal_series(spark, sf001).toPandas()
    logs = np.log(ln.value.to_numpy())
    assert abs(logs.mean()) < 5 / math.sqrt(len(logs))
    assert abs(logs.std(ddof=1) - 1) < 5 / math.sqrt(2 * len(logs))


def test_bootstrap_interval(spark, sf001):
    got = d.deal_commission_bootstrap(spark, sf001).first()
    plain = d.latest_deals(spark, sf001, ["commission"]).agg(
        F.avg("commission").alias("m"), F.stddev_samp("commission").alias("s"),
        F.count("commission").alias("n")).first()
    assert got.n == plain.n and math.isclose(got.mean, plain.m, rel_tol=1e-12)
    assert got.replicates == 200 and got.ci_low < got.mean < got.ci_high
    assert abs(got.std_error - plain.s / math.sqrt(plain.n)) < 0.25 * plain.s / math.sqrt(plain.n)


def test_bootstrap_draws_are_dealt_over_all_shuffle_partitions(spark, sf001, capsys):
    d.deal_commission_bootstrap(spark, sf001).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_poisson_steps_that_no_draw_reaches_are_left_out(spark):
    row = spark.range(1).select(*[rnd.poisson_of(F.lit(u), 1.0).alias(f"c{i}")
                                  for i, u in enumerate((0.1, 0.5, 0.9, 0.99))]).first()
    assert tuple(row) == (0, 1, 2, 4)
    assert str(rnd.poisson(1, ["id"], 1.0)).count("WHEN") < 25
