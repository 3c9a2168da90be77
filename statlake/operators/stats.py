"""Descriptive statistics, association, hypothesis tests and density.

Each statistic is a distributed aggregate (one pass where the formula
allows); only finished scalars or per-feature rows reach the driver.  NaN
is treated as missing throughout: it is turned into null before any
aggregate so it can neither poison a mean nor win a maximum.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.distributions import (chi2_sf_udf, kolmogorov_sf_udf,
                                              standard_normal_cdf)
from statlake.functions.text import nan_to_null, present
from statlake.operators.cumulative import running_totals
from statlake.session import materialize


def _num(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def global_min_mean_max(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``rows`` and min, mean and max of each column over its
    present values (NaN counted as missing)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        v = _num(c)
        aggs += [F.min(v).alias(f"{c}_min"), F.avg(v).alias(f"{c}_mean"),
                 F.max(v).alias(f"{c}_max")]
    return df.agg(*aggs)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Typed column summary: one row per column with count, mean, sample
    stddev, min and max over present values, from a single aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        v = _num(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"n{i}").cast("long").alias("count"),
                              F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def moments(df: DataFrame, col: str) -> DataFrame:
    """Count, mean and population variance of a series (nulls skipped)."""
    v = _num(col)
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                  F.var_pop(v).alias("var_pop"))


def _pearson(x: Column, y: Column) -> Column:
    """Sample covariance over the product of sample deviations; null when a
    side is constant (Spark's ``corr`` raises there under ANSI mode)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(present(x) & present(y)).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))


def pearson_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """n complete pairs and their Pearson correlation."""
    p = complete_pairs(df, x, y)
    return p.agg(F.count("*").alias("n"), _pearson(F.col("x"), F.col("y")).alias("pearson"))


def covariance_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """n complete pairs, sample covariance and Pearson correlation."""
    p = complete_pairs(df, x, y)
    return p.agg(F.count("*").alias("n"), F.covar_samp("x", "y").alias("covariance"),
                 _pearson(F.col("x"), F.col("y")).alias("pearson"))


def average_ranks(counted: DataFrame, col: str, rank_col: str) -> DataFrame:
    """Attach the 1-based rank of ``col`` among rows that stand for ``c`` equal
    ones each; equal values share the mean of their ranks.  Ranks come from
    running counts per distinct value."""
    counts = materialize(counted.groupBy(F.col(col).alias("__v")).agg(F.sum("c").alias("__c")))
    cum = running_totals(counts, [], "__v", ["__c"])
    ranks = cum.select("__v", (F.col("cum___c") - (F.col("__c") - 1) / 2.0).alias(rank_col))
    return counted.join(ranks, counted[col] == ranks["__v"]).drop("__v")


def spearman_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """n complete pairs and the Pearson correlation of their average ranks.

    Equal pairs are counted first, so a frequent value meets its rank once per
    distinct partner, not once per row.
    """
    pairs = materialize(complete_pairs(df, x, y).groupBy("x", "y").agg(F.count("*").alias("c")))
    n = pairs.agg(F.sum("c")).first()[0] or 0
    ranked = average_ranks(average_ranks(pairs, "x", "rx"), "y", "ry")
    dx, dy = (F.col(c) - (n + 1) / 2 for c in ("rx", "ry"))  # ranks always have this mean
    total = lambda product: F.sum(F.col("c") * product)
    return ranked.agg(F.lit(n).cast("long").alias("n"), F.try_divide(
        total(dx * dy), F.sqrt(total(dx * dx)) * F.sqrt(total(dy * dy))).alias("spearman"))


def rank_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` with every value replaced by its average rank in its column.

    All columns are ranked at once: values are counted per column, running
    counts give the ranks, and one join per column (on distinct values)
    brings them back.
    """
    kept = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    pairs = kept.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v"))
                                           for i, c in enumerate(cols)])))
    counts = materialize(pairs.groupBy("i", "v").agg(F.count("*").alias("__c")))
    cum = running_totals(counts, ["i"], "v", ["__c"])
    ranks = materialize(cum.select("i", "v", (F.col("cum___c") - (F.col("__c") - 1) / 2.0).alias("rank")))
    for i, c in enumerate(cols):
        own = ranks.where(F.col("i") == i).select(F.col("v").alias(c), F.col("rank").alias("__rank"))
        kept = kept.join(own, c).drop(c).withColumnRenamed("__rank", c)
    return kept.select(*cols)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """All ordered pairs (i, j) of ``cols`` with their Pearson correlation
    over the rows where every column is present.

    ``ml.stat.Correlation`` accumulates the covariance in one distributed
    pass and returns the d x d matrix, which becomes one row per ordered
    pair, null where a column is constant.  Columns are centred and scaled
    first, so that one that varies very little beside its size still counts.
    """
    complete = df.where(F.expr(" AND ".join(
        f"({c} IS NOT NULL AND NOT isnan({c}))" for c in cols)))
    numbers = complete.select(*[F.col(c).cast("double").alias(c) for c in cols])
    d = len(cols)
    bounds = numbers.agg(*[f(c).alias(f"{name}{k}") for k, c in enumerate(cols)
                           for name, f in (("low", F.min), ("high", F.max), ("mean", F.avg))]).first()
    varies = [k for k in range(d) if bounds[f"low{k}"] is not None and bounds[f"low{k}"] < bounds[f"high{k}"]]
    m = np.full((d, d), np.nan)
    if varies:
        scaled = numbers.select(*[((F.col(cols[k]) - bounds[f"mean{k}"]) / (bounds[f"high{k}"] - bounds[f"low{k}"]))
                                  .alias(cols[k]) for k in varies])
        vectors = VectorAssembler(inputCols=[cols[k] for k in varies], outputCol="__v").transform(scaled)
        m[np.ix_(varies, varies)] = Correlation.corr(vectors, "__v", "pearson").head()[0].toArray()
        m[varies, varies] = 1.0
    rows = [(i, j, cols[i], cols[j], None if np.isnan(m[i, j]) else float(m[i, j])) for i in range(d) for j in range(d)]
    return df.sparkSession.createDataFrame(
        rows, "i int, j int, feature_i string, feature_j string, value double")


def crosstab_full(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every pair of an ``a`` value and a ``b`` value that occur,
    zeros included.

    Like pivot-value discovery, the distinct ``b`` values (a category list)
    are fetched once; each distinct ``a`` value is expanded over them, so
    the grid is categories x categories and never touches the input rows.
    """
    counts = df.groupBy(a, b).agg(F.count("*").alias("count"))
    b_values = [r[0] for r in df.select(b).distinct().collect()]
    b_type = df.schema[b].dataType
    grid = df.select(a).distinct().select(
        a, F.explode(F.array(*[F.lit(v).cast(b_type) for v in b_values])).alias(b)) \
        if b_values else df.select(a, b).limit(0)
    return grid.join(counts, on=[grid[a].eqNullSafe(counts[a]),
                                 grid[b].eqNullSafe(counts[b])], how="left") \
               .select(grid[a], grid[b],
                       F.coalesce(counts["count"], F.lit(0)).cast("long").alias("count"))


def chisq_goodness_of_fit(df: DataFrame, col: str) -> DataFrame:
    """Pearson's test of observed category counts against a uniform spread."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("o"))
    o = F.col("o").cast("double")  # squares of large counts exceed a bigint
    agg = counts.agg(F.sum(o * o).alias("sq"),
                     F.sum("o").alias("n"), F.count("*").alias("k"))
    # sum (o - e)^2 / e with e = n / k equals sum o^2 / e - n.
    stat = F.when(F.col("k") > 0, F.col("sq") * F.col("k") / F.col("n") - F.col("n"))
    dof = (F.col("k") - 1).cast("int")
    return agg.select(stat.cast("double").alias("statistic"),
                      dof.alias("degrees_of_freedom")) \
              .withColumn("p_value", chi2_sf_udf("statistic", "degrees_of_freedom"))


def chisq_independence(df: DataFrame, a: str, b: str,
                       group_cols: list[str] | None = None) -> DataFrame:
    """Pearson's independence test of two categorical columns (per group).

    Over the full r x c table (empty cells count 0) the statistic equals
    ``sum o^2 / e - n`` summed over the observed cells only, so the empty
    cells never need to be materialised.
    """
    g = group_cols or []
    cells = df.groupBy(*g, a, b).agg(F.count("*").alias("o"))
    rows = cells.groupBy(*g, a).agg(F.sum("o").alias("ra"))
    cols = cells.groupBy(*g, b).agg(F.sum("o").alias("cb"))
    joined = cells.join(rows, on=[*g, a]).join(cols, on=[*g, b])
    out = joined.groupBy(*g).agg(
        F.sum((F.col("o") / F.col("ra")) * (F.col("o") / F.col("cb"))).alias("q"),
        F.sum("o").alias("n"), F.count_distinct(a).alias("r"),
        F.count_distinct(b).alias("c"))
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    stat = F.when(dof > 0, F.col("q") * F.col("n") - F.col("n")).otherwise(0.0)
    return out.select(*g, stat.cast("double").alias("statistic"),
                      dof.alias("degrees_of_freedom")) \
              .withColumn("p_value", chi2_sf_udf("statistic", "degrees_of_freedom"))


def chisq_features(rows: DataFrame, num_features: int) -> DataFrame:
    """Pearson's independence test of every position of sparse rows and their ``label``.

    ``rows`` has ``label``, ``feature_indices`` and ``feature_values``; positions that a
    row does not list are 0.  Only non-zero entries are counted, per position,
    value and label.  The cells of value 0 follow from those counts: over all
    labels, their squares over the label's rows c add up to
    n - 2 (entries) + sum of (entries of the label)^2 / c.  One more entry per row
    counts the labels in the same pass.
    """
    rows_entry = num_features
    entries = rows.select("label", F.explode(F.arrays_zip(
        F.concat("feature_indices", F.array(F.lit(rows_entry))).alias("feature"),
        F.concat("feature_values", F.array(F.lit(1.0))).alias("value"))).alias("e")).select("label", "e.*")
    cells = materialize(entries.where("value != 0").groupBy("feature", "value", "label").agg(F.count("*").alias("o")))
    sizes = cells.where(F.col("feature") == rows_entry).select("label", F.col("o").alias("of_label"))
    n, labels = sizes.agg(F.coalesce(F.sum("of_label"), F.lit(0)), F.count("*")).first()
    cells = cells.where(F.col("feature") != rows_entry)
    by_value = cells.groupBy("feature", "value").agg(F.sum("o").alias("of_value"))
    listed = (cells.join(by_value, ["feature", "value"]).join(sizes, "label").groupBy("feature")
              .agg(F.sum(F.col("o") / F.col("of_value") * F.col("o") / F.col("of_label")).alias("q"),
                   F.sum("o").alias("entries"), F.count_distinct("value").alias("values")))
    by_label = cells.groupBy("feature", "label").agg(F.sum("o").alias("o")).join(sizes, "label")
    squares = by_label.groupBy("feature").agg(F.sum(F.col("o") / F.col("of_label") * F.col("o")).alias("squares"))
    zeros = F.lit(n) - F.col("entries")
    zero_part = F.when(zeros > 0, (zeros - F.col("entries") + F.col("squares")) / zeros).otherwise(0.0)
    dof = ((F.col("values") + (zeros > 0).cast("int") - 1) * (labels - 1)).cast("int")
    tested = listed.join(squares, "feature").select(
        "feature", dof.alias("degrees_of_freedom"),
        F.when(dof > 0, F.greatest((F.col("q") + zero_part - 1) * n, F.lit(0.0))).otherwise(0.0).alias("statistic"))
    every = rows.sparkSession.range(num_features if n else 0).select(F.col("id").cast("int").alias("feature"))
    return (every.join(tested, "feature", "left").fillna(0, ["statistic", "degrees_of_freedom"])
            .select("feature", "statistic", "degrees_of_freedom")
            .withColumn("p_value", chi2_sf_udf("statistic", "degrees_of_freedom")))


def value_counts(df: DataFrame, col: str) -> tuple[DataFrame, int, float | None]:
    """Distinct present values ``x`` of a column with their number ``c``, written
    once, the number of values and their mean (null without any)."""
    counts = materialize(df.where(present(col)).groupBy(F.col(col).cast("double").alias("x"))
                         .agg(F.count("*").alias("c")))
    n, total = counts.agg(F.sum("c"), F.sum(F.col("x") * F.col("c"))).first()
    return counts, n or 0, total / n if n else None


def ks_statistic(counts: DataFrame, n: int, cdf: Column) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of the values ``x``, which occur ``c``
    times each and ``n`` times in all, against a CDF given as a column
    expression of ``x``.

    For a distinct value with count c and running count C the largest gaps are
    ``F - (C - c) / n`` and ``C / n - F``; running counts come from bucketed
    windows, so no task sees all values.
    """
    cum = running_totals(counts, [], "x", ["c"])
    gaps = cum.select(
        F.lit(n).cast("long").alias("n"), F.greatest(cdf - (F.col("cum_c") - F.col("c")) / F.lit(n),
                        F.col("cum_c") / F.lit(n) - cdf).alias("gap"))
    return gaps.agg(F.first("n").alias("n"), F.max("gap").alias("statistic")) \
               .withColumn("p_value", kolmogorov_sf_udf(F.sqrt("n") * F.col("statistic")))


def ks_normal(df: DataFrame, col: str) -> DataFrame:
    """KS test of ``col`` against the normal with the sample's own mean and
    sample standard deviation."""
    counts, n, mean = value_counts(df, col)
    apart = F.col("x") - F.lit(mean).cast("double")
    deviation = counts.agg(F.sqrt(F.try_divide(F.sum(F.col("c") * apart * apart), F.lit(n - 1)))).first()[0]
    cdf = standard_normal_cdf(apart / F.nullif(F.lit(deviation).cast("double"), F.lit(0.0)))
    return ks_statistic(counts, n, cdf).select("n", "statistic", "p_value")


def ks_exponential(values: DataFrame, col: str) -> DataFrame:
    """KS test of ``col`` against the exponential with the sample mean."""
    counts, n, mu = value_counts(values, col)
    cdf = F.when(F.col("x") >= 0, 1 - F.exp(-F.col("x") / F.lit(mu))).otherwise(0.0)
    return ks_statistic(counts, n, cdf).select(
        "n", F.lit(mu).alias("mean"), "statistic", "p_value")


def gaussian_kde(df: DataFrame, col: str, points: list[float], bandwidth: float,
                 standardize: bool = True) -> DataFrame:
    """Gaussian kernel density of ``col`` at ``points``: one aggregation with
    one average per point, then one row per point."""
    vals = df.where(present(col)).select(F.col(col).cast("double").alias("x"))
    z = F.col("x")
    if standardize:
        st = vals.agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).first()
        z = (z - F.lit(st["m"])) / F.nullif(F.lit(st["s"]), F.lit(0.0))
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    aggs = [(F.avg(F.exp(-F.pow(z - F.lit(float(p)), 2) / (2 * bandwidth * bandwidth)))
             * F.lit(norm)).alias(f"d{i}") for i, p in enumerate(points)]
    wide = vals.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("point"), F.col(f"d{i}").alias("density"))
        for i, p in enumerate(points)])))
