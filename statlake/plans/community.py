"""Jobs over ``communities`` (socio-economic figures per community) and the
delivered ``community_csv`` files of new and corrected communities."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.feature import PCA, RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions import random as rnd
from statlake.functions.text import present
from statlake.operators import features as fe
from statlake.operators import missing as mi
from statlake.operators import models as mo
from statlake.operators import outliers as ol
from statlake.operators import stats as st
from statlake.operators.cumulative import global_rank
from statlake.sources import read_table, write_table
from statlake.sources.delimited import (infer_column_types, parse_with_headers,
                                       upsert_latest)

NUMERIC = ["population", "household_size", "pct_less_9th_grade", "pct_wage",
           "pct_unemployed", "median_income", "pct_poverty", "pct_urban",
           "pct_kids_2par", "pct_vacant_housing", "police_per_pop",
           "violent_crimes_per_pop"]
FIGURES = NUMERIC[1:]
SCALE_FEATURES = ["household_size", "pct_less_9th_grade", "pct_wage"]
MAHALANOBIS_FEATURES = ["household_size", "pct_less_9th_grade", "pct_wage",
                        "pct_unemployed", "median_income", "pct_poverty"]
CRIME_FORMULA = "violent_crimes_per_pop ~ household_size + pct_less_9th_grade + pct_wage"

COMMUNITY_SCHEMA = T.StructType(
    [T.StructField("community_id", T.LongType()),
     T.StructField("state_code", T.IntegerType()),
     T.StructField("community_name", T.StringType()),
     T.StructField("population", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FIGURES])


def _communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "communities")


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return ol.complete_rows(df, cols)


# ----------------------------------------------------------------- scaling

def _scale_input(spark, data_dir) -> DataFrame:
    df = _communities(spark, data_dir)
    rows = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SCALE_FEATURES)))
    return fe.assemble(rows.select("community_id", *SCALE_FEATURES), SCALE_FEATURES,
                       "features", handle_invalid="keep")


def community_standard_scale(spark: SparkSession, data_dir: str,
                             with_mean: bool = False) -> DataFrame:
    """Household size, schooling and wage share over their sample deviation."""
    out = fe.standard_scale(_scale_input(spark, data_dir), "features", "s", with_mean=with_mean)
    return out.select("community_id", fe.to_array("s").alias("scaled"))


def community_minmax_scale(spark: SparkSession, data_dir: str, lo: float = -1.0,
                           hi: float = 1.0) -> DataFrame:
    """The three figures rescaled linearly into [lo, hi]."""
    out = fe.minmax_scale(_scale_input(spark, data_dir), "features", "s", lo, hi)
    return out.select("community_id", fe.to_array("s").alias("scaled"))


def community_normalize_rows(spark: SparkSession, data_dir: str, p: float = 1.0) -> DataFrame:
    """Each community's three-figure vector divided by its p-norm."""
    out = fe.normalize(_scale_input(spark, data_dir), "features", "s", p)
    return out.select("community_id", fe.to_array("s").alias("normalized"))


# -------------------------------------------------------------- statistics

def community_pearson_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of poverty share and violent crime rate."""
    return st.pearson_pair(_communities(spark, data_dir), "pct_poverty",
                           "violent_crimes_per_pop")


def community_spearman_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of poverty share and violent crime rate."""
    return st.spearman_pair(_communities(spark, data_dir), "pct_poverty",
                            "violent_crimes_per_pop")


def community_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of all pairs of the twelve numeric columns."""
    return st.correlation_matrix(_communities(spark, data_dir), NUMERIC)


def community_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlations of all pairs of the twelve numeric columns."""
    complete = _communities(spark, data_dir).select(*NUMERIC)
    for c in NUMERIC:
        complete = complete.where(present(F.col(c).cast("double")))
    return st.correlation_matrix(st.rank_columns(complete, NUMERIC), NUMERIC)


def community_placeholder_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of exactly 0 or 99 and NaN are placeholders in the figures; make
    them missing, so that later steps see them as such."""
    shares = ["pct_wage", "pct_urban", "pct_kids_2par"]
    df = _communities(spark, data_dir).select("community_id", *shares)
    return mi.replace_values(df, shares, {0.0: None, 99.0: None, float("nan"): None})


def community_pca(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k principal components of the twelve numeric columns.

    ``ml.feature.PCA`` accumulates the covariance of the complete rows in
    one distributed pass (a Gramian tree-aggregate) and decomposes the
    12 x 12 matrix on the driver.  Each component's largest entry (lowest
    position on ties) is made positive.
    """
    rows = ol.complete_rows(_communities(spark, data_dir), NUMERIC)
    vectors = fe.assemble(rows.select(*NUMERIC), NUMERIC, "features", handle_invalid="keep")
    loadings = PCA(k=k, inputCol="features", outputCol="pcs").fit(vectors).pc.toArray()
    out = []
    for comp in range(loadings.shape[1]):
        v = loadings[:, comp]
        lead = int(np.argmax(np.abs(v) - 1e-12 * np.arange(len(v))))
        if v[lead] < 0:
            v = -v
        out += [(NUMERIC[i], comp + 1, float(v[i])) for i in range(len(NUMERIC))]
    return spark.createDataFrame(out, "feature string, component int, loading double")


def community_ks_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of household size against its own fitted normal."""
    return st.ks_normal(_communities(spark, data_dir), "household_size")


def community_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian KDE (bandwidth 0.1) of standardised household size."""
    points = [-1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5]
    return st.gaussian_kde(_communities(spark, data_dir), "household_size", points, 0.1)


def community_mahalanobis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared Mahalanobis distance on six figures, ranked highest first."""
    df = _communities(spark, data_dir).select("community_id", *MAHALANOBIS_FEATURES)
    scored = ol.mahalanobis_sq(df, MAHALANOBIS_FEATURES).select("community_id",
                                                                "mahalanobis_sq")
    return global_rank(scored, "mahalanobis_sq", descending=True,
                       tie_cols=["community_id"])


# ---------------------------------------------------------------- missing

def community_na_drop_threshold(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Communities with at least n present figures, with the count."""
    df = _communities(spark, data_dir)
    kept = mi.drop_below_threshold(df, FIGURES, n)
    return kept.select("community_id", mi.count_present(FIGURES).alias("present"))


def community_na_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop communities missing both policing and crime figures."""
    df = _communities(spark, data_dir).select("community_id", "police_per_pop",
                                              "violent_crimes_per_pop")
    return mi.drop_all_missing(df, ["police_per_pop", "violent_crimes_per_pop"])


def community_na_drop_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop communities missing either policing or crime figures."""
    df = _communities(spark, data_dir).select("community_id", "police_per_pop",
                                              "violent_crimes_per_pop")
    return mi.drop_any_missing(df, ["police_per_pop", "violent_crimes_per_pop"])


def community_na_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed fill values for police, urban share and name."""
    df = _communities(spark, data_dir).select("community_id", "community_name",
                                              "pct_urban", "police_per_pop")
    return mi.fill_values(df, {"police_per_pop": 0.0, "pct_urban": 0.0,
                               "community_name": "unknown"})


def community_mask_above(spark: SparkSession, data_dir: str, limit: float = 30.0) -> DataFrame:
    """Unemployment shares above the limit become NaN."""
    df = _communities(spark, data_dir).select("community_id", "pct_unemployed")
    return mi.mask_above(df, "pct_unemployed", limit)


# ---------------------------------------------------------------- matrices

def community_coordinate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero present figures as (i = community_id, j = column, value)."""
    df = _communities(spark, data_dir)
    cells = df.select(F.col("community_id").alias("i"), F.posexplode(
        F.array(*[F.col(c).cast("double") for c in NUMERIC])).alias("j", "value"))
    return cells.where(present("value") & (F.col("value") != 0)).select(
        "i", F.col("j").cast("int").alias("j"), "value")


def community_indexed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete communities as indexed dense rows of the twelve columns."""
    rows = _complete(_communities(spark, data_dir), NUMERIC)
    return rows.select("community_id",
                       F.array(*[F.col(c).cast("double") for c in NUMERIC]).alias("features"),
                       F.lit(len(NUMERIC)).alias("num_cols"))


# ------------------------------------------------------------ generators

def gamma_series(spark: SparkSession, data_dir: str, shape: float = 2.0,
                 scale: float = 1.0, seed: int = 23) -> DataFrame:
    """Seeded gamma draw per community."""
    df = _communities(spark, data_dir).select("community_id")
    return df.select("community_id",
                     rnd.gamma(seed, ["community_id"], shape, scale).alias("value"))


def normal_vector_rows(spark: SparkSession, data_dir: str, d: int = 3,
                       seed: int = 29) -> DataFrame:
    """Seeded vector of d independent standard normal draws per community."""
    df = _communities(spark, data_dir).select("community_id")
    return df.select("community_id", F.array(*[
        rnd.standard_normal(seed, ["community_id"], stream=i) for i in range(d)])
        .alias("features"))


# ------------------------------------------------------------- regression

def community_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and feature vector from the crime formula, complete rows only."""
    df = _communities(spark, data_dir)
    rows = df.where(F.expr("violent_crimes_per_pop IS NOT NULL AND household_size IS NOT NULL"
                           " AND pct_less_9th_grade IS NOT NULL AND pct_wage IS NOT NULL"))
    model = RFormula(formula=CRIME_FORMULA, featuresCol="fvec", labelCol="label",
                     handleInvalid="keep").fit(rows)
    return model.transform(rows).select("community_id", fe.to_array("fvec").alias("features"),
                                        "label")


def community_formula_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model matrix of the general formula ``crime ~ . + household_size:pct_wage``
    over complete communities: the state code as a string term is one-hot
    encoded, numbers pass through, and the interaction adds a product."""
    cols = ["state", "household_size", "pct_less_9th_grade", "pct_wage",
            "pct_unemployed", "median_income", "pct_poverty", "violent_crimes_per_pop"]
    df = _communities(spark, data_dir).withColumn(
        "state", F.format_string("s%02d", F.col("state_code")))
    rows = _complete(df.select("community_id", *cols), cols[1:]).where(
        F.col("state").isNotNull())
    formula = "violent_crimes_per_pop ~ . + household_size:pct_wage"
    model = RFormula(formula=formula, featuresCol="fvec", labelCol="label").fit(
        rows.drop("community_id"))
    return model.transform(rows).select("community_id", fe.to_array("fvec").alias("features"),
                                        "label")


def _crime_fit(spark, data_dir):
    rows = community_formula_features(spark, data_dir)
    from pyspark.ml.functions import array_to_vector
    train = rows.select("community_id", "label",
                        array_to_vector("features").alias("features"))
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8,
                             standardization=True, fitIntercept=True).fit(train)
    return model, train


def community_crime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net least squares of violent crime on the three figures."""
    model, _ = _crime_fit(spark, data_dir)
    mo.report("community_crime_regression", iterations=model.summary.totalIterations,
              objective_history=list(model.summary.objectiveHistory))
    return mo.coefficient_table(spark, model, SCALE_FEATURES)


def community_crime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective per iteration of the crime regression."""
    model, _ = _crime_fit(spark, data_dir)
    return mo.objective_history(spark, model)


def community_regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, prediction and residual of every training community."""
    model, train = _crime_fit(spark, data_dir)
    return model.transform(train).select(
        "community_id", "label", "prediction",
        (F.col("label") - F.col("prediction")).alias("residual"))


def community_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training explained variance, MAE, MSE, R squared and RMSE of the fit."""
    res = community_regression_residuals(spark, data_dir)
    err = F.col("label") - F.col("prediction")
    agg = res.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                  F.sum(err * err).alias("sse"), F.var_pop("label").alias("vy"),
                  F.avg("label").alias("my"), F.avg("prediction").alias("mp"),
                  F.var_pop("prediction").alias("vp"), F.count("*").alias("n"))
    return agg.select(
        (F.col("vp") + (F.col("mp") - F.col("my")) ** 2).alias("explained_variance"),
        "mae", "mse",
        F.when(F.col("vy") > 0, 1 - F.col("sse") / (F.col("vy") * F.col("n"))).alias("r2"),
        F.sqrt("mse").alias("rmse"), F.col("n").cast("long").alias("n"))


# ------------------------------------------------------------- CSV ingest

def parse_community_csv(spark: SparkSession, data_dir: str):
    """(valid records, quarantine) of the delivered community CSV files."""
    lines = read_table(spark, data_dir, "community_csv")
    return parse_with_headers(lines, COMMUNITY_SCHEMA, key="community_id")


def community_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every column of the delivered CSV files, inferred from all
    their values (whole numbers, numbers or text), with present and missing
    counts."""
    return infer_column_types(read_table(spark, data_dir, "community_csv"))


def community_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV records that failed validation, with file, line and reason."""
    _, quarantine = parse_community_csv(spark, data_dir)
    return quarantine


def community_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities after upserting every valid delivered record by id."""
    records, _ = parse_community_csv(spark, data_dir)
    return upsert_latest(_communities(spark, data_dir), records, "community_id")


def community_csv_ingest_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the quarantine and the merged communities table."""
    records, quarantine = parse_community_csv(spark, data_dir)
    merged = upsert_latest(_communities(spark, data_dir), records, "community_id")
    return {"quarantine": write_table(quarantine, os.path.join(out_dir, "community_quarantine")),
            "communities": write_table(merged, os.path.join(out_dir, "communities_merged"))}


# ------------------------------------------------------------- SQL twins

def _complete_sql(cols):
    return " AND ".join(f"{c} IS NOT NULL AND {c}::VARCHAR NOT IN ('nan', '-nan')" for c in cols)


COMMUNITY_PEARSON_PAIR_SQL = """
WITH p AS (SELECT pct_poverty AS x, violent_crimes_per_pop AS y FROM communities
           WHERE pct_poverty IS NOT NULL AND violent_crimes_per_pop IS NOT NULL)
SELECT count(*)::BIGINT AS n,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM p
"""

COMMUNITY_SPEARMAN_PAIR_SQL = """
WITH p AS (SELECT pct_poverty AS x, violent_crimes_per_pop AS y FROM communities
           WHERE pct_poverty IS NOT NULL AND violent_crimes_per_pop IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p)
SELECT count(*)::BIGINT AS n,
       CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM r
"""

COMMUNITY_NA_DROP_ALL_SQL = """
SELECT community_id, police_per_pop, violent_crimes_per_pop FROM communities
WHERE police_per_pop IS NOT NULL OR violent_crimes_per_pop IS NOT NULL
"""

COMMUNITY_NA_DROP_ANY_SQL = """
SELECT community_id, police_per_pop, violent_crimes_per_pop FROM communities
WHERE police_per_pop IS NOT NULL AND violent_crimes_per_pop IS NOT NULL
"""

COMMUNITY_NA_DROP_THRESHOLD_SQL = "SELECT * FROM (SELECT community_id, (" + " + ".join(
    f"({c} IS NOT NULL)::INT" for c in FIGURES) + """)::INT AS present FROM communities)
WHERE present >= 10
"""

COMMUNITY_NA_FILL_SQL = """
SELECT community_id, coalesce(community_name, 'unknown') AS community_name,
       coalesce(pct_urban, 0.0) AS pct_urban, coalesce(police_per_pop, 0.0) AS police_per_pop
FROM communities
"""

COMMUNITY_MASK_ABOVE_SQL = """
SELECT community_id, CASE WHEN pct_unemployed > 30 THEN 'NaN'::DOUBLE ELSE pct_unemployed END
       AS pct_unemployed
FROM communities
"""

COMMUNITY_COORDINATE_ENTRIES_SQL = """
WITH u AS (UNPIVOT (SELECT community_id, """ + ", ".join(
    f"{c}::DOUBLE AS c{i:02d}" for i, c in enumerate(NUMERIC)) + """ FROM communities)
           ON """ + ", ".join(f"c{i:02d}" for i in range(len(NUMERIC))) + """
           INTO NAME col VALUE value)
SELECT community_id AS i, substr(col, 2)::INT AS j, value FROM u WHERE value <> 0
"""

COMMUNITY_INDEXED_ROWS_SQL = "SELECT community_id, [" + ", ".join(
    f"{c}::DOUBLE" for c in NUMERIC) + "] AS features, 12 AS num_cols FROM communities WHERE " \
    + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC)

COMMUNITY_FORMULA_FEATURES_SQL = """
SELECT community_id, [household_size, pct_less_9th_grade, pct_wage] AS features,
       violent_crimes_per_pop AS label
FROM communities
WHERE violent_crimes_per_pop IS NOT NULL AND household_size IS NOT NULL
  AND pct_less_9th_grade IS NOT NULL AND pct_wage IS NOT NULL
"""

COMMUNITY_KERNEL_DENSITY_SQL = """
WITH v AS (SELECT household_size AS x FROM communities WHERE household_size IS NOT NULL),
s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM v),
z AS (SELECT (x - m) / sd AS z FROM v, s),
p AS (SELECT unnest([-1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5]) AS point)
SELECT point::DOUBLE AS point,
       avg(exp(-(z - point) * (z - point) / (2 * 0.01))) / (0.1 * sqrt(2 * pi())) AS density
FROM z, p GROUP BY point
"""

_CORR_ROWS = ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC))

COMMUNITY_CORR_MATRIX_SQL = """
WITH c AS (SELECT * FROM communities WHERE """ + " AND ".join(
    f"{c} IS NOT NULL" for c in NUMERIC) + """),
u AS (UNPIVOT (SELECT community_id, """ + ", ".join(
    f"{c}::DOUBLE AS {c}" for c in NUMERIC) + """ FROM c) ON """ + ", ".join(NUMERIC) + """
      INTO NAME feature VALUE v),
f AS (SELECT * FROM (VALUES """ + _CORR_ROWS + """) t(pos, feature))
SELECT fa.pos::INT AS i, fb.pos::INT AS j, a.feature AS feature_i, b.feature AS feature_j,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS value
FROM u a JOIN u b USING (community_id)
JOIN f fa ON fa.feature = a.feature JOIN f fb ON fb.feature = b.feature
GROUP BY ALL
"""

_SCALE_ROWS = """
WITH r AS (SELECT community_id, household_size AS a, pct_less_9th_grade AS b, pct_wage AS c
           FROM communities
           WHERE household_size IS NOT NULL AND pct_less_9th_grade IS NOT NULL
             AND pct_wage IS NOT NULL)
"""

COMMUNITY_STANDARD_SCALE_SQL = _SCALE_ROWS + """,
s AS (SELECT stddev_samp(a) AS sa, stddev_samp(b) AS sb, stddev_samp(c) AS sc FROM r)
SELECT community_id,
       [CASE WHEN sa > 0 THEN a / sa ELSE 0.0 END, CASE WHEN sb > 0 THEN b / sb ELSE 0.0 END,
        CASE WHEN sc > 0 THEN c / sc ELSE 0.0 END] AS scaled
FROM r, s
"""

COMMUNITY_MINMAX_SCALE_SQL = _SCALE_ROWS + """,
m AS (SELECT min(a) AS la, max(a) AS ha, min(b) AS lb, max(b) AS hb, min(c) AS lc, max(c) AS hc
      FROM r)
SELECT community_id,
       [CASE WHEN ha > la THEN -1 + 2 * (a - la) / (ha - la) ELSE 0.0 END,
        CASE WHEN hb > lb THEN -1 + 2 * (b - lb) / (hb - lb) ELSE 0.0 END,
        CASE WHEN hc > lc THEN -1 + 2 * (c - lc) / (hc - lc) ELSE 0.0 END] AS scaled
FROM r, m
"""

COMMUNITY_NORMALIZE_ROWS_SQL = _SCALE_ROWS + """
SELECT community_id,
       CASE WHEN abs(a) + abs(b) + abs(c) > 0
            THEN [a / (abs(a) + abs(b) + abs(c)), b / (abs(a) + abs(b) + abs(c)),
                  c / (abs(a) + abs(b) + abs(c))]
            ELSE [a, b, c] END AS normalized
FROM r
"""
