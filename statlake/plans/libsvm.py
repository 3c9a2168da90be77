"""Jobs over ``libsvm_lines``: sparse labelled rows with 400 positions.

``libsvm_rows`` validates the raw lines; statistics work on exploded
(row, position, value) entries so absent positions cost nothing; learners
get sparse ``VectorUDT`` features.  Every learner uses the same seeded
70/30 split, keyed by (file_name, line_no), so the held-out rows are the
same for all of them.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.session import materialize, new_work_dir
from statlake.operators import evaluation as ev
from statlake.operators import models as mo
from statlake.operators import sampling as sa
from statlake.operators import stats as st
from statlake.sources import read_table, write_table
from statlake.sources.libsvm import (exploded_entries, parse_libsvm_lines, read_vectors,
                                     write_vectors)

NUM_FEATURES = 400
MAX_CATEGORIES = 4
SPLIT_SEED = 1803
MODEL_SEED = 1807
#: Rows per training task, on average.  Boosted trees read some 5 KB of each while they learn, and
#: merge one set of split statistics per task, so far smaller tasks would cost more than they save.
ROWS_PER_TASK = 25_000
KEYS = ["file_name", "line_no"]
KEY_SCHEMA = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]


def _parsed(spark: SparkSession, data_dir: str):
    return parse_libsvm_lines(read_table(spark, data_dir, "libsvm_lines"), NUM_FEATURES)


#: Where each session keeps the parsed rows of each state of a table.
_stored: dict[tuple[str, str, str], str] = {}


def stored_rows(spark: SparkSession, data_dir: str) -> str:
    """Path of the parsed valid lines, written once per session and state of the table.

    The state is told by the names, sizes and times of the table's files, so new
    or replaced files are parsed anew.
    """
    lines = read_table(spark, data_dir, "libsvm_lines")
    files = lines.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    key = (spark.sparkContext.applicationId, data_dir, str(state))
    if key not in _stored:
        rows, _ = parse_libsvm_lines(lines, NUM_FEATURES)
        _stored[key] = write_vectors(rows, os.path.join(new_work_dir(spark, "libsvm-rows"), "rows"), KEYS)
    return _stored[key]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with ``VectorUDT`` features, for learners."""
    return read_vectors(spark, stored_rows(spark, data_dir), KEY_SCHEMA)


def libsvm_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as label plus 0-based sparse features."""
    features = [F.col(f"features.{c}").alias(f"feature_{c}") for c in ("size", "indices", "values")]
    return spark.read.parquet(stored_rows(spark, data_dir)).select(*KEYS, "label", *features)


def libsvm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with file name, line number and reason."""
    _, bad = _parsed(spark, data_dir)
    return bad


def libsvm_ingest_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the labelled sparse table and the quarantine."""
    rows, bad = _parsed(spark, data_dir)
    return {"rows": write_table(rows, os.path.join(out_dir, "libsvm_rows")),
            "quarantine": write_table(bad, os.path.join(out_dir, "libsvm_quarantine"))}


# -------------------------------------------------------------- statistics

def _positions(spark: SparkSession) -> DataFrame:
    return spark.range(NUM_FEATURES).select(F.col("id").cast("int").alias("feature"))


def libsvm_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position: count, min, max, mean, sample variance, non-zeros, L1
    and L2 norms, absent positions counting as 0.

    The variance combines that of the listed values with their distance from the
    zeros, which keeps its digits however large the values are."""
    rows = libsvm_ingest(spark, data_dir)
    n = rows.count()
    value = F.col("value")
    per = exploded_entries(rows).groupBy("feature").agg(
        F.count("*").alias("stored"), F.count(F.when(value != 0, 1)).alias("nnz"), F.avg(value).alias("own_mean"),
        F.var_pop(value).alias("own_variance"), F.sum(F.abs(value)).alias("l1"), F.sum(value * value).alias("s2"),
        F.min(value).alias("mn"), F.max(value).alias("mx"))
    full = _positions(spark).join(per, on="feature", how="left").fillna(
        0, ["stored", "nnz", "own_mean", "own_variance", "l1", "s2"])
    zeros = n - F.col("stored")
    share = F.col("stored") / F.lit(n or None)
    with_zero = lambda pick, own: F.when(zeros > 0, pick(F.coalesce(own, F.lit(0.0)), F.lit(0.0))).otherwise(F.col(own))
    squares = F.col("stored") * F.col("own_variance") + zeros * share * F.col("own_mean") * F.col("own_mean")
    return full.select(
        "feature", F.lit(n).cast("long").alias("count"), with_zero(F.least, "mn").alias("min"),
        with_zero(F.greatest, "mx").alias("max"), (F.col("own_mean") * share).alias("mean"),
        (squares / F.lit(n - 1 if n > 1 else None)).alias("variance"), F.col("nnz").alias("num_nonzeros"),
        F.col("l1").alias("norm_l1"), F.sqrt("s2").alias("norm_l2"))


def libsvm_chisq_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared independence of every position's values and the label."""
    return st.chisq_features(libsvm_ingest(spark, data_dir), NUM_FEATURES)


def selected_positions(spark: SparkSession, data_dir: str, level: float = 0.05) -> list[int]:
    """Positions that depend on the label, ascending.

    ``level`` is the chance of any false pick, so each of the tests gets its share of it."""
    tests = libsvm_chisq_features(spark, data_dir).where(F.col("p_value") < level / NUM_FEATURES)
    return sorted(r.feature for r in tests.select("feature").collect())  # at most one per position


def keep_positions(rows: DataFrame, positions: list[int]) -> DataFrame:
    """Sparse rows with only ``positions``, renumbered 0, 1, 2, ... in their order.

    No row is dropped; one that lists none of them has empty arrays."""
    new_number = dict(zip(positions, range(len(positions))))
    numbers = F.array(*[F.lit(new_number.get(k, -1)) for k in range(NUM_FEATURES)])
    pairs = F.filter(F.arrays_zip(F.transform("feature_indices", lambda i: F.get(numbers, i)).alias("i"),
                                  F.col("feature_values").alias("v")), lambda pair: pair["i"] >= 0)
    return (rows.withColumn("__pairs", pairs).withColumn("feature_size", F.lit(len(positions)))
            .withColumn("feature_indices", F.col("__pairs.i")).withColumn("feature_values", F.col("__pairs.v"))
            .drop("__pairs"))


def libsvm_feature_selection(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """The training table reduced to the positions that depend on the label."""
    return keep_positions(libsvm_ingest(spark, data_dir), selected_positions(spark, data_dir, level))


def libsvm_feature_selection_job(spark: SparkSession, data_dir: str, out_dir: str, level: float = 0.05) -> dict:
    """Write the reduced training table, and the old and new number of each selected position."""
    positions = selected_positions(spark, data_dir, level)
    numbers = spark.createDataFrame([(old, new) for new, old in enumerate(positions)], "old_feature int, new_feature int")
    reduced = keep_positions(libsvm_ingest(spark, data_dir), positions)
    return {"rows": write_table(reduced, os.path.join(out_dir, "libsvm_selected_rows")),
            "positions": write_table(numbers, os.path.join(out_dir, "libsvm_selected_positions"))}


def libsvm_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rows with low-cardinality positions re-encoded as categories."""
    rows = training_rows(spark, data_dir)
    model = VectorIndexer(inputCol="features", outputCol="indexed",
                          maxCategories=MAX_CATEGORIES).fit(rows)
    return model.transform(rows).select(
        "file_name", "line_no", vector_to_array("indexed", "float64").alias("indexed_features"))


# ------------------------------------------------------------------ models

def spread_rows(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, about ``n`` of them, in enough partitions for learners that hold them unpacked.

    Sparse rows are small on disk, so one file split may hold far too many, and others none: the
    number of splits does not tell.  Rows are sorted, so that seeded learners see the same order."""
    if n <= ROWS_PER_TASK:
        return rows
    parts = max(-(-n // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, *KEYS).sortWithinPartitions(*KEYS)


def _split(spark, data_dir):
    rows = training_rows(spark, data_dir)
    lab = sa.split_labels(rows, {"train": 0.7, "test": 0.3}, SPLIT_SEED, KEYS)
    return (rows, spread_rows(lab.where(F.col("split") == "train").drop("split"), rows.count()),
            lab.where(F.col("split") == "test").drop("split"))


def _tree() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=MODEL_SEED)


def _forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=3, maxDepth=5, maxBins=32, impurity="gini",
                                  seed=MODEL_SEED)


def _gbt() -> GBTClassifier:
    return GBTClassifier(maxIter=10, stepSize=0.1, maxDepth=5, maxBins=32, seed=MODEL_SEED)


_CLASSIFIERS = {"tree": _tree, "forest": _forest, "gbt": _gbt}


def _classifier_model(spark, data_dir, kind: str):
    """Label indexer and categorical detection fitted on all valid rows (no
    label information enters the feature indexer), then the learner, then
    the decoding of predictions back to the original labels."""
    rows, train, test = _split(spark, data_dir)
    label_model = StringIndexer(inputCol="label", outputCol="label_idx",
                                stringOrderType="frequencyDesc").fit(rows)
    feature_model = VectorIndexer(inputCol="features", outputCol="indexed",
                                  maxCategories=MAX_CATEGORIES, handleInvalid="keep").fit(rows)
    learner = _CLASSIFIERS[kind]().setLabelCol("label_idx").setFeaturesCol("indexed")
    decode = IndexToString(inputCol="prediction", outputCol="decoded", labels=label_model.labels)
    return Pipeline(stages=[label_model, feature_model, learner, decode]).fit(train), train, test


def fit_classifier(spark: SparkSession, data_dir: str, kind: str = "tree") -> mo.Fit:
    """Fit a tree, forest or boosted classifier; report its test error next to
    that of the most common training label, and the model as readable text."""
    model, train, test = _classifier_model(spark, data_dir, kind)
    predictions = materialize(model.transform(test).select(
        *KEYS, "label", F.col("decoded").cast("double").alias("predicted_label")))
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    wrong = lambda guess: F.avg((F.col("label") != guess).cast("double"))
    error, base = predictions.agg(wrong(F.col("predicted_label")), wrong(F.lit(majority))).first()
    return mo.Fit(model, predictions, mo.report(f"libsvm_{kind}_classifier", test_error=error, majority_error=base,
                                             model_text=model.stages[2].toDebugString))


def libsvm_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 Gini tree with categorical detection."""
    return fit_classifier(spark, data_dir, "tree").predictions


def libsvm_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a three-tree random forest."""
    return fit_classifier(spark, data_dir, "forest").predictions


def libsvm_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of ten rounds of gradient-boosted trees."""
    return fit_classifier(spark, data_dir, "gbt").predictions


def libsvm_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned classification tree as one row per node (pre-order ids);
    categorical splits list the feature values sent left."""
    model, _, _ = _classifier_model(spark, data_dir, "tree")
    labels = list(model.stages[0].labels)
    rows = mo.tree_node_rows(model.stages[2], decode=lambda v: float(labels[int(v)]),
                             category_maps=model.stages[1].categoryMaps)
    return spark.createDataFrame(rows, mo.NODE_SCHEMA)


def libsvm_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity importance of every position in the forest."""
    model, _, _ = _classifier_model(spark, data_dir, "forest")
    return mo.importance_table(spark, model.stages[2], NUM_FEATURES)


_REGRESSORS = {
    "tree": lambda: DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance",
                                          seed=MODEL_SEED),
    "forest": lambda: RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32,
                                            impurity="variance", seed=MODEL_SEED),
    "gbt": lambda: GBTRegressor(maxIter=10, stepSize=0.1, maxDepth=5, maxBins=32,
                                lossType="squared", seed=MODEL_SEED),
}


def fit_regressor(spark: SparkSession, data_dir: str, kind: str = "tree") -> mo.Fit:
    """Fit a tree, forest or boosted regressor; report its test RMSE next to
    that of predicting the training mean, and the model as readable text."""
    rows, train, test = _split(spark, data_dir)
    feature_model = VectorIndexer(inputCol="features", outputCol="indexed",
                                  maxCategories=MAX_CATEGORIES, handleInvalid="keep").fit(rows)
    learner = _REGRESSORS[kind]().setLabelCol("label").setFeaturesCol("indexed")
    model = Pipeline(stages=[feature_model, learner]).fit(train)
    predictions = materialize(model.transform(test).select(*KEYS, "label", "prediction"))
    mean, low, high = train.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    distance = lambda guess: F.sqrt(F.avg((F.col("label") - guess) ** 2))
    rmse, base = predictions.agg(distance(F.col("prediction")), distance(F.lit(mean))).first()
    return mo.Fit(model, predictions, mo.report(f"libsvm_{kind}_regressor", test_rmse=rmse, mean_rmse=base,
                                             label_range=(low, high), model_text=model.stages[-1].toDebugString))


def libsvm_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 regression tree."""
    return fit_regressor(spark, data_dir, "tree").predictions


def libsvm_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a 20-tree regression forest."""
    return fit_regressor(spark, data_dir, "forest").predictions


def libsvm_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of ten rounds of boosted regression trees."""
    return fit_regressor(spark, data_dir, "gbt").predictions


def _logistic_model(spark, data_dir):
    _, train, test = _split(spark, data_dir)
    return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8,
                              standardization=True).fit(train), test


def fit_logistic(spark: SparkSession, data_dir: str) -> mo.Fit:
    """Fit elastic-net logistic regression; report intercept, the coefficients
    that are not 0 by position, and the exact held-out AUC."""
    model, test = _logistic_model(spark, data_dir)
    scored = materialize(model.transform(test).select(*KEYS, "label", mo.positive_probability().alias("probability")))
    auc = ev.area_under_roc(scored.withColumn("g", F.lit(1)), ["g"], "label", "probability").first()
    weights = model.coefficients.toArray()
    figures = mo.report("libsvm_logistic_elastic_net", intercept=model.intercept, test_auc=auc and auc["auc"],
                        coefficients={int(k): float(weights[k]) for k in weights.nonzero()[0]})
    return mo.Fit(model, scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")), figures)


def libsvm_logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities of elastic-net logistic regression."""
    return fit_logistic(spark, data_dir).predictions


def logistic_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised objective per iteration of the elastic-net logistic fit."""
    return mo.objective_history(spark, _logistic_model(spark, data_dir)[0])


def _linear(spark, data_dir):
    _, train, _ = _split(spark, data_dir)
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8,
                             standardization=True).fit(train)
    return model, train


def libsvm_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net least-squares weights of all 400 positions and intercept."""
    model, _ = _linear(spark, data_dir)
    mo.report("libsvm_linear_regression", iterations=model.summary.totalIterations,
              objective_history=list(model.summary.objectiveHistory))
    return mo.coefficient_table(spark, model, [f"f{i}" for i in range(NUM_FEATURES)])


def libsvm_linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training residuals of the elastic-net least-squares fit."""
    model, train = _linear(spark, data_dir)
    return model.transform(train).select(
        "file_name", "line_no", "label", "prediction",
        (F.col("label") - F.col("prediction")).alias("residual"))


# ------------------------------------------------------------- SQL twins

_VALID_LINES = """
WITH l AS (SELECT file_name, line_no,
                  regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS t
           FROM libsvm_lines
           WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
             AND NOT starts_with(regexp_replace(line, '^\\s+', '', 'g'), '#')),
p AS (SELECT file_name, line_no, TRY_CAST(t[1] AS DOUBLE) AS label,
             list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INT)) AS idx,
             list_transform(t[2:], lambda x: TRY_CAST(x[strpos(x, ':') + 1:] AS DOUBLE)) AS val,
             t[2:] AS pairs
      FROM l),
v AS (SELECT * FROM p
      WHERE label IS NOT NULL AND isfinite(label)
        AND NOT list_bool_or(list_transform(pairs, lambda x: strpos(x, ':') = 0 OR
                              NOT regexp_matches(split_part(x, ':', 1), '^[0-9]+$')))
        AND NOT list_bool_or(list_transform(idx, lambda i: i IS NULL OR i < 1 OR i > 400))
        AND NOT list_bool_or(list_transform(val, lambda x: x IS NULL OR NOT isfinite(x)))
        AND NOT list_bool_or(list_transform(range(2, len(idx) + 1),
                                            lambda i: idx[i] <= idx[i - 1])))
"""

LIBSVM_INGEST_SQL = _VALID_LINES + """
SELECT file_name, line_no, label, 400 AS feature_size,
       list_transform(idx, lambda i: i - 1) AS feature_indices, val AS feature_values
FROM v
"""

LIBSVM_COLUMN_STATS_SQL = _VALID_LINES + """,
n AS (SELECT count(*) AS n FROM v),
e AS (SELECT unnest(idx) - 1 AS feature, unnest(val) AS value FROM v),
a AS (SELECT feature, count(*) AS stored, count(*) FILTER (WHERE value <> 0) AS nnz,
             sum(value) AS s1, sum(value * value) AS s2, sum(abs(value)) AS l1,
             min(value) AS mn, max(value) AS mx FROM e GROUP BY feature),
f AS (SELECT unnest(range(400))::INT AS feature)
SELECT f.feature, n::BIGINT AS count,
       CASE WHEN coalesce(stored, 0) < n THEN least(coalesce(mn, 0), 0) ELSE mn END AS min,
       CASE WHEN coalesce(stored, 0) < n THEN greatest(coalesce(mx, 0), 0) ELSE mx END AS max,
       coalesce(s1, 0) / n AS mean,
       (coalesce(s2, 0) - coalesce(s1, 0) * coalesce(s1, 0) / n) / (n - 1) AS variance,
       coalesce(nnz, 0)::BIGINT AS num_nonzeros, coalesce(l1, 0.0) AS norm_l1,
       sqrt(coalesce(s2, 0)) AS norm_l2
FROM f LEFT JOIN a USING (feature), n
"""

# Brute force: every row's value at every position, absent ones as 0.
LIBSVM_CHISQ_STATISTIC_SQL = _VALID_LINES + """,
r AS (SELECT row_number() OVER () AS rid, label, idx, val FROM v),
f AS (SELECT unnest(range(1, 401))::INT AS pos),
x AS (SELECT f.pos - 1 AS feature, r.label,
             coalesce(r.val[list_position(r.idx, f.pos)], 0.0) AS value FROM r, f),
o AS (SELECT feature, value, label, count(*) AS o FROM x GROUP BY ALL),
rv AS (SELECT feature, value, sum(o) AS rv FROM o GROUP BY ALL),
cl AS (SELECT label, count(*) AS cl FROM r GROUP BY label),
n AS (SELECT count(*) AS n FROM r),
cells AS (SELECT rv.feature, rv.value, cl.label, rv * cl / n AS e, coalesce(o.o, 0) AS o
          FROM rv CROSS JOIN cl CROSS JOIN n
          LEFT JOIN o ON o.feature = rv.feature AND o.value = rv.value AND o.label = cl.label)
SELECT feature::INT AS feature,
       CASE WHEN count(DISTINCT value) > 1 THEN sum((o - e) * (o - e) / e) ELSE 0.0 END AS statistic,
       ((count(DISTINCT value) - 1) * ((SELECT count(*) FROM cl) - 1))::INT AS degrees_of_freedom
FROM cells GROUP BY feature
"""


# ------------------------------------------------------------ persisted runs

def _write_fit(spark: SparkSession, fit: mo.Fit, folder: str) -> dict:
    """Save the fitted stages, the learned model as text and the held-out predictions of one fit."""
    fit.model.write().save(os.path.join(folder, "pipeline"))
    spark.createDataFrame([(fit.figures["model_text"],)], "model string").coalesce(1).write.text(
        os.path.join(folder, "model_text"))
    return {"pipeline": os.path.join(folder, "pipeline"), "figures": fit.figures,
            "predictions": write_table(fit.predictions, os.path.join(folder, "predictions"))}


def libsvm_classifier_job(spark: SparkSession, data_dir: str, out_dir: str,
                          kind: str = "tree") -> dict:
    """Fit a tree, forest or boosted classifier and save all that it gives."""
    return _write_fit(spark, fit_classifier(spark, data_dir, kind), os.path.join(out_dir, f"libsvm_{kind}_classifier"))


def libsvm_regressor_job(spark: SparkSession, data_dir: str, out_dir: str,
                         kind: str = "tree") -> dict:
    """Fit a tree, forest or boosted regressor and save all that it gives."""
    return _write_fit(spark, fit_regressor(spark, data_dir, kind), os.path.join(out_dir, f"libsvm_{kind}_regressor"))


LIBSVM_VECTOR_INDEX_SQL = _VALID_LINES + """,
n AS (SELECT count(*) AS n FROM v),
e AS (SELECT file_name, line_no, unnest(idx) - 1 AS f, unnest(val) AS value FROM v),
pos AS (SELECT unnest(range(400))::INT AS f),
stored AS (SELECT f, count(*) AS c FROM e GROUP BY f),
dv AS (SELECT DISTINCT f, value FROM e
       UNION SELECT pos.f, 0.0 FROM pos LEFT JOIN stored USING (f), n
             WHERE coalesce(stored.c, 0) < n.n),
cat AS (SELECT f FROM dv GROUP BY f HAVING count(*) <= 4),
code AS (SELECT f, value,
                (row_number() OVER (PARTITION BY f ORDER BY value <> 0, value) - 1)::DOUBLE AS c
         FROM dv WHERE f IN (SELECT f FROM cat)),
grid AS (SELECT v.file_name, v.line_no, pos.f FROM v, pos),
cell AS (SELECT g.file_name, g.line_no, g.f, coalesce(e.value, 0.0) AS value
         FROM grid g LEFT JOIN e ON e.file_name = g.file_name AND e.line_no = g.line_no
                                AND e.f = g.f)
SELECT cell.file_name, cell.line_no,
       list(coalesce(code.c, cell.value) ORDER BY cell.f) AS indexed_features
FROM cell LEFT JOIN code ON code.f = cell.f AND code.value = cell.value
GROUP BY cell.file_name, cell.line_no
"""
