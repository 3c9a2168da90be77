"""Model training helpers around ``pyspark.ml``.

Training is Spark's own (distributed gradient and split-statistics
aggregation); these helpers fix parameters, split rows by a seeded key hash
and turn fitted models into tables: coefficients, objective history,
feature importances and tree nodes.  The driver holds only what is sized
by features or model nodes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fit:
    """One fitted model with its held-out predictions and the figures taken from them."""

    model: Model
    predictions: DataFrame
    figures: dict


def positive_probability(col: str = "probability"):
    """Probability of class 1 from a probability vector column."""
    return vector_to_array(F.col(col), "float64").getItem(1)


def coefficient_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """(term, weight) rows: the intercept, then one row per feature name."""
    coef = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept))] + [
        (n, float(w)) for n, w in zip(names, coef)]
    return spark.createDataFrame(rows, "term string, weight double")


def objective_history(spark: SparkSession, model) -> DataFrame:
    """(iteration, objective) rows from a linear model's training summary;
    iteration 0 is the starting point."""
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)],
                                 "iteration int, objective double")


def importance_table(spark: SparkSession, model, num_features: int) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    imp = imp + [0.0] * (num_features - len(imp))
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(imp)],
                                 "feature int, importance double")


NODE_SCHEMA = T.StructType([
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("parent_id", T.IntegerType(), True),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("is_leaf", T.BooleanType(), False),
    T.StructField("feature", T.IntegerType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("left_categories", T.ArrayType(T.DoubleType()), True),
    T.StructField("prediction", T.DoubleType(), False),
    T.StructField("gain", T.DoubleType(), True),
])


def tree_node_rows(model, decode=None, category_maps: dict | None = None) -> list[tuple]:
    """Walk a fitted tree (at most 2^(depth+1) - 1 nodes) in pre-order.

    ``decode`` maps a raw prediction (an index for classifiers) to the
    reported label.  ``category_maps`` (a ``VectorIndexerModel``'s
    ``categoryMaps``: feature -> {value: category index}) turns the category
    indexes of a categorical split back into the feature's own values.
    """
    decode = decode or (lambda v: float(v))
    back = {f: {int(i): float(v) for v, i in m.items()}
            for f, m in (category_maps or {}).items()}
    rows: list[tuple] = []
    stack = [(model._call_java("rootNode"), None, 0)]
    while stack:
        node, parent, depth = stack.pop()
        node_id = len(rows)
        is_leaf = node.getClass().getSimpleName() == "LeafNode"
        pred = decode(node.prediction())
        if is_leaf:
            rows.append((node_id, parent, depth, True, None, None, None, pred, None))
            continue
        split = node.split()
        feature = int(split.featureIndex())
        if split.getClass().getSimpleName() == "ContinuousSplit":
            threshold, cats = float(split.threshold()), None
        else:
            names = back.get(feature, {})
            threshold = None
            cats = sorted(names.get(int(c), float(c)) for c in split.leftCategories())
        rows.append((node_id, parent, depth, False, feature, threshold, cats, pred,
                     float(node.gain())))
        stack.append((node.rightChild(), node_id, depth + 1))
        stack.append((node.leftChild(), node_id, depth + 1))
    return rows


def report(name: str, **values) -> dict:
    """Log a fit's figures (test error, AUC, coefficients...) and return them."""
    log.info("%s: %s", name, values)
    return values
