"""Laws of the resampled AUC, the sentence classifier and sampling by shares."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.operators import features as fe
from statlake.operators import sampling as sa
from statlake.operators import stats as st
from statlake.operators.evaluation import auc_bootstrap
from statlake.plans import churn, scores, texts


def spread_of_auc(labels, values):
    """AUC and its standard error from how each row ranks among the other class."""
    pos, neg = (np.sort(values[labels == k]) for k in (1, 0))
    below = lambda own, other: (np.searchsorted(other, own, "left") + np.searchsorted(other, own, "right")) / 2 / len(other)
    v, w = below(pos, neg), 1 - below(neg, pos)
    return v.mean(), math.sqrt(v.var(ddof=1) / len(pos) + w.var(ddof=1) / len(neg))


def test_resampled_auc_follows_its_spread(spark, sf001):
    found = scores.model_auc_bootstrap(spark, sf001).toPandas()
    rows = spark.read.parquet(f"{sf001}/model_scores.parquet").where("label is not null and not isnan(score)").toPandas()
    assert len(found) == rows.model_name.nunique()
    for r in found.itertuples():
        own = rows[rows.model_name == r.model_name]
        auc, s = spread_of_auc(own.label.to_numpy(), own.score.to_numpy())
        assert math.isclose(r.auc, auc, rel_tol=1e-9)
        assert abs(r.std_error - s) < 0.3 * s
        assert abs(r.ci_low - (auc - 1.96 * s)) < 1.2 * s and abs(r.ci_high - (auc + 1.96 * s)) < 1.2 * s
    again = scores.model_auc_bootstrap(spark, sf001).toPandas()
    assert found.sort_values("model_name").reset_index(drop=True).equals(again.sort_values("model_name").reset_index(drop=True))


def test_resampled_auc_without_a_class_and_with_null_groups(spark):
    rows = [("a", 1, .5), ("a", None, .1), ("b", 1, .9), ("b", 0, .1), (None, 1, .2), (None, 0, .2), (None, 0, float("nan"))]
    frame = spark.createDataFrame(rows, "g string, label int, score double")
    found = {r.g: r.auc for r in auc_bootstrap(frame, ["g"]).collect()}
    assert found == {"b": 1.0, None: 0.5}
    assert auc_bootstrap(frame.limit(0), ["g"]).count() == 0


def test_sentences_of_equal_tokens_score_alike(spark, sf0001, scratch_dir):
    given = spark.read.parquet(f"{sf0001}/sentences.parquet").select("sentence_id", "label", "sentence")
    # Made up: the same words in other orders and cases, and a word that decides the label.
    added = [(-k, k % 2, s) for k, s in enumerate(["good Alpha beta", "BETA good alpha", "", "bad  x", "x  bad"] * 20, 1)]
    given.unionByName(spark.createDataFrame(added, given.schema)).write.parquet(f"{scratch_dir}/sentences.parquet")
    found = texts.sentence_label_classifier(spark, scratch_dir).toPandas().set_index("sentence_id")
    assert len(found) == spark.read.parquet(f"{scratch_dir}/sentences.parquet").where("label is not null and sentence is not null").count()
    assert found.loc[-1].probability == pytest.approx(found.loc[-2].probability, abs=1e-9)
    assert found.loc[-4].probability == pytest.approx(found.loc[-5].probability, abs=1e-9)
    assert ((found.probability > 0.5) == (found.prediction == 1)).all()
    train = found[found.split == "train"]
    loss = lambda p: -np.log(np.where(train.label == 1, p, 1 - p)).mean()
    assert 0.6 < len(train) / len(found) < 0.8 and loss(train.probability) <= loss(train.label.mean())


def test_tokens_do_not_depend_on_the_language_of_the_machine(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        row = fe.regex_tokenize(spark.createDataFrame([("TITLE  I",)], "s string"), "s").first()
    finally:
        locale.setDefault(before)
    assert row.tokens == ["title", "i"]


def test_shares_are_rounded_up_as_written(spark):
    n = spark.createDataFrame([(100,), (7,), (0,), (3_000_000_000,)], "n long")
    found = [r.k for r in n.select("n", sa.rounded_up(F.col("n"), 0.07).alias("k")).orderBy("n").collect()]
    assert found == [0, 1, 7, 210_000_000]


def test_correlation_of_a_column_that_varies_little(spark):
    rows = [(1e6 + k * 1e-7, float(k), 5.0) for k in range(50)]
    found = {(r.i, r.j): r.value for r in st.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert found[0, 1] == found[1, 0] == pytest.approx(1, abs=1e-3) and found[0, 0] == found[1, 1] == 1
    assert all(found[k] is None for k in [(2, 2), (0, 2), (2, 1)])
    alone = st.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["b", "c"]).collect()
    assert [r.value for r in alone] == [1.0, None, None, None]


def test_churn_tree_with_many_nationalities(spark):
    rows = [(k, f"N{k % 40}", float(k % 2), 1.0 + k % 2, 2.0, 3.0) for k in range(400)]
    frame = spark.createDataFrame(rows, "customer_id long, nationality string, label double, sessions double, revenue double, recency double")
    fit = churn.fit_churn_tree(frame)
    assert fit.predictions.where("predicted_label != label").count() == 0 and fit.figures["test_accuracy"] == 1
