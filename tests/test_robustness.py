"""Other table layouts and unusual values: folders of part files, blank codes,
number forms, constant columns, very large counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.functions.distributions import chi2_sf
from statlake.functions.text import to_number
from statlake.operators import features as fe
from statlake.operators import missing as mi
from statlake.operators import sampling as sa
from statlake.operators import stats as st
from statlake.plans import churn, community, scores
from statlake.streaming import jobs
from tests.parity import assert_same


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The feed and CSV tables stored as folders of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("commission_deals", "community_csv", "communities"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.repartition(3, "file_name") if name == "community_csv" else table.repartition(3)).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [jobs.deal_stream_ingest, jobs.deal_daily_commission_stream, jobs.community_csv_stream_ingest])
def test_streams_read_folders_like_single_files(spark, sf0001, folders, job):
    rows = lambda where: sorted(map(repr, job(spark, where).collect()))
    found = rows(folders)
    assert found and found == rows(sf0001)


def test_streamed_csv_equals_the_batch_job(spark, folders):
    rows = lambda job: sorted(map(repr, job(spark, folders).collect()))
    assert rows(jobs.community_csv_stream_ingest) == rows(community.community_csv_ingest)


def test_one_hot_of_a_blank_category(spark, tmp_path):
    codes = ["usa", "usa", "usa", "  ", "  ", "fra"]
    rows = [(i, i % 2, i + 1, float(i * i), 9 - i, c, "2014") for i, c in enumerate(codes)]
    spark.createDataFrame(rows, "customer_id long, churn int, sessions int, revenue double, recency int, "
                                "nationality string, signup_year string").write.parquet(f"{tmp_path}/churn_customers.parquet")
    full = {r.customer_id: r.nationality_vector for r in churn.nationality_one_hot_full(spark, str(tmp_path)).collect()}
    assert full[0] == [1, 0, 0] and full[3] == [0, 1, 0] and full[5] == [0, 0, 1]
    assert churn.churn_feature_stages(spark, str(tmp_path)).count() == 6


def test_numbers_with_suffixes_are_no_numbers(spark):
    texts = ["2", "-1.5e3", ".5", "2d", "1.5f", "0x1p3", "3L", "abc", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", to_number(F.col("t")).alias("n"))
    assert [r.n for r in got.orderBy("i").collect()] == [2, -1500, .5] + [None] * 6


def test_tokenizer_splits_before_a_final_line_separator(spark):
    df = spark.createDataFrame([("a b \u2028",), ("a \u0085x",)], "t string")
    assert fe.tokenize(df, "t").first().tokens == ["a", "b", "\u2028"]


def test_chi_squared_tail_at_many_degrees():
    for dof in (1e6, 1e8, 1e9):
        # around its mean the distribution is nearly normal, with a skew of sqrt(8 / dof)
        want = 0.5 - math.sqrt(8 / dof) / (6 * math.sqrt(2 * math.pi))
        assert chi2_sf(dof, dof) == pytest.approx(want, abs=1e-5)


def test_constant_columns_have_no_statistic(spark):
    df = spark.createDataFrame([(2.0,)] * 5, "x double")
    assert st.ks_normal(df, "x").first().statistic is None
    assert {r.density for r in st.gaussian_kde(df, "x", [0.0, 1.0], 0.5).collect()} == {None}


def test_listed_values_are_replaced_once(spark):
    df = spark.createDataFrame([(0.0,), (99.0,), (-0.0,), (float("nan"),), (99.01,), (None,)], "x double")
    swapped = [r.x for r in mi.replace_values(df, ["x"], {0: 99.0, 99: 0.0, float("nan"): None}).collect()]
    assert swapped == [99, 0, 99, None, 99.01, None]


def test_same_file_names_in_partition_folders_draw_apart(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    spark.range(200).selectExpr("id", "id % 4 as part").coalesce(1).write.partitionBy("part").parquet(path)
    rows = sa.with_row_identity(spark.read.parquet(path))
    assert rows.select("_src_file", "_src_row").distinct().count() == 200


def test_spearman_matrix_matches_pandas(spark, sf0001):
    got = community.community_spearman_matrix(spark, sf0001).toPandas()
    table = spark.read.parquet(f"{sf0001}/communities.parquet").select(*community.NUMERIC).toPandas().astype(float)
    want = table.dropna().rank().corr().to_numpy()
    assert len(got) == 144
    assert np.allclose(got.pivot(index="i", columns="j", values="value").to_numpy(), want, atol=1e-9)


def test_calibration_report_matches_sql(spark, sf0001):
    assert assert_same(scores.model_calibration_report(spark, sf0001), sf0001, scores.MODEL_CALIBRATION_REPORT_SQL) > 0


def test_placeholders_are_gone(spark, sf0001):
    df = community.community_placeholder_replace(spark, sf0001)
    assert df.where("pct_wage in (0, 99) or isnan(pct_urban) or pct_kids_2par in (0, 99)").count() == 0
    assert df.count() == spark.read.parquet(f"{sf0001}/communities.parquet").count()
