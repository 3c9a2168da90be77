import datetime as dt
import os
import shutil

from statlake.operators import relational as rel
from statlake.plans import deals as dl
from statlake.streaming import community_files, deals
from statlake.sources import read_table
from statlake.streaming.deals import DEAL_DAILY_COMMISSION_STREAM_SQL, FEED_SCHEMA
from tests.parity import assert_same


def _ts(day, hour=0):
    return dt.datetime(2015, 3, day, hour)


# Made-up feed rows: versions, an exact re-send, a correction that arrives
# after a newer version, a late load, null commission and odd rep names.
FEED_FILES = [
    [(1, "Acme", "2015", 100, ["ann", " Bob"], _ts(1), _ts(1, 5)),
     (2, "Beta", "2015", 50, ["Cy"], _ts(2), _ts(2, 1))],
    [(1, "Acme", "2015", 120, ["ann", "bob"], _ts(1), _ts(2, 6)),
     (2, "Beta", "2015", 50, ["Cy"], _ts(2), _ts(2, 1)),
     (3, "Gamma", "2014", None, ["dee"], _ts(3), _ts(3, 2))],
    [(4, "Late", "2015", 70, ["eve", "eve"], _ts(4), _ts(20)),
     (1, "Acme", "2015", 90, ["ann"], _ts(1), _ts(1, 8))],
    [(5, None, None, 10, [], _ts(5), _ts(5, 1)),
     (4, "Late", "2015", 75, ["eve"], _ts(4), _ts(4, 3))],
]


def _write_files(spark, folder, files):
    for i, rows in files:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite") \
             .parquet(os.path.join(folder, f"part{i}"))


def _run(spark, src, root, ckpt):
    q = deals.start(spark, src, root, ckpt, max_files_per_trigger=1,
                    file_glob="*.parquet")
    q.awaitTermination()
    deals.fold(spark, root)


def test_deal_stream_survives_restart(spark, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    root, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    _write_files(spark, staged, enumerate(FEED_FILES))
    names = sorted(os.listdir(staged))

    def deliver(name):
        part = os.path.join(staged, name)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(src, f"{name}-{f}"))

    for name in names[:2]:
        deliver(name)
    _run(spark, src, root, ckpt)
    for name in names[2:]:
        deliver(name)
    _run(spark, src, root, ckpt)
    # Replaying an applied batch must not change anything.
    batch = spark.createDataFrame(FEED_FILES[2], FEED_SCHEMA)
    deals.apply_batch(root)(batch, 2)
    # A fold that was cut short after its first table is done again from the last complete one.
    shutil.rmtree(os.path.join(root, "rep_year_totals", "batch_id=3"))
    assert deals.deals_table(spark, root).where("deal_id = 5").count() == 0
    deals.fold(spark, root)
    deals.fold(spark, root)
    everything = spark.createDataFrame([r for rows in FEED_FILES for r in rows], FEED_SCHEMA)
    want = rel.latest_version(everything, "deal_id", "loaded_at")
    got = deals.deals_table(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    totals = {(r.sales_rep, r.year): (round(r.total_share, 9), r.deals)
              for r in deals.rep_year_totals(spark, root).collect()}
    expect = {(r.sales_rep, r.year): (round(r.total_share, 9), r.deals)
              for r in dl.rep_year_totals(want).collect()}
    assert totals == expect
    assert totals[("ann", "2015")] == (60.0, 1) and totals[("eve", "2015")] == (70.0, 1)

    daily = {r.day: (r.deals, r.commission, r.late_rows)
             for r in deals.daily_totals(spark, root).collect()}
    assert daily[dt.date(2015, 3, 1)] == (1, 120, 0)
    assert daily[dt.date(2015, 3, 3)] == (1, None, 0)
    assert daily[dt.date(2015, 3, 4)] == (1, 75, 1)


# Made-up CSV deliveries: a correction in a later file that arrives first.
CSV_FILES = {
    "c_2016.csv": ["community_id,state_code,community_name,population,household_size",
                   "1,2,Newer,10,2.0"],
    "b_2015.csv": ["community_id,state_code,community_name,population,household_size",
                   "1,2,Older,10,1.0", "2,3,Fresh,20,?", "bad,line"],
}


def test_community_stream_out_of_order(spark, scratch_dir):
    from pyspark.sql import types as T
    src = os.path.join(scratch_dir, "csv")
    root, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(src)
    for i, name in enumerate(["c_2016.csv", "b_2015.csv"]):
        rows = [(name, n + 1, line) for n, line in enumerate(CSV_FILES[name])]
        out = os.path.join(staged, f"d{i}")
        spark.createDataFrame(rows, community_files.LINES_SCHEMA).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f), os.path.join(src, f"d{i}-{f}"))
        q = community_files.start(spark, src, root, ckpt)
        q.awaitTermination()
    base_schema = T.StructType([f for f in community_files.COMMUNITY_SCHEMA.fields])
    base = spark.createDataFrame([(1, 2, "Base", 10) + (None,) * 11], base_schema)
    merged = {r.community_id: r for r in
              community_files.merged_communities(spark, base, root).collect()}
    assert merged[1].community_name == "Newer" and merged[2].community_name == "Fresh"
    assert community_files.quarantine(spark, root).count() == 1
    out = community_files.write_merged(spark, base, root, os.path.join(scratch_dir, "merged"))
    assert spark.read.parquet(out).count() == 2


def test_feed_stream_in_many_batches_matches_batch_jobs(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    read_table(spark, sf0001, "commission_deals").repartition(5).write.parquet(src)
    root, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    q = deals.start(spark, src, root, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    deals.fold(spark, root)
    want = dl.latest_deals(spark, sf0001)
    got = deals.deals_table(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    totals = {(r.sales_rep, r.year): (round(r.total_share, 6), r.deals)
              for r in deals.rep_year_totals(spark, root).collect()}
    expect = {(r.sales_rep, r.year): (round(r.total_share, 6), r.deals)
              for r in dl.deal_rep_year_totals(spark, sf0001).collect()}
    assert totals == expect
    assert assert_same(deals.daily_totals(spark, root), sf0001,
                       DEAL_DAILY_COMMISSION_STREAM_SQL, ["day"]) > 0


def test_lines_that_arrive_before_their_header_are_taken_up(spark, scratch_dir):
    """Made-up files whose lines come one by one, bodies first."""
    root = os.path.join(scratch_dir, "state")
    apply = community_files.apply_batch(root)
    lines = [(name, n + 1, line) for name, own in CSV_FILES.items() for n, line in enumerate(own)]
    lines.append(("lost.csv", 2, "7,1,Nowhere,1,1"))
    for batch, row in enumerate(reversed(lines)):
        apply(spark.createDataFrame([row], community_files.LINES_SCHEMA), batch)
    base = spark.createDataFrame([], community_files.COMMUNITY_SCHEMA)
    merged = {r.community_id: r.community_name for r in community_files.merged_communities(spark, base, root).collect()}
    assert merged == {1: "Newer", 2: "Fresh"}
    assert {(r.file_name, r.line_no) for r in community_files.quarantine(spark, root).collect()} == {("b_2015.csv", 4), ("lost.csv", 2)}


def test_appending_a_batch_reads_no_earlier_state(spark, scratch_dir):
    root = os.path.join(scratch_dir, "state")
    for batch, rows in enumerate(FEED_FILES):
        deals.apply_batch(root)(spark.createDataFrame(rows, FEED_SCHEMA), batch)
        assert os.listdir(root) == ["log"]
