"""Lake writes: every run writes a new version, readers take the newest complete one."""

import tempfile

from billtide.plans import jobs
from billtide.sources import lake


def test_versions_accumulate_and_the_newest_wins(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert lake.read_latest(spark, root) is None
    first = lake.write_version(spark.createDataFrame([(1,)], "x int"), root)
    second = lake.write_version(spark.createDataFrame([(2,)], "x int"), root)
    assert lake.complete_versions(spark, root) == [first, second]
    assert [r["x"] for r in lake.read_latest(spark, root).collect()] == [2]
    # an incomplete write (no _SUCCESS marker) is ignored
    spark.createDataFrame([(3,)], "x int").write \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=zzzz-partial")
    assert lake.latest_version(spark, root) == second


def test_report_reruns_do_not_overwrite(spark, sample_dir):
    a = jobs.payment_behavior(spark, sample_dir).inputFiles()
    b = jobs.payment_behavior(spark, sample_dir).inputFiles()
    assert set(a).isdisjoint(b)
    assert all(lake.exists(spark, f) for f in a)
