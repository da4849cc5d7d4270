"""The command-line runner finds every job and runs one end to end."""

import os
import tempfile

from marquee.__main__ import jobs


def test_job_writes_its_result(spark, small_root):
    out = os.path.join(tempfile.mkdtemp(prefix="marquee-cli-"), "top")
    jobs()["top_items"](spark, small_root).write.mode("overwrite").parquet(out)
    assert [r.rank for r in spark.read.parquet(out).orderBy("rank").collect()] == list(range(1, 11))
