"""Streamed intake equals the batch jobs, across a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from conftest import canon, table_folder
from kirana.plans import orders as order_jobs
from kirana.sources.tables import read_table
from kirana.streaming import late_rows
from kirana.streaming.orders import OrderBatchStream

FOLDER = table_folder("sf0.001")


def _split_by_month(spark, table, out):
    """Write ``table`` as one file per month of receipt, named in arrival order."""
    staged = f"{out}/staged-{table}"
    df = read_table(spark, FOLDER, table).withColumn("_m", F.date_format("received_at", "yyyyMM"))
    df.repartition(1, "_m").write.partitionBy("_m").parquet(staged)
    files = []
    for part in sorted(glob.glob(f"{staged}/_m=*/*.parquet")):
        month = part.split("_m=")[1].split("/")[0]
        files.append((month, part))
    return files


def _deliver(files, target, upto):
    """Copy the first ``upto`` files into the stream's folder.  A file source takes
    files by modification time, so each file is stamped in arrival order."""
    os.makedirs(target, exist_ok=True)
    for i, (month, path) in enumerate(files[:upto]):
        dest = f"{target}/{month}.parquet"
        if not os.path.exists(dest):
            shutil.copy(path, dest)
            stamp = 1_700_000_000 + 60 * i
            os.utime(dest, (stamp, stamp))


def test_order_stream_matches_batch_job(spark, scratch):
    src_orders, src_lines = f"{scratch}/in/orders", f"{scratch}/in/lines"
    order_files = _split_by_month(spark, "order_intake", scratch)
    line_files = _split_by_month(spark, "line_intake", scratch)
    base = order_jobs.shop_state(spark, FOLDER)
    _deliver(order_files, src_orders, 2)
    _deliver(line_files, src_lines, 1)
    first = OrderBatchStream(spark, base, f"{scratch}/out")
    first.start(src_orders, src_lines, "*.parquet", "*.parquet", max_files=1).awaitTermination()
    _deliver(order_files, src_orders, len(order_files))
    _deliver(line_files, src_lines, len(line_files))
    second = OrderBatchStream(spark, base, f"{scratch}/out")
    second.start(src_orders, src_lines, "*.parquet", "*.parquet", max_files=1).awaitTermination()
    second.finish()
    batch = order_jobs.run_order_batches(spark, FOLDER, f"{scratch}/batch", write_tables=False)
    assert canon(second.decisions().collect()) == canon(batch.decisions.collect())
    assert canon(second.violations().collect()) == canon(batch.violations.collect())
    assert canon(second.new_tables().products.collect()) == canon(batch.products.collect())


def test_late_rows_are_found_across_restarts(spark, scratch):
    """Many small runs give the rows of one run, none lost or doubled."""
    sources = {s: f"in-{s}/*.parquet" for s in late_rows.SOURCES}
    files = {s: _split_by_month(spark, s, scratch) for s in sources}
    for upto in (1, 2, 2, 99):
        for source, found in files.items():
            _deliver(found, f"{scratch}/in-{source}", upto)
        late_rows.LateRowStream(spark, f"{scratch}/out").start(scratch, sources, max_files=1).awaitTermination()
    stream = late_rows.LateRowStream(spark, f"{scratch}/out")
    before = stream.late().count()
    stream.finish()
    expected = canon(late_rows.late_batch_rows(spark, FOLDER).collect())
    assert canon(stream.late().collect()) == expected and 0 < before <= len(expected)
    stream.finish()
    assert canon(stream.late().collect()) == expected
