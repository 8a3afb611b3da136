"""Relay and per-user totals as streams equal their batch forms, across batches and a restart."""

import os
import re
import shutil
import subprocess
import sys

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerflow.operators import payments as P
from ledgerflow.plans.payments import relay_topic
from ledgerflow.schemas import PAYMENT_MESSAGES
from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.sources.message_log import publisher
from ledgerflow.streaming import relay as R
from ledgerflow.streaming import totals as UT
from ledgerflow.streaming.archive import ARCHIVE_SCHEMA, REJECTED_SCHEMA, start_archive
from ledgerflow.streaming.runner import CATCH_UP, finish


def _staged_slices(spark, table, folder, n):
    """The message table cut into ``n`` folders by delivery time, earliest first."""
    bounds = table.select(F.min("msg_ts").cast("long"), F.max("msg_ts").cast("long")).first()
    width = (bounds[1] - bounds[0]) // n + 1
    sliced = table.withColumn("_s", ((F.col("msg_ts").cast("long") - bounds[0]) / width).cast("int"))
    paths = []
    for i in range(n):
        path = f"{folder}/slice={i:03d}"
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, landing):
    return (spark.readStream.schema(PAYMENT_MESSAGES).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(landing))


def test_relay_stream_equals_batch(spark, sf001, scratch):
    table = read_table(spark, sf001, "payment_messages")
    expected = R.relay(P.accepted_payments(P.decode_messages(table)))
    slices = _staged_slices(spark, table, f"{scratch}/staged", 3)
    landing = f"{scratch}/landing"
    for i, part in enumerate(slices):
        shutil.copytree(part, f"{landing}/slice={i:03d}")
        if i in (0, 2):
            finish(R.start_relay(_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck",
                                 trigger=CATCH_UP, print_relayed=False))
    got = spark.read.schema(R.RELAYED_SCHEMA).parquet(f"{scratch}/out/relayed").drop("batch_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantine = spark.read.schema(R.QUARANTINE_SCHEMA).parquet(f"{scratch}/out/quarantine")
    assert quarantine.count() == P.rejected_messages(P.decode_messages(table)).count()


def test_totals_stream_equals_batch(spark, sf001, scratch):
    table = read_table(spark, sf001, "payment_messages")
    P.payments_view(P.accepted_payments(P.decode_messages(table)))
    expected = sorted(tuple(r) for r in P.user_totals_sql(spark).collect())
    slices = _staged_slices(spark, table, f"{scratch}/staged", 3)
    landing = f"{scratch}/landing"
    for i, part in enumerate(slices):
        shutil.copytree(part, f"{landing}/slice={i:03d}")
        if i in (1, 2):
            finish(UT.start_user_totals(_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck", CATCH_UP))
    assert sorted(tuple(r) for r in UT.read_totals(spark, f"{scratch}/out").collect()) == expected
    updates = UT.read_updates(spark, f"{scratch}/out")
    assert updates.select("batch_id").distinct().count() == 3


def test_totals_log_folds_and_cleans_itself(spark, scratch):
    # Made-up messages: one file for each micro-batch; user 9 pays once, user 7 always, user 8 nothing.
    for i in range(8):
        values = [f'{{"userId":"7","amount":{i}}}', '{"userId":"8"}', "x"] + ['{"userId":"9","amount":5}'] * (i == 1)
        spark.createDataFrame([(10 * i + n, None, v.encode()) for n, v in enumerate(values)], PAYMENT_MESSAGES).coalesce(
            1).write.parquet(f"{scratch}/in/{i}")
    query = UT.start_user_totals(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", CATCH_UP, fold_every=3)
    finish(query)
    assert {r.UserId: r.AmountTT for r in UT.read_totals(spark, f"{scratch}/out").collect()} == {"7": 28, "8": None, "9": 5}
    updates = UT.read_updates(spark, f"{scratch}/out").collect()
    # After the fold of batch 6, folders before that of batch 3 are gone.
    assert {r.batch_id for r in updates} == {3, 4, 5, 6, 7}
    assert all(r.UserId == "7" for r in updates if r.changed) and {r.UserId for r in updates if r.batch_id == 6} == {"7", "8", "9"}
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 8


def test_archive_in_steps_with_a_restart_and_a_step_written_twice(spark, sf001, scratch):
    table = read_table(spark, sf001, "payment_messages")
    for i, part in enumerate(_staged_slices(spark, table, f"{scratch}/staged", 4)):
        shutil.copytree(part, f"{scratch}/landing/{i}")
        if i in (1, 3):
            finish(start_archive(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck"))
    os.remove(f"{scratch}/ck/archive/commits/3")  # as if the job had stopped before it could note its last step
    if os.path.exists(f"{scratch}/ck/archive/commits/.3.crc"):
        os.remove(f"{scratch}/ck/archive/commits/.3.crc")
    finish(start_archive(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck"))
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{scratch}/out/payments")
    rejected = spark.read.schema(REJECTED_SCHEMA).parquet(f"{scratch}/out/rejected")
    assert archive.select("batch_id").distinct().count() == 4
    accepted = P.accepted_payments(P.decode_messages(table))
    assert archive.select(accepted.columns).exceptAll(accepted).count() == 0 and archive.count() == accepted.count()
    assert archive.where("msg_date != to_date(msg_ts)").count() == 0
    assert rejected.select(table.columns).exceptAll(table).count() == 0
    assert rejected.count() + archive.count() == table.count()
    one_day = archive.where("msg_date = '2026-03-04'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(msg_date" in one_day


def test_publisher_sends_values_without_keys(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: sent.append(writer._df))
    publisher("b1:9092", "relayed")(spark.createDataFrame([(1, "{}")], "msg_offset long, value string"))
    assert [(f.name, f.dataType.typeName()) for f in sent[0].schema] == [("value", "binary")]


def test_print_sink_prints_every_line():
    # In a process of its own, since executors print to the streams that Spark was started with.
    code = ("from ledgerflow.session import local_session; from ledgerflow.sinks import print_lines; "
            "print_lines(local_session(2).range(5).selectExpr(\"concat('printed-', id) AS line\"), 'line')")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120, check=True)
    assert sorted(re.findall("printed-[0-9]", done.stdout + done.stderr)) == [f"printed-{i}" for i in range(5)]


def test_relay_tells_equal_offsets_of_two_partitions_apart(spark, scratch):
    # Made-up messages: the same offset in two partitions of a topic, in two files.
    for partition, amount in ((0, 4000), (1, 5000)):
        spark.createDataFrame([(partition, 7, None, f'{{"amount":{amount}}}'.encode()), (partition, 8, None, b"x")],
                              "msg_partition int, msg_offset long, msg_ts timestamp, value binary").coalesce(1).write.mode(
                                  "append").parquet(f"{scratch}/topic")
    topic = spark.readStream.schema("msg_partition int, msg_offset long, msg_ts timestamp, value binary").option(
        "maxFilesPerTrigger", "1").parquet(f"{scratch}/topic")
    for _ in range(2):  # the second run finds nothing new
        rows = relay_topic(spark, topic, f"{scratch}/job").collect()
        assert sorted((r.msg_partition, r.msg_offset, r.amount) for r in rows) == [(0, 7, 4000), (1, 7, 5000)]
    quarantine = spark.read.parquet(f"{scratch}/job/out/quarantine")
    assert sorted((r.msg_partition, r.msg_offset) for r in quarantine.collect()) == [(0, 8), (1, 8)]


def test_table_of_many_files_runs_in_bounded_batches(spark, sf001, scratch):
    table = read_table(spark, sf001, "payment_messages")
    table.repartition(4).write.parquet(f"{scratch}/payment_messages.parquet")
    relayed = []
    finish(R.start_relay(stream_table(spark, scratch, "payment_messages", 1), f"{scratch}/out", f"{scratch}/ck",
                         print_relayed=False, publish=lambda batch: relayed.append(batch.count())))
    assert len(relayed) == 4 and sum(relayed) == R.relay(P.accepted_payments(P.decode_messages(table))).count()
