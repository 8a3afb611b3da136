"""Fraud alerts: a sample, edge cases, gaps, and stream equals batch."""

import datetime
import time

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.activity import _busy_activity, _quiet_activity, account_activity
from ledgerflow.operators.fraud import fraud_alerts
from ledgerflow.plans import fraud
from ledgerflow.schemas import ACCOUNT_TXNS
from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.streaming.fraud import ALERT_ROW_SCHEMA, PENDING_SCHEMA, start_fraud_job
from ledgerflow.streaming.runner import CATCH_UP, finish

T0 = datetime.datetime(2019, 1, 1, tzinfo=datetime.timezone.utc)

# Made up for the test: accounts 1 to 4 take turns; small rows stand before large ones of
# the same account, before others, and before large rows of other accounts.
SAMPLE = [(1, 40), (2, 0.3), (2, 900), (3, 0.9), (4, 700), (1, 0.2), (2, 15), (1, 650), (3, 20), (3, 800),
          (4, 0.5), (1, 33), (2, 61), (3, 0.1), (1, 72), (4, 510), (2, 0.7), (1, 8), (4, 90), (3, 999),
          (1, 12), (4, 3), (2, 501)]


def txns(spark, pairs, event_step_ms=360_000, arrival_step_ms=10):
    rows = []
    for seq, (account, amount) in enumerate(pairs):
        rows.append((seq, account, int(T0.timestamp() * 1000) + seq * event_step_ms, float(amount),
                     T0 + datetime.timedelta(milliseconds=seq * arrival_step_ms)))
    return spark.createDataFrame(rows, ACCOUNT_TXNS)


def sample(spark):
    return txns(spark, SAMPLE)


def test_sample_alerts(spark):
    got = sorted((r["txn_seq"], r["account_id"]) for r in fraud_alerts(sample(spark)).collect())
    assert got == [(2, 2), (7, 1), (15, 4), (19, 3), (22, 2)]


@pytest.mark.parametrize("gap_minutes,expected", [(1, 0), (6, 0), (7, 1), (12, 1), (13, 2), (31, 3), (37, 5)])
def test_event_gap(spark, gap_minutes, expected):
    assert fraud_alerts(sample(spark), max_event_gap_ms=gap_minutes * 60_000).count() == expected


@pytest.mark.parametrize("amounts,expected", [
    ([0.99, 500.01], 1), ([1.00, 600], 0), ([0.50, 500.00], 0), ([0.50, 20, 600], 0),
    ([0.50, 0.60, 600], 1), ([0.50, 600, 700], 1), ([0.50, 600, 0.50, 600], 2), ([-5, 600], 1),
    ([0.50, float("nan"), 600], 0), ([0, 600], 1), ([0.5, float("nan")], 0),
])
def test_edge_cases(spark, amounts, expected):
    assert fraud_alerts(txns(spark, [(1, a) for a in amounts])).count() == expected


def test_small_and_large_on_different_accounts_do_not_alert(spark):
    assert fraud_alerts(txns(spark, [(1, 0.5), (2, 600)])).count() == 0


def test_negative_event_gap_passes(spark):
    df = txns(spark, [(1, 0.5), (1, 600)], event_step_ms=-3_600_000)
    assert fraud_alerts(df, max_event_gap_ms=60_000).collect()[0]["gap_ms"] == -3_600_000


def _alert_rows(df):
    return sorted(tuple(r) for r in df.select("account_id", "txn_seq", "small_txn_seq", "small_amount",
                                               "large_amount", "gap_ms").collect())


def test_sliced_scan_equals_plain_window(spark, sf001):
    table = read_table(spark, sf001, "account_txns")
    plain = _alert_rows(fraud_alerts(table, slices=1))
    assert plain and _alert_rows(fraud_alerts(table, slices=7)) == plain
    # So many slices that most hold a few rows.
    assert _alert_rows(fraud_alerts(table, slices=60)) == plain


def _land_in_slices(spark, table, folder, n_slices):
    """Write the table into ``n_slices`` folders by arrival time, earliest first."""
    bounds = table.select(F.min("arrival_ts").cast("long"), F.max("arrival_ts").cast("long")).first()
    width = (bounds[1] - bounds[0]) // n_slices + 1
    sliced = table.withColumn("_s", ((F.col("arrival_ts").cast("long") - bounds[0]) / width).cast("int"))
    for i in range(n_slices):
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(f"{folder}/slice={i:03d}")
    return [f"{folder}/slice={i:03d}" for i in range(n_slices)]


@pytest.mark.parametrize("clock,batch_kwargs", [
    ("event", {"max_event_gap_ms": 60_000}),
    ("arrival", {"max_arrival_gap_ms": 60_000}),
])
def test_stream_equals_batch_across_batches_and_restart(spark, sf001, scratch, clock, batch_kwargs):
    table = read_table(spark, sf001, "account_txns")
    expected = sorted(tuple(r) for r in fraud_alerts(table, **batch_kwargs)
                      .select("account_id", "txn_seq", "small_amount", "large_amount").collect())
    slices = _land_in_slices(spark, table, f"{scratch}/staged", 4)
    landing = f"{scratch}/landing"
    import shutil
    for i, part in enumerate(slices):
        shutil.copytree(part, f"{landing}/account_txns.parquet/slice={i:03d}")
        if i in (1, 3):  # stop after two slices, then resume from the checkpoint
            stream = (spark.readStream.schema(ACCOUNT_TXNS).option("maxFilesPerTrigger", "1")
                      .option("recursiveFileLookup", "true").parquet(f"{landing}/account_txns.parquet"))
            finish(start_fraud_job(stream, f"{scratch}/out", f"{scratch}/ck", clock, 60_000, CATCH_UP))
    got = spark.read.schema(ALERT_ROW_SCHEMA).parquet(f"{scratch}/out/alerts")
    assert got.select("batch_id").distinct().count() >= 2
    assert sorted(tuple(r) for r in got.select("account_id", "txn_seq", "small_amount",
                                                "large_amount").collect()) == expected
    lines = spark.read.text(f"{scratch}/out/alert_lines").count()
    assert lines == len(expected)


def test_sliced_running_total_equals_plain(spark, sf001):
    from ledgerflow.operators import payments as P
    view = P.users_after(P.payments_view(P.accepted_payments(P.decode_messages(
        read_table(spark, sf001, "payment_messages")))))
    plain = sorted(tuple(r) for r in P.totals_changelog(view, slices=1).collect())
    sliced = sorted(tuple(r) for r in P.totals_changelog(view, slices=7).collect())
    every = sorted(tuple(r) for r in P.totals_changelog(view, slices=60).collect())
    assert sliced == plain and every == plain and plain


def test_sliced_pairs_equal_plain(spark, sf001):
    from ledgerflow.operators import payments as P
    pays = P.accepted_payments(P.decode_messages(read_table(spark, sf001, "payment_messages")))
    plain = sorted(tuple(r) for r in P.merge_pairs(pays, slices=1).collect())
    sliced = sorted(tuple(r) for r in P.merge_pairs(pays, slices=7).collect())
    assert sliced == plain and plain


def test_wall_clock_stream_in_one_batch_equals_no_limit(spark, sf001, scratch):
    table = read_table(spark, sf001, "account_txns")
    expected = sorted(tuple(r) for r in fraud_alerts(table).select("account_id", "txn_seq").collect())
    table.coalesce(1).write.parquet(f"{scratch}/landing/account_txns.parquet")
    stream = stream_table(spark, f"{scratch}/landing", "account_txns")
    # All rows share one micro-batch, so every gap on the engine's clock is zero.
    finish(start_fraud_job(stream, f"{scratch}/out", f"{scratch}/ck", "wall_clock", 60_000, CATCH_UP))
    got = spark.read.schema(ALERT_ROW_SCHEMA).parquet(f"{scratch}/out/alerts")
    assert sorted(tuple(r) for r in got.select("account_id", "txn_seq").collect()) == expected


def test_stream_keeps_rows_that_arrive_an_hour_behind_others(spark, scratch):
    pairs = [(1, 0.5), (1, 600)]
    for i, behind in enumerate([0, 0, 3600]):
        rows = txns(spark, [(a + 10 * i, x) for a, x in pairs]).withColumns({
            "txn_seq": F.col("txn_seq") + 10 * i, "arrival_ts": F.col("arrival_ts") - F.make_dt_interval(secs=F.lit(behind))})
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ACCOUNT_TXNS).parquet(f"{scratch}/in")
        finish(start_fraud_job(stream, f"{scratch}/out", f"{scratch}/ck", "arrival", 60_000, CATCH_UP))
    got = spark.read.schema(ALERT_ROW_SCHEMA).parquet(f"{scratch}/out/alerts")
    assert sorted(r["txn_seq"] for r in got.collect()) == [1, 11, 21]


def test_activity_of_one_busy_account(spark):
    # Made up for the test: ties, gaps of exactly an hour and a day, amounts that are no numbers.
    hour, day = 3_600, 86_400
    times = [0, 0, 1, hour, hour, hour + 1, day - 1, day, day, day + 1, day + hour, 3 * day, 3 * day + 599, 3 * day + 600]
    amounts = [5, float("nan"), 2.25, -1, float("inf"), 0, 7.5, 100, -float("inf"), 3, 4, float("nan"), 1, 2]
    rows = [(seq, 7, 0, float(a), T0 + datetime.timedelta(seconds=t)) for seq, (t, a) in enumerate(zip(times, amounts))]
    got = {r.txn_seq: r[3:] for r in account_activity(spark.createDataFrame(rows, ACCOUNT_TXNS).repartition(3)).collect()}
    for seq, t in enumerate(times):
        near = {span: [amounts[i] for i in range(seq) if t - times[i] < span] for span in (hour, day)}
        finite = {span: [a for a in near[span] if abs(a) < 1e300] for span in near}
        assert got[seq] == (len(near[hour]), len(near[day]), sum(finite[hour]), sum(finite[day]), max(finite[day], default=None))


def activity_rows(spark):
    """Made up for the test: 30 accounts over three days, with ties, repeated rows and amounts that are no numbers."""
    return spark.range(3_000).selectExpr(
        "id DIV 2 * 2 AS txn_seq", "id DIV 2 % 30 AS account_id",
        "CASE id DIV 2 % 17 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN double('-Infinity') "
        "ELSE id DIV 2 % 101 - 7.25D END AS amount",
        "pmod(hash(id DIV 2), 432) * 600000000L - 86400000000L AS at").repartition(3)


def test_activity_is_the_same_for_quiet_and_busy_accounts(spark):
    quiet, busy = _quiet_activity(activity_rows(spark), 4), _busy_activity(activity_rows(spark), 4)
    rows = [sorted(map(str, df.collect())) for df in (quiet, busy)]
    assert rows[0] == rows[1] and len(rows[0]) == 3_000


def test_activity_shuffles_rows_of_quiet_accounts_once(spark):
    plan = _quiet_activity(activity_rows(spark), 4)._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning")
    assert "Generate inline" in after and "Generate inline" not in before


def test_activity_keeps_the_partitions_it_asks_for(spark):
    # Merged ones would hold too many rows for one task once the windows widen them.
    for activity in (_quiet_activity, _busy_activity):
        assert activity(activity_rows(spark), 7).rdd.getNumPartitions() == 7


def test_activity_leaves_out_rows_without_account_or_time(spark):
    rows = [(1, None, 0, 5.0, T0), (2, 7, 0, 5.0, None), (3, 7, 0, 5.0, T0), (4, 7, 0, None, T0)]
    got = account_activity(spark.createDataFrame(rows, ACCOUNT_TXNS)).collect()
    assert sorted(tuple(r) for r in got) == [(3, 7, 5.0, 0, 0, 0.0, 0.0, None), (4, 7, None, 1, 1, 5.0, 5.0, 5.0)]


def run_job(spark, rows, scratch, clock, gap_ms=60_000):
    """Append rows to a log of files and run the job on it; returns all alerts and the small rows kept."""
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    query = start_fraud_job(spark.readStream.schema(ACCOUNT_TXNS).parquet(f"{scratch}/in"), f"{scratch}/out",
                            f"{scratch}/ck", clock, gap_ms, CATCH_UP)
    finish(query)
    alerts = spark.read.schema(ALERT_ROW_SCHEMA).parquet(f"{scratch}/out/alerts")
    pending = spark.read.schema(f"{PENDING_SCHEMA}, batch_id BIGINT").parquet(f"{scratch}/ck/pending")
    last = pending.where(F.col("batch_id") == query.lastProgress["batchId"])
    return sorted(r.txn_seq for r in alerts.collect()), sorted(r.account_id for r in last.collect())


def test_small_rows_of_silent_accounts_expire_on_the_wall_clock(spark, scratch):
    rows = txns(spark, [(1, 0.5), (2, 0.5), (3, 20), (1, 600), (2, 600), (4, 0.5)])
    assert run_job(spark, rows.where("txn_seq < 3"), scratch, "wall_clock", 30_000) == ([], [1, 2])
    assert run_job(spark, rows.where("txn_seq = 3"), scratch, "wall_clock", 30_000) == ([3], [2])
    time.sleep(3)
    # With a limit of three seconds, account 2's small row has expired, though nothing came from it.
    assert run_job(spark, rows.where("txn_seq = 5"), scratch, "wall_clock", 3_000) == ([3], [4])
    assert run_job(spark, rows.where("txn_seq = 4"), scratch, "wall_clock", 3_000)[0] == [3]


def test_small_rows_expire_once_arrivals_are_a_day_on(spark, scratch):
    rows = txns(spark, [(1, 0.5), (2, 0.5), (3, 0.5), (1, 600)], arrival_step_ms=0)
    later = F.when(F.col("account_id") == 3, F.make_dt_interval(days=F.lit(2))).otherwise(F.make_dt_interval())
    rows = rows.withColumn("arrival_ts", F.col("arrival_ts") + later).select(rows.columns)
    assert run_job(spark, rows.where("txn_seq < 2"), scratch, "arrival") == ([], [1, 2])
    assert run_job(spark, rows.where("txn_seq = 3"), scratch, "arrival") == ([3], [2])
    assert run_job(spark, rows.where("txn_seq = 2"), scratch, "arrival") == ([3], [3])


def test_busy_account_spreads_over_tasks_in_every_batch(spark, scratch):
    # One account with all rows: small and large ones in turn, in five files that come in order.
    rows = spark.range(50_000).selectExpr(
        "id AS txn_seq", "7L AS account_id", "id AS event_ms", "IF(id % 2 = 0, 0.5D, 600D) AS amount",
        "timestamp_millis(id * 10) AS arrival_ts")
    for start in range(0, 50_000, 10_001):
        rows.where(f"txn_seq BETWEEN {start} AND {start + 10_000}").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(0.01)
    stream = spark.readStream.schema(ACCOUNT_TXNS).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    finish(start_fraud_job(stream, f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.schema(ALERT_ROW_SCHEMA).parquet(f"{scratch}/out/alerts")
    assert got.select("batch_id").distinct().count() == 5 and got.count() == got.select("txn_seq").distinct().count() == 25_000


@pytest.mark.parametrize("job", [fraud.fraud_alert_lines, fraud.fraud_alerts_event_gap_stream,
                                 fraud.fraud_alerts_wall_clock_expiry], ids=lambda job: job.__name__)
def test_jobs_resume_in_their_folder(spark, scratch, job):
    first, second = ([(1, 0.5), (1, 600), (2, 0.5)], [(2, 700), (3, 600)])
    txns(spark, first, event_step_ms=10).write.parquet(f"{scratch}/account_txns.parquet")
    assert job(spark, scratch, f"{scratch}/job").count() == 1
    later = txns(spark, first + second, event_step_ms=10).where("txn_seq > 2")
    later.write.mode("append").parquet(f"{scratch}/account_txns.parquet")
    for _ in range(2):  # the last run finds nothing new
        assert sorted(r.alert_line for r in job(spark, scratch, f"{scratch}/job").collect()) == ["Alert{id=1}", "Alert{id=2}"]


def test_running_total_of_rows_without_key(spark):
    from ledgerflow.operators.ordered import running_total
    rows = spark.createDataFrame([(None, T0, 1, 5), (None, T0, 2, 7), (1, T0, 3, 2)], "k long, ts timestamp, seq long, v long")
    for slices in (None, 1, 3):
        got = running_total(rows, "k", ["ts", "seq"], "v", slices).collect()
        assert sorted((r.seq, r.total_after, r.is_first) for r in got) == [(1, 5, True), (2, 12, False), (3, 2, True)]


def test_a_key_with_one_time_only_spreads_over_slices(spark):
    from ledgerflow.operators.ordered import in_slices, running_total
    rows = spark.range(20_000).selectExpr("7L AS k", "timestamp'2026-03-02' AS ts", "id AS seq", "1L AS v")
    sizes = [r["count"] for r in in_slices(rows, "k", ["ts", "seq"], 8).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 5_000
    assert running_total(rows, "k", ["ts", "seq"], "v", 8).where("total_after != seq + 1 OR is_first != (seq = 0)").count() == 0
