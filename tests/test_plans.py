"""Plan checks: batch operators stay JVM-side, filters reach the scan, sliced scans shuffle once."""

import pytest

from ledgerflow.operators.fraud import fraud_alerts
from ledgerflow.plans import cards, fraud, holders, memos, payments
from ledgerflow.sources import message_log
from ledgerflow.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    payments.decode_payment_messages, payments.user_totals, payments.user_totals_all_users,
    cards.decrypt_card_numbers, cards.card_key_rotation, cards.encrypt_card_numbers,
    fraud.fraud_alerts, fraud.fraud_alerts_within_gap, memos.memo_tokens,
    holders.conform_holders,
], ids=lambda q: q.__name__)
def test_batch_operators_use_no_python(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_id_filter_reaches_the_scan(spark, sf001):
    text = plan_text(holders._person(spark, sf001, 12))
    assert "PushedFilters: [IsNotNull(holder_id), EqualTo(holder_id,12)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(payments.user_totals_all_users(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in text


def test_sliced_scan_shuffles_its_input_once(spark, sf001):
    df = fraud_alerts(read_table(spark, sf001, "account_txns"), slices=4)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_message_log_options():
    src = message_log.source_options("b1:9092", "payments", "earliest", "relay", 1_000_001, 100_000)
    assert src == {"kafka.bootstrap.servers": "b1:9092", "subscribe": "payments",
                   "startingOffsets": "earliest", "failOnDataLoss": "true", "groupIdPrefix": "relay",
                   "maxOffsetsPerTrigger": "1000001", "minPartitions": "11"}
    assert {"maxOffsetsPerTrigger", "minPartitions"} <= set(message_log.source_options("b1:9092", "payments"))
    sink = message_log.sink_options("b1:9092", "relayed", "/shared/ck")
    assert sink == {"kafka.bootstrap.servers": "b1:9092", "topic": "relayed", "checkpointLocation": "/shared/ck"}
