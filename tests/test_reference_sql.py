"""Every query with a SQL statement of its result matches DuckDB on the small tables
and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from ledgerflow.plans import cards, fraud, holders, memos, payments
from tests.helpers import assert_same, duck

CASES = [
    (payments.decode_payment_messages, payments.ACCEPTED_PAYMENTS_SQL),
    (payments.payment_decode_rejects, payments.REJECTED_MESSAGES_SQL),
    (payments.stamp_payment_status, payments.STAMPED_PAYMENTS_SQL),
    (payments.large_payments, payments.LARGE_PAYMENTS_SQL),
    (payments.partition_payments_by_user, payments.ACCEPTED_PAYMENTS_SQL),
    (payments.payments_view, payments.PAYMENTS_VIEW_SQL),
    (payments.filter_users_lexicographic, payments.USERS_AFTER_5_SQL),
    (payments.user_totals, payments.USER_TOTALS_AFTER_5_SQL),
    (payments.user_totals_all_users, payments.USER_TOTALS_ALL_SQL),
    (payments.payment_merge_pairs, payments.MERGED_PAIRS_SQL),
    (payments.user_totals_changelog, payments.TOTALS_CHANGELOG_SQL),
    (memos.memo_tokens, memos.MEMO_TOKENS_SQL),
    (memos.memo_word_count_job, memos.WORD_COUNTS_SQL),
    (holders.conform_holders, holders.PEOPLE_SQL),
    (holders.conform_holder_orders, holders.ORDERS_SQL),
    (holders.holder_select, holders.PEOPLE_SQL),
    (holders.holder_by_id, holders.PERSON_12_SQL),
    (holders.holder_order_join, holders.PEOPLE_WITH_ORDERS_SQL),
    (holders.holder_table_queries_job, holders.TABLE_QUERIES_SQL),
    (holders.adult_holders_job, holders.ADULTS_SQL),
    (cards.parse_card_lines, cards.CARD_FIELDS_SQL),
    (cards.render_card_lines, cards.CARD_LINES_RENDERED_SQL),
    (cards.card_generation_job, cards.CARDS_GENERATED_SQL),
    (fraud.account_txns_by_account, fraud.ACCOUNT_TXNS_SQL),
    (fraud.fraud_alerts, fraud.FRAUD_ALERTS_SQL),
    (fraud.fraud_alerts_within_gap, fraud.FRAUD_ALERTS_EVENT_GAP_SQL),
    (fraud.account_activity_job, fraud.ACCOUNT_ACTIVITY_SQL),
    (holders.holder_merge_job, holders.MERGED_HOLDERS_SQL),
    (payments.payment_ledger_job, payments.PAYMENT_LEDGER_SQL),
    (payments.bank_settlement_job, payments.BANK_SETTLEMENT_SQL),
    (payments.payment_archive_job, payments.PAYMENT_ARCHIVE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), duck(tables_dir, sql))
