"""Declared schemas of the input tables and of the records the jobs produce.

Schemas are always declared, never inferred from data, so that a job reads the same
types whatever the files hold.
"""

from pyspark.sql import types as T


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
          "STRING": T.StringType(), "BINARY": T.BinaryType(), "DATE": T.DateType(),
          "TIMESTAMP": T.TimestampType(), "BOOLEAN": T.BooleanType()}


def _struct(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, ..."`` with the flat types above."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Input tables.
PAYMENT_MESSAGES = _struct("msg_offset BIGINT, msg_ts TIMESTAMP, value BINARY")
ACCOUNT_TXNS = _struct(
    "txn_seq BIGINT, account_id BIGINT, event_ms BIGINT, amount DOUBLE, arrival_ts TIMESTAMP")
CARD_LINES = _struct("line_id BIGINT, file_name STRING, line_no INT, line STRING")
HOLDERS = _struct("holder_id BIGINT, name STRING, dob DATE, age INT")
HOLDER_ORDERS = _struct("order_id BIGINT, prod STRING, color STRING")
MEMO_LINES = _struct("line_id BIGINT, text STRING")

TABLES = {
    "payment_messages": PAYMENT_MESSAGES,
    "account_txns": ACCOUNT_TXNS,
    "card_lines": CARD_LINES,
    "holders": HOLDERS,
    "holder_orders": HOLDER_ORDERS,
    "memo_lines": MEMO_LINES,
}

# Payment record: the seven fields of one JSON payment message, in message order.
PAYMENT_FIELDS = ("transId", "userId", "amount", "transTime", "bank", "status", "totalAmount")
PAYMENT_NUMBER_FIELDS = ("transId", "amount", "totalAmount")
PAYMENT = _struct(
    "transId BIGINT, userId STRING, amount BIGINT, transTime STRING, bank STRING, "
    "status STRING, totalAmount BIGINT")

# Card record: eight positional CSV fields, all text.
CARD_FIELDS = ("cardMasking", "tokenNo", "phone", "holderName", "f6no", "l4no",
               "clientUserId", "cardNumber")

# Declared row types of the person and order tables.
PERSON_ROW = _struct("ID INT, NAME STRING, DOB STRING")
ORDER_ROW = _struct("ORDER_ID INT, PROD STRING, COLOR STRING")
