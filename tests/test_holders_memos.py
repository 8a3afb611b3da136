"""Holder table queries and memo tokens on built rows."""

import datetime

import pytest

from ledgerflow.operators import holders as H
from ledgerflow.operators import memos as M


def test_people_and_orders(spark):
    people = H.conform_holders(spark.createDataFrame(
        [(12, "Linh Tran", datetime.date(1971, 5, 2), 53), (40, "Omar", datetime.date(2001, 1, 30), 23),
         (5, "Ines", datetime.date(1966, 8, 9), 58)], "holder_id bigint, name string, dob date, age int"))
    orders = H.conform_orders(spark.createDataFrame(
        [(12, "Lamp", "GREEN"), (40, "Desk", "GREY"), (5, "Rug", "PINK"), (77, "Vase", None)],
        "order_id bigint, prod string, color string"))
    assert [tuple(r) for r in H.person_by_id(people, 12).collect()] == [(12, "Linh Tran", "1971-05-02")]
    assert sorted(tuple(r) for r in H.join_orders(people, orders).collect()) == [
        (5, "Ines", "1966-08-09", "PINK"), (12, "Linh Tran", "1971-05-02", "GREEN"), (40, "Omar", "2001-01-30", "GREY")]


def test_id_beyond_32_bits_raises(spark):
    df = H.conform_holders(spark.createDataFrame([(2 ** 31, "x", None, 1)], "holder_id bigint, name string, dob date, age int"))
    with pytest.raises(Exception):
        df.collect()


def test_adults(spark):
    people = spark.createDataFrame(
        [(1, "Mai", 61), (2, "Jon", 44), (3, "Kim", 9), (4, "Edge", 18), (5, "Young", 17),
         (6, "Unknown", None), (7, None, 40)], "holder_id bigint, name string, age int")
    got = sorted((r["holder_id"], r["line"]) for r in H.adults(people).collect())
    assert got == [(1, "Mai: age 61"), (2, "Jon: age 44"), (4, "Edge: age 18"), (7, None)]


@pytest.mark.parametrize("text,tokens", [
    ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("  ", []), ("", [""]),
    ("a\tb", ["a\tb"]), ("x\ny z", ["x\ny", "z"]), (None, []), ("The the", ["The", "the"]),
])
def test_tokens(spark, text, tokens):
    df = spark.createDataFrame([(1, text)], "line_id bigint, text string")
    got = [r["token"] for r in M.memo_tokens(df).orderBy("pos").collect()]
    assert got == tokens


def test_word_count_sums_to_token_count(spark, sf001):
    from ledgerflow.sources.tables import read_table
    tokens = M.memo_tokens(read_table(spark, sf001, "memo_lines"))
    total = M.word_count(tokens).groupBy().sum("count").first()[0]
    assert total == tokens.count()
