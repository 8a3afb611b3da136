"""Card holders and their orders: conform to declared row types, select, filter, join."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def to_int32(col, what: str):
    """A 64-bit id as a 32-bit integer; an id out of range raises, whatever the session's
    ANSI setting, instead of wrapping."""
    return (F.when(col.isNull() | col.between(_INT_MIN, _INT_MAX), col.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} does not fit 32 bits: "), col.cast("string"))))
            .cast("int"))


def conform_holders(holders: DataFrame) -> DataFrame:
    """Person rows ``ID INT, NAME STRING, DOB STRING`` (birth date as ``yyyy-MM-dd``)."""
    return holders.select(
        to_int32(F.col("holder_id"), "holder_id").alias("ID"),
        F.col("name").alias("NAME"),
        F.date_format("dob", "yyyy-MM-dd").alias("DOB"),
    )


def conform_orders(orders: DataFrame) -> DataFrame:
    """Order rows ``ORDER_ID INT, PROD STRING, COLOR STRING``."""
    return orders.select(
        to_int32(F.col("order_id"), "order_id").alias("ORDER_ID"),
        F.col("prod").alias("PROD"),
        F.col("color").alias("COLOR"),
    )


def select_people(people: DataFrame) -> DataFrame:
    return people.select("ID", "NAME", "DOB")


def person_by_id(people: DataFrame, person_id: int = 12) -> DataFrame:
    """Rows whose ID equals ``person_id``; the predicate reaches the parquet scan."""
    return people.where(F.col("ID") == F.lit(person_id))


def join_orders(people: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join on ``ID = ORDER_ID``: ``ID, NAME, DOB, COLOR``.

    Both sides are large and keyed by unique ids, so Spark picks a shuffle join; AQE
    turns it into a broadcast join only when a side proves small at run time.
    """
    return people.join(orders, people["ID"] == orders["ORDER_ID"], "inner").select(
        people["ID"], people["NAME"], people["DOB"], orders["COLOR"])


def adults(holders: DataFrame, min_age: int = 18) -> DataFrame:
    """Holders aged ``min_age`` or more, with their printed line ``name: age N``."""
    return holders.where(F.col("age") >= F.lit(min_age)).select(
        "holder_id", "name", "age",
        F.concat(F.col("name"), F.lit(": age "), F.col("age").cast("string")).alias("line"))


def plain_name(name: str | None) -> str | None:
    """A name without differences of case, Unicode composition and white space."""
    return name and " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).split())


def merge_people(holders: DataFrame, orders: DataFrame) -> DataFrame:
    """Holders with equal names and birth dates as one person, with the orders of all their ids.

    One row per person: ``holder_id`` (the lowest id), its ``name`` and ``dob``, ``merged_ids`` in
    ascending order, and ``n_orders``.  Names match as ``plain_name`` gives them.  Holders without a
    name or a birth date are persons of their own.  Orders are counted by id before they are joined.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    n_orders = orders.groupBy(F.col("order_id").alias("holder_id")).agg(F.count("*").alias("n"))
    keyed = holders.select("holder_id", "name", "dob", F.nullif(plain("name"), F.lit("")).alias("plain"))
    alone = F.when(F.col("plain").isNull() | F.col("dob").isNull(), F.col("holder_id"))
    return (keyed.join(n_orders, "holder_id", "left").groupBy("plain", F.col("dob").alias("born"), alone.alias("alone"))
            .agg(F.min(F.struct("holder_id", "name", "dob")).alias("first"),
                 F.array_sort(F.collect_list("holder_id")).alias("merged_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_orders"))
            .select("first.*", "merged_ids", "n_orders"))
