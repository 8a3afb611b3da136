"""Card files: parse positional lines, decrypt and encrypt card numbers, render lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cards import card_fields, render_card_line, split_fields
from ledgerflow.functions.crypto import encrypt_to_base64url, try_decrypt_from_base64url
from ledgerflow.operators.common import with_columns_once
from ledgerflow.operators.components import components
from ledgerflow.schemas import CARD_FIELDS
from ledgerflow.sources.tables import spread

LINE_KEYS = ["line_id", "file_name", "line_no"]


def parse_card_lines(lines: DataFrame) -> DataFrame:
    """The line's keys, as far as it has them, ``n_fields`` and the eight card fields.

    Empty fields stay ``''``; fields past the end of a line are null.  Nothing is
    trimmed or converted, so leading zeros and spaces survive.
    """
    parts = split_fields(F.col("line"))
    return lines.select(*(key for key in LINE_KEYS if key in lines.columns), F.size(parts).alias("n_fields"), *card_fields(parts))


def in_file_order(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lines sorted by file and line number over partitions of about equal size."""
    dealt = lines.repartitionByRange(*([partitions] if partitions else []), "file_name", "line_no")
    return dealt.sortWithinPartitions("file_name", "line_no")


def decrypt_card_numbers(cards: DataFrame, key: str) -> DataFrame:
    """Adds ``card_number`` (``''`` when decryption fails) and ``decrypt_ok``."""
    plain = try_decrypt_from_base64url(F.col("cardMasking"), key)
    return (with_columns_once(spread(cards), {"_plain": plain})
            .withColumn("card_number", F.coalesce(F.col("_plain"), F.lit("")))
            .withColumn("decrypt_ok", F.col("_plain").isNotNull())
            .drop("_plain"))


def audit_kind() -> Column:
    """Whether a decrypted card number agrees with the digits kept in clear: ``failed`` (not
    decrypted), ``unchecked`` (no digits), ``confirmed`` or ``conflicting``."""
    number, first, last = F.col("card_number"), F.col("f6no"), F.col("l4no")
    unchecked = (F.coalesce(first, F.lit("")) == "") | (F.coalesce(last, F.lit("")) == "")
    return (F.when(~F.col("decrypt_ok"), "failed").when(unchecked, "unchecked")
            .when((F.substring(number, 1, 6) == first) & (F.right(number, F.lit(4)) == last), "confirmed")
            .otherwise("conflicting"))


def client_groups(cards: DataFrame) -> DataFrame:
    """Clients connected through shared card numbers, over any number of steps.

    ``cards`` are decrypted card lines; those whose number is confirmed say that their client holds
    that card.  One row per client: ``client_user_id``, ``group_id`` (the group's first client in
    code-point order), ``n_clients`` and ``n_cards`` of the group.  A card is linked to the first
    client that holds it, so a card that many clients share gives one link for each of them.
    """
    held = (cards.where((audit_kind() == "confirmed") & (F.col("clientUserId") != ""))
            .select(F.col("clientUserId").alias("client"), F.col("card_number").alias("card")).distinct().checkpoint())
    first_holders = held.groupBy("card").agg(F.min("client").alias("first"))
    links = held.join(first_holders, "card").select(F.col("client").alias("high"), F.col("first").alias("low"))
    groups = components(links)

    def grouped(rows: DataFrame, client: str) -> DataFrame:
        return rows.join(groups, F.col(client) == F.col("node"), "left").withColumn(
            "group_id", F.coalesce("component", client))

    members = grouped(held.select("client").distinct(), "client")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("n_clients"))
    n_cards = grouped(first_holders, "first").groupBy("group_id").agg(F.count("*").alias("n_cards"))
    return members.join(sizes, "group_id").join(n_cards, "group_id").select(
        F.col("client").alias("client_user_id"), "group_id", "n_clients", "n_cards")


def audit_files(cards: DataFrame) -> DataFrame:
    """Per ``file_name``, how many decrypted card numbers agree with the digits kept in clear."""
    return cards.select("file_name", audit_kind().alias("kind")).groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("failed", "unchecked", "confirmed", "conflicting")))


def encrypt_card_numbers(cards: DataFrame, key: str) -> DataFrame:
    """``line_id, card_number, card_masking`` for lines with a non-empty card number."""
    return spread(cards).where(F.col("cardNumber") != "").select(
        "line_id", F.col("cardNumber").alias("card_number"),
        encrypt_to_base64url(F.col("cardNumber"), key).alias("card_masking"))


def render_cards(cards: DataFrame, card_number: str = "cardNumber") -> DataFrame:
    """Adds ``out_line``: the card record as one comma-joined line."""
    first_seven = [F.col(c) for c in CARD_FIELDS[:7]]
    return cards.withColumn("out_line", render_card_line(first_seven, F.col(card_number)))


def rotate_key(cards: DataFrame, old_key: str, new_key: str) -> DataFrame:
    """``line_id, old_masking, new_masking, rotated``: decryptable card numbers are
    re-encrypted under ``new_key``; the others keep their old text."""
    plain = try_decrypt_from_base64url(F.col("cardMasking"), old_key)
    return (spread(cards).select("line_id", F.col("cardMasking").alias("old_masking"), plain.alias("_plain"))
            .select("line_id", "old_masking",
                    F.when(F.col("_plain").isNotNull(), encrypt_to_base64url(F.col("_plain"), new_key))
                    .otherwise(F.col("old_masking")).alias("new_masking"),
                    F.col("_plain").isNotNull().alias("rotated")))


def decrypt_and_render(cards: DataFrame, key: str) -> DataFrame:
    """The card decryption job's transformation: the card number comes from decrypting
    the masked number (any eighth field in the input is discarded) and the line is
    rendered again.  Columns: ``line_id, file_name, line_no, card_masking, card_number,
    decrypt_ok, out_line``."""
    decrypted = decrypt_card_numbers(cards, key)
    return (render_cards(decrypted, "card_number")
            .select(*(key for key in LINE_KEYS if key in cards.columns), F.col("cardMasking").alias("card_masking"),
                    "card_number", "decrypt_ok", "out_line"))


def card_indexes(spark, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Indexes ``first`` to ``last``, both included, as a parallel range ``idx``."""
    return spark.range(first, last + 1, numPartitions=num_partitions).withColumnRenamed("id", "idx")


def generate_cards(indexes: DataFrame, phone: str, holder_prefix: str, token_base: int,
                   unique_tokens: bool = False, index_col: str = "idx") -> DataFrame:
    """One card record per index: the given phone, ``holder_prefix`` followed by the index
    as holder name, and token ``token_base + 1`` on every row (or ``token_base + index``
    with ``unique_tokens``).  The other five fields are null.  Tokens are computed as
    64-bit integers, never through a double, since they exceed 2^53."""
    idx = F.col(index_col)
    step = idx if unique_tokens else F.lit(1).cast("bigint")
    token = (F.lit(token_base).cast("bigint") + step).cast("string")
    null = F.lit(None).cast("string")
    return indexes.select(
        idx.alias(index_col), null.alias("cardMasking"), token.alias("tokenNo"), F.lit(phone).alias("phone"),
        F.concat(F.lit(holder_prefix), idx.cast("string")).alias("holderName"), null.alias("f6no"),
        null.alias("l4no"), null.alias("clientUserId"), null.alias("cardNumber"))
