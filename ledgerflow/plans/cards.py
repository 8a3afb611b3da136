"""Card queries and the card decryption job over ``card_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cards as C
from ledgerflow.plans.common import keep
from ledgerflow.session import job_folder
from ledgerflow.sinks import print_lines, write_lines
from ledgerflow.sources.card_files import read_card_files
from ledgerflow.sources.tables import read_table

# Key of the card files: AES-256 key text (its last 16 characters are the IV).
CARD_KEY = "k7Qm2Rv9Lx4Tz8Wc1Hn6Bd3Fp5Gs0JaU"
# Key the card numbers move to when keys are rotated.
NEW_CARD_KEY = "Rq8Tn3Wz6Yb1Mc4Vx7Kd0Lf5Hs2Jg9Pe"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_card_lines(read_table(spark, tables_dir, "card_lines"))


def parse_card_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir)


def decrypt_card_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decrypt_card_numbers(_parsed(spark, tables_dir), CARD_KEY).select(
        "line_id", F.col("cardMasking").alias("card_masking"), "card_number", "decrypt_ok")


def card_decrypt_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (C.decrypt_card_numbers(_parsed(spark, tables_dir), CARD_KEY).where(~F.col("decrypt_ok"))
            .select("line_id", "file_name", "line_no", F.col("cardMasking").alias("card_masking")))


def card_decryption_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many numbers of each card file decrypt and agree with their first and last digits."""
    return C.audit_files(C.decrypt_card_numbers(_parsed(spark, tables_dir), CARD_KEY))


def shared_card_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of clients who are connected through shared card numbers."""
    return C.client_groups(C.decrypt_card_numbers(_parsed(spark, tables_dir), CARD_KEY))


def encrypt_card_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.encrypt_card_numbers(_parsed(spark, tables_dir), CARD_KEY)


def render_card_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.render_cards(_parsed(spark, tables_dir)).select("line_id", "out_line")


def card_key_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rotate_key(_parsed(spark, tables_dir), CARD_KEY, NEW_CARD_KEY)


def run_card_decryption(spark: SparkSession, cards: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Decrypt parsed card lines, write ``out_line`` to ``out_dir`` as text (one folder per
    input file, replacing earlier output), print every failed line with its ciphertext, and
    return the per-line result.

    Lines are dealt by ranges of file and line number: a long file is written by several tasks,
    and its parts, in order of their names, hold its lines in order.
    """
    result = keep(spark, C.decrypt_and_render(cards, key), "card_decryption")
    write_lines(C.in_file_order(result), "out_line", out_dir, partition_by=["file_name"])
    print_failures(result)
    return result.select("line_id", "file_name", "line_no", "card_number", "decrypt_ok", "out_line")


def print_failures(result: DataFrame) -> None:
    place = [F.col(c).cast("string") for c in ("file_name", "line_no") if c in result.columns]
    print_lines(result.where(~F.col("decrypt_ok")), F.concat_ws(
        " ", F.lit("decrypt failed:"), *place, F.coalesce("card_masking", F.lit("null"))))


def decrypt_card_folder(spark: SparkSession, cards_dir: str, key: str, out_dir: str) -> DataFrame:
    """Decrypt a folder of card files into ``out_dir``, one text line for each of theirs.

    Earlier output there is replaced, and every failed line is printed with its ciphertext.
    Returns the lines as ``out_line``.
    """
    result = keep(spark, C.decrypt_and_render(C.parse_card_lines(read_card_files(spark, cards_dir)), key), "card_folder")
    write_lines(result, "out_line", out_dir)
    print_failures(result)
    return result.select("out_line")


# Generated card fields: phone, holder-name prefix and token base.
GENERATED_PHONE = "000"
GENERATED_HOLDER_PREFIX = "Holder"
GENERATED_TOKEN_BASE = 9_100_000_000_000_000


def card_generation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate one card record per holder (the holder id is the index), render the
    records as card lines and write them as headerless text files."""
    holder_ids = read_table(spark, tables_dir, "holders").select(F.col("holder_id").alias("idx"))
    cards = C.generate_cards(holder_ids, GENERATED_PHONE, GENERATED_HOLDER_PREFIX, GENERATED_TOKEN_BASE)
    lines = keep(spark, C.render_cards(cards).select(F.col("idx").alias("holder_id"), "out_line"),
                 "card_generation")
    write_lines(lines, "out_line", f"{job_folder(spark, 'card_generation')}/out")
    return lines


def card_decryption_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The card decryption job over the card files held in ``card_lines``.

    In a named ``folder`` the lines in ``out`` replace those of the last run there.
    """
    out_dir = f"{job_folder(spark, 'card_decryption', folder)}/out"
    return run_card_decryption(spark, _parsed(spark, tables_dir), CARD_KEY, out_dir)


# Reference SQL (DuckDB): positional fields and rendered lines.
CARD_FIELDS_SQL = """
WITH parts AS (SELECT line_id, file_name, line_no, string_split(line, ',') AS f FROM card_lines)
SELECT line_id, file_name, line_no, len(f)::INTEGER AS n_fields,
       f[1] AS cardMasking, f[2] AS tokenNo, f[3] AS phone, f[4] AS holderName,
       f[5] AS f6no, f[6] AS l4no, f[7] AS clientUserId, f[8] AS cardNumber
FROM parts
"""
CARD_LINES_RENDERED_SQL = f"""
SELECT line_id,
       concat_ws(',', coalesce(cardMasking, 'null'), coalesce(tokenNo, 'null'), coalesce(phone, 'null'),
                 coalesce(holderName, 'null'), coalesce(f6no, 'null'), coalesce(l4no, 'null'),
                 coalesce(clientUserId, 'null'))
       || CASE WHEN cardNumber IS NOT NULL AND cardNumber <> '' THEN ',' || cardNumber ELSE '' END AS out_line
FROM ({CARD_FIELDS_SQL})
"""
CARDS_GENERATED_SQL = """
SELECT holder_id, 'null,' || (9100000000000000 + 1)::VARCHAR || ',000,Holder' || holder_id::VARCHAR
       || ',null,null,null' AS out_line
FROM holders
"""
