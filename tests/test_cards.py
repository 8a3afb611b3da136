"""Card codec vectors, decryption failures, rendering laws and the card file round trip."""

import pathlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.crypto import encrypt_to_base64url, try_decrypt_from_base64url
from ledgerflow.operators import cards as C
from ledgerflow.plans.cards import (CARD_KEY, NEW_CARD_KEY, card_decrypt_failures, card_decryption_audit_job,
                                    decrypt_card_folder, run_card_decryption, shared_card_groups_job)
from ledgerflow.sinks import write_lines
from ledgerflow.sources.card_files import read_card_files
from ledgerflow.sources.tables import read_table

# A dummy key for the cipher vectors: the first N characters of this text.
DUMMY = "0123456789abcdefghijklmnopqrstuvWXYZ"

# Ciphertexts made with OpenSSL AES-CBC/PKCS5 under the key and IV rules, for well-known
# test card numbers.
VECTORS = [
    (16, "4111111111111111", "1lNQcm_wQkwKph6p0IsGaS2aKPOEXH-1kyMc96fQE8o"),
    (24, "4111111111111111", "YChr_7JlEryRoBeKKXNOuZGQF9OmPVWZ9a5usV-jtH0"),
    (32, "4111111111111111", "1Tr7mny88YbFFaz_ik1WUJmenq6Fu65VWlSBPFNMkO4"),
    (36, "4111111111111111", "1Tr7mny88YbFFaz_ik1WUJmenq6Fu65VWlSBPFNMkO4"),
    (32, "5555555555554444", "c4p-L8gSQYXLZmQFoIVWXyASN640Pi9xIJZ8pg63v70"),
    (32, "thẻ-01", "NkbxA_HGcVP09-Prnfa9YA"),
    (32, "", "M7hQyTQJwR6CBAxFbjMRxQ"),
]


@pytest.mark.parametrize("n,plain,cipher", VECTORS)
def test_cipher_vectors_both_ways(spark, n, plain, cipher):
    key = DUMMY[:n]
    row = spark.createDataFrame([(plain, cipher)], "p string, c string").select(
        encrypt_to_base64url(F.col("p"), key).alias("enc"),
        try_decrypt_from_base64url(F.col("c"), key).alias("dec")).first()
    assert row["enc"] == cipher and row["dec"] == plain


@pytest.mark.parametrize("text,key_len,expected", [
    (None, 32, None), ("", 32, None), ("null", 32, None), ("abc", 32, None),
    ("1Tr7mny88YbFFaz_ik1WUJmenq6Fu65VWlSBPFNMkO", 32, None),
    ("1Tr7mny88YbFFaz_ik1WUJmenq6Fu65VWlSBPFNMkO4", 18, None),
    ("1Tr7mny88YbFFaz_ik1WUJmenq6Fu65VWlSBPFNMkO4=", 32, "4111111111111111"),
    ("1Tr7mny88YbFFaz/ik1WUJmenq6Fu65VWlSBPFNMkO4", 32, "4111111111111111"),
    ("1Tr7mny88YbFFaz_ik1WUJ menq6Fu65VWlSBPFNMkO4", 32, "4111111111111111"),
])
def test_decryption_failures_and_lenient_base64(spark, text, key_len, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(try_decrypt_from_base64url(F.col("c"), DUMMY[:key_len])).first()[0] == expected


def test_encryption_with_unusable_key_raises(spark):
    with pytest.raises(ValueError):
        encrypt_to_base64url(F.col("p"), DUMMY[:18])


def _lines(spark, lines):
    # Made-up card lines for the test.
    return spark.createDataFrame([(i, "f.csv", i + 1, s) for i, s in enumerate(lines)],
                                 "line_id bigint, file_name string, line_no int, line string")


def test_parse_keeps_empty_and_missing_fields_apart(spark):
    parsed = C.parse_card_lines(_lines(spark, ["abc,t2,,Bo,012345,0007,u2", "abc,t3", ""])).collect()
    assert parsed[0]["phone"] == "" and parsed[0]["f6no"] == "012345" and parsed[0]["cardNumber"] is None
    assert parsed[1]["n_fields"] == 2 and parsed[1]["phone"] is None
    assert parsed[2]["n_fields"] == 1 and parsed[2]["cardMasking"] == ""


def test_decryption_job_lines(spark, scratch):
    cipher = "1Tr7mny88YbFFaz_ik1WUJmenq6Fu65VWlSBPFNMkO4"
    lines = [f"{cipher},t1,000,Ann,411111,1111,u1", "abc,t2,,Bo,012345,0007,u2", "abc,t3",
             f"{cipher},t4,,Cy,411111,1111,u4,9999"]
    parsed = C.parse_card_lines(_lines(spark, lines))
    out = {r["line_id"]: r for r in run_card_decryption(spark, parsed, DUMMY[:32], f"{scratch}/out").collect()}
    assert out[0]["out_line"] == lines[0] + ",4111111111111111" and out[0]["decrypt_ok"]
    assert out[1]["out_line"] == lines[1] and not out[1]["decrypt_ok"] and out[1]["card_number"] == ""
    assert out[2]["out_line"] == "abc,t3,null,null,null,null,null"
    assert out[3]["out_line"] == f"{cipher},t4,,Cy,411111,1111,u4,4111111111111111"
    written = sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect())
    assert written == sorted(r["out_line"] for r in out.values())


def test_render_law_on_table(spark, sf001):
    parsed = C.parse_card_lines(read_table(spark, sf001, "card_lines"))
    rendered = C.render_cards(parsed)
    full = rendered.where((F.col("n_fields") == 7) | ((F.col("n_fields") == 8) & (F.col("cardNumber") != "")))
    assert full.where(F.col("out_line") != F.concat_ws(",", *[F.col(c) for c in [
        "cardMasking", "tokenNo", "phone", "holderName", "f6no", "l4no", "clientUserId", "cardNumber"]])).count() == 0


def test_encrypt_then_decrypt_round_trip(spark, sf001):
    parsed = C.parse_card_lines(read_table(spark, sf001, "card_lines"))
    enc = C.encrypt_card_numbers(parsed, CARD_KEY)
    back = enc.select("card_number", try_decrypt_from_base64url(F.col("card_masking"), CARD_KEY).alias("d"))
    assert enc.count() > 0
    assert back.where(~F.col("d").eqNullSafe(F.col("card_number"))).count() == 0


def test_rotation_law(spark, sf001):
    parsed = C.parse_card_lines(read_table(spark, sf001, "card_lines"))
    rotated = C.rotate_key(parsed, CARD_KEY, NEW_CARD_KEY)
    check = rotated.select(
        "rotated", "old_masking", "new_masking",
        try_decrypt_from_base64url(F.col("old_masking"), CARD_KEY).alias("old_plain"),
        try_decrypt_from_base64url(F.col("new_masking"), NEW_CARD_KEY).alias("new_plain"))
    assert check.where("rotated AND NOT (old_plain <=> new_plain)").count() == 0
    assert check.where("NOT rotated AND NOT (old_masking <=> new_masking)").count() == 0
    assert check.where("rotated").count() > 0 and check.where("NOT rotated").count() > 0


def test_card_files_round_trip(spark, sf001, scratch):
    table = read_table(spark, sf001, "card_lines")
    (table.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select(F.col("line").alias("value"), "file_name").write.partitionBy("file_name").text(f"{scratch}/files"))
    back = read_card_files(spark, f"{scratch}/files")
    assert sorted(r["line"] for r in table.collect()) == sorted(r["line"] for r in back.collect())


def test_card_files_go_through_the_card_operators(spark, tmp_path):
    # Made up for the test: an encrypted number, other line ends, and an empty last line.
    masked = spark.range(1).select(encrypt_to_base64url(F.lit("1234567890123456"), CARD_KEY)).first()[0]
    (tmp_path / "cards.csv").write_bytes(f"{masked},t,0123\r\na,,\n\n".encode())
    rows = C.decrypt_and_render(C.parse_card_lines(read_card_files(spark, str(tmp_path))), CARD_KEY).collect()
    assert sorted((r.card_number, r.out_line) for r in rows) == [
        ("", ",null,null,null,null,null,null"), ("", "a,,,null,null,null,null"),
        ("1234567890123456", f"{masked},t,0123,null,null,null,null,1234567890123456")]


def test_generated_cards(spark):
    cards = C.generate_cards(C.card_indexes(spark, 0, 400_000, 4), "000", "Holder", 9_100_000_000_000_000)
    rendered = C.render_cards(cards)
    assert rendered.count() == 400_001
    assert rendered.where("idx = 7").first()["out_line"] == "null,9100000000000001,000,Holder7,null,null,null"
    assert rendered.select("tokenNo").distinct().count() == 1
    unique = C.generate_cards(C.card_indexes(spark, 0, 9), "000", "H", 9_100_000_000_000_000, unique_tokens=True)
    assert unique.select("tokenNo").distinct().count() == 10


def test_card_folder_job_replaces_its_output(spark, sf001, scratch):
    table = read_table(spark, sf001, "card_lines")
    table.select("line").write.text(f"{scratch}/in")
    expected = sorted(r.out_line for r in C.decrypt_and_render(C.parse_card_lines(table), CARD_KEY).collect())
    for _ in range(2):
        assert sorted(r.out_line for r in decrypt_card_folder(spark, f"{scratch}/in", CARD_KEY, f"{scratch}/out").collect()) == expected
    assert spark.read.text(f"{scratch}/out", lineSep="\n").count() == sum(x.count("\n") + 1 for x in expected)


def test_decrypt_failures_are_the_lines_without_a_number(spark, sf001):
    failures = {r.line_id for r in card_decrypt_failures(spark, sf001).collect()}
    cards = C.decrypt_card_numbers(C.parse_card_lines(read_table(spark, sf001, "card_lines")), CARD_KEY)
    assert failures and failures == {r.line_id for r in cards.where("card_number = '' AND NOT decrypt_ok").collect()}


def test_audit_counts_every_line_once(spark, sf001):
    cards = C.decrypt_card_numbers(C.parse_card_lines(read_table(spark, sf001, "card_lines")), CARD_KEY)
    expected = {}
    for r in cards.collect():
        kind = ("failed" if not r.decrypt_ok else "unchecked" if not r.f6no or not r.l4no else
                "confirmed" if (r.card_number[:6], r.card_number[-4:]) == (r.f6no, r.l4no) else "conflicting")
        counts = expected.setdefault(r.file_name, dict.fromkeys(("lines", "failed", "unchecked", "confirmed", "conflicting"), 0))
        counts[kind] += 1
        counts["lines"] += 1
    got = {r.file_name: {k: r[f"n_{k}"] for k in expected[r.file_name]} for r in card_decryption_audit_job(spark, sf001).collect()}
    assert got == expected


def plain_groups(pairs):
    """Clients by repeatedly merged sets of those that share a card."""
    groups = []
    for client, card in pairs:
        near = [g for g in groups if client in g[0] or card in g[1]]
        groups = [g for g in groups if g not in near] + [
            ({client}.union(*(g[0] for g in near)), {card}.union(*(g[1] for g in near)))]
    return sorted((c, min(clients), len(clients), len(cards)) for clients, cards in groups for c in clients)


def test_client_groups(spark, sf001):
    cards = C.decrypt_card_numbers(C.parse_card_lines(read_table(spark, sf001, "card_lines")), CARD_KEY)
    held = {(r.clientUserId, r.card_number) for r in cards.where("decrypt_ok").collect()
            if r.f6no and r.l4no and r.clientUserId and (r.card_number[:6], r.card_number[-4:]) == (r.f6no, r.l4no)}
    assert sorted(tuple(r) for r in shared_card_groups_job(spark, sf001).collect()) == plain_groups(held)


def test_client_groups_over_many_steps(spark):
    # Made-up card numbers: a chain of 60 clients, a card that 300 clients hold, and lines without a client.
    pairs = [(f"c{i:02d}", f"{1000 + i + k}999990000") for i in range(60) for k in (0, 1)]
    pairs += [(f"m{i}", "5555559990000") for i in range(300)] + [("m7", "5555559990000"), ("alone", "7777779990000")]
    rows = [(client, card, card[:6], card[-4:], True) for client, card in [*pairs, (None, "1000999990000"), ("", "1000999990000")]]
    cards = spark.createDataFrame(rows, "clientUserId string, card_number string, f6no string, l4no string, decrypt_ok boolean")
    assert sorted(tuple(r) for r in C.client_groups(cards).collect()) == plain_groups(set(pairs))


def test_long_file_is_written_by_several_tasks_in_order(spark, scratch):
    lines = spark.range(20_000).selectExpr("IF(id % 50 = 0, 'b.csv', 'a.csv') AS file_name", "CAST(id AS INT) AS line_no",
                                           "CAST(id AS STRING) AS out_line").repartition(4)
    write_lines(C.in_file_order(lines, 6), "out_line", f"{scratch}/out", partition_by=["file_name"])
    parts = sorted(pathlib.Path(f"{scratch}/out/file_name=a.csv").glob("part-*"))
    assert len(parts) >= 5
    assert [int(x) for part in parts for x in part.read_text().split()] == [i for i in range(20_000) if i % 50]
