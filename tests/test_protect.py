"""Encryption, decrypting views and row-level security."""

from lakeloader.functions.protect import (
    DETERMINISTIC,
    RANDOMIZED,
    KeyRing,
    Principal,
    classified_view,
    decrypt,
    decrypt_view,
    encrypt,
    publish_views,
    row_filter,
    transform_encrypted,
)
from pyspark.sql import functions as F

# Made-up key for the tests only.
KEY = bytes(range(32))


def test_round_trip_and_determinism(spark):
    df = spark.createDataFrame([("Ann",), ("Ann",), (None,), ("Ñoño, \"x\"",)], "name string")
    enc = df.select("name", encrypt("name", KEY, DETERMINISTIC).alias("det"), encrypt("name", KEY, RANDOMIZED).alias("rnd"))
    rows = enc.select("name", "det", "rnd", decrypt("det", KEY, DETERMINISTIC).alias("d1"),
                      decrypt("rnd", KEY, RANDOMIZED).alias("d2")).collect()
    assert all(r.d1 == r.name and r.d2 == r.name for r in rows)
    anns = [r for r in rows if r.name == "Ann"]
    assert anns[0].det == anns[1].det and anns[0].rnd != anns[1].rnd
    assert rows[2].det is None and rows[2].rnd is None


def test_views_show_plaintext_only_to_the_group(spark):
    df = spark.createDataFrame([("Ann", "01/02/1985")], "name string, born string")
    kinds = {"name": DETERMINISTIC, "born": RANDOMIZED}
    stored = df.select(*[encrypt(c, KEY, k).alias(c) for c, k in kinds.items()])
    typed = {"born": lambda c: F.try_to_date(c, "dd/MM/yyyy")}
    inside = decrypt_view(stored, kinds, KEY, Principal("a", frozenset({"pii-privileged"})), typed=typed).first()
    outside = decrypt_view(stored, kinds, KEY, Principal("b"), typed=typed).first()
    assert inside.name_decrypt == "Ann" and str(inside.born_decrypt) == "1985-02-01"
    assert outside.name_decrypt is None and outside.born_decrypt is None
    keys = KeyRing({"retail": KEY})
    unit = classified_view(stored.select(encrypt(F.lit("Ann"), KEY, DETERMINISTIC).alias("name")),
                           {"name": DETERMINISTIC}, keys, Principal("c", frozenset({"role-retail-classified"})), "retail")
    assert unit.first().name_pii == "Ann"
    names = publish_views(spark, stored, "people", kinds, KEY, Principal("a", frozenset({"pii-privileged"})))
    assert spark.table(names[1]).first().name_decrypt == "Ann"


def test_transform_encrypted_keeps_ciphertext_joinable(spark):
    df = spark.createDataFrame([(" ann ",)], "name string").select(encrypt("name", KEY, DETERMINISTIC).alias("name"))
    out = df.select(transform_encrypted("name", KEY, DETERMINISTIC, F.trim).alias("name"))
    assert out.select(decrypt("name", KEY, DETERMINISTIC)).first()[0] == "ann"
    same = spark.createDataFrame([("ann",)], "name string").select(encrypt("name", KEY, DETERMINISTIC).alias("name"))
    assert out.first().name == same.first().name


def test_row_security_walkthrough(spark):
    # The six-order walk-through of the row-security policy.
    sales = spark.createDataFrame(
        [(1, "Sales1", "Valve", 5), (2, "Sales1", "Wheel", 2), (3, "Sales1", "Valve", 4),
         (4, "Sales2", "Bracket", 2), (5, "Sales2", "Wheel", 5), (6, "Sales2", "Seat", 5)],
        "OrderID int, SalesRep string, Product string, Qty int",
    )

    def seen(reader, enabled=True):
        return sorted(r.OrderID for r in row_filter(sales, "SalesRep", reader, enabled=enabled).collect())

    assert seen("Sales1") == [1, 2, 3]
    assert seen("Sales2") == [4, 5, 6]
    assert seen("Manager") == [1, 2, 3, 4, 5, 6]
    assert seen("Someone") == []
    assert seen("Sales1", enabled=False) == [1, 2, 3, 4, 5, 6]
