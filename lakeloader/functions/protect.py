"""Column protection: encryption of personal data, decrypting views and row filters.

Deterministic encryption (AES/ECB) maps equal text to equal ciphertext, so the
column stays joinable; randomized encryption (AES/GCM) gives a new ciphertext on
every row. Keys are passed in by the caller (a ``KeyRing``); this module never
stores them. Views built here are session views over DataFrames, never stored
catalog views, so a key never lands in a persisted view definition.

Protection shapes what a query returns; it is not access control against
someone who holds both the files and the key.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DETERMINISTIC = "DET"
RANDOMIZED = "NDET"
PRIVILEGED_GROUP = "pii-privileged"


@dataclass(frozen=True)
class Principal:
    """A reader: user name and group memberships."""

    user: str
    groups: frozenset[str] = field(default_factory=frozenset)

    def is_member(self, group: str) -> bool:
        return group in self.groups


def session_principal(spark: SparkSession, groups: Iterable[str] = ()) -> Principal:
    """The session user as a principal."""
    user = spark.sql("SELECT current_user() AS u").first()["u"]
    return Principal(user, frozenset(groups))


class KeyRing:
    """AES keys by name (``default`` or a business unit).

    Keys are hex text in ``spark.lakeloader.key.<name>`` or in the environment
    variable ``LAKELOADER_KEY_<NAME>`` of the process that starts the job. A
    missing key is an error: a key made up on the spot could never decrypt the
    table again, nor join it to another one.
    """

    def __init__(self, keys: dict[str, bytes] | None = None):
        self._keys = dict(keys or {})

    @classmethod
    def from_conf(cls, spark: SparkSession, names: Sequence[str] = ("default",)) -> "KeyRing":
        keys = {}
        for name in names:
            hexkey = spark.conf.get(f"spark.lakeloader.key.{name}", None)
            hexkey = hexkey or os.environ.get(f"LAKELOADER_KEY_{name.upper()}")
            if hexkey:
                keys[name] = bytes.fromhex(hexkey)
        return cls(keys)

    def key(self, name: str = "default") -> bytes:
        if name not in self._keys:
            raise KeyError(f"no key {name!r}: set spark.lakeloader.key.{name} or LAKELOADER_KEY_{name.upper()}")
        return self._keys[name]


def _key_col(key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return F.lit(bytearray(key))


def encrypt(col: str | Column, key: bytes, kind: str) -> Column:
    """Encrypt the text form of a column; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if kind == RANDOMIZED:
        return F.aes_encrypt(text, _key_col(key), F.lit("GCM"), F.lit("DEFAULT"))
    return F.aes_encrypt(text, _key_col(key), F.lit("ECB"), F.lit("PKCS"))


def decrypt(col: str | Column, key: bytes, kind: str) -> Column:
    """Plaintext of a column encrypted by :func:`encrypt`, as text."""
    c = F.col(col) if isinstance(col, str) else col
    mode = "GCM" if kind == RANDOMIZED else "ECB"
    padding = "DEFAULT" if kind == RANDOMIZED else "PKCS"
    return F.try_aes_decrypt(c, _key_col(key), F.lit(mode), F.lit(padding)).cast("string")


def encrypt_columns(df: DataFrame, kinds: dict[str, str], key: bytes) -> DataFrame:
    """Replace each named column by its ciphertext (``kinds``: column -> DET/NDET)."""
    return df.withColumns({c: encrypt(c, key, k) for c, k in kinds.items()})


def decrypt_columns(df: DataFrame, kinds: dict[str, str], key: bytes) -> DataFrame:
    """Replace each named ciphertext column by its plaintext."""
    return df.withColumns({c: decrypt(c, key, k) for c, k in kinds.items()})


def decrypt_view(
    df: DataFrame,
    kinds: dict[str, str],
    key: bytes,
    reader: Principal,
    *,
    group: str = PRIVILEGED_GROUP,
    suffix: str = "_decrypt",
    typed: dict[str, "callable"] | None = None,
) -> DataFrame:
    """Keep the ciphertext and add ``<col><suffix>`` plaintext twins.

    Twins are NULL unless ``reader`` belongs to ``group``. ``typed`` maps a
    column to a function turning its plaintext into the column's type (for
    example a date read with its pattern).
    """
    allowed = reader.is_member(group)
    typed = typed or {}
    twins = {}
    for c, kind in kinds.items():
        if allowed:
            plain = decrypt(c, key, kind)
            conv = typed.get(c)
            twins[c + suffix] = conv(plain) if conv else plain
        else:
            conv = typed.get(c)
            twins[c + suffix] = conv(F.lit(None).cast("string")) if conv else F.lit(None).cast("string")
    return df.withColumns(twins)


def classified_view(
    df: DataFrame, kinds: dict[str, str], keys: KeyRing, reader: Principal, unit: str
) -> DataFrame:
    """Gold form of :func:`decrypt_view`: ``<col>_pii`` for role ``role-<unit>-classified``,
    decrypted with the unit's own key."""
    return decrypt_view(
        df, kinds, keys.key(unit), reader, group=f"role-{unit}-classified", suffix="_pii"
    )


def row_filter(
    df: DataFrame,
    owner_col: str,
    reader: str | Column | None = None,
    *,
    admins: Sequence[str] = ("Manager",),
    enabled: bool = True,
) -> DataFrame:
    """Row-level security: a reader sees rows whose owner equals their name, an
    admin sees all rows, and with the policy switched off everyone sees all.

    The reader defaults to the session user (``current_user()``)."""
    if not enabled:
        return df
    who = F.current_user() if reader is None else (F.lit(reader) if isinstance(reader, str) else reader)
    return df.filter((F.col(owner_col) == who) | who.isin(list(admins)))


def transform_encrypted(col: str, key: bytes, kind: str, fn) -> Column:
    """Decrypt a protected column, apply ``fn`` to the plaintext, encrypt again."""
    return encrypt(fn(decrypt(col, key, kind)), key, kind)


def publish_views(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    kinds: dict[str, str],
    key: bytes,
    reader: Principal,
    typed: dict | None = None,
) -> tuple[str, str]:
    """Publish a pass-through view ``<name>`` and a decrypting view
    ``<name>_decrypted`` for ``reader`` as session views."""
    df.createOrReplaceTempView(name)
    decrypt_view(df, kinds, key, reader, typed=typed).createOrReplaceTempView(f"{name}_decrypted")
    return name, f"{name}_decrypted"
