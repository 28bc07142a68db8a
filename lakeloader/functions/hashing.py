"""Key and row digests.

A digest is SHA-256 over the ordered values written as text and joined by a
separator. NULL and empty text hash alike, so a column that changes from NULL
to '' is not a change. The separator and the escape character are escaped
inside values, so ('a|', 'b') and ('a', '|b') differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    text = F.coalesce(col.cast("string"), F.lit(""))
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))


def digest(cols: Sequence[str | Column]) -> Column:
    """Binary SHA-256 of the ordered values of ``cols``."""
    if not cols:
        raise ValueError("a digest needs at least one column")
    return F.unhex(F.sha2(F.concat_ws(SEPARATOR, *[_as_text(c) for c in cols]), 256))


def key_hash(cols: Sequence[str | Column]) -> Column:
    """``Pk_Hash``: digest of the natural-key columns, in contract order."""
    return digest(cols)


def row_hash(cols: Sequence[str | Column]) -> Column:
    """``Row_Hash``: digest of the change-tracked columns, in contract order."""
    return digest(cols)


def integration_keys(df, keys: dict[str, list[str]]):
    """Add named digests; each equals the ``Pk_Hash`` of a table keyed on the same values."""
    return df.withColumns({name: key_hash(cols) for name, cols in keys.items()})
