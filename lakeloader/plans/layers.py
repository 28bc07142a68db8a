"""Contract-driven layer steps for any table: landing files to bronze, and
bronze to staged silver rows.

The dataset jobs in this package specialise these steps; a new source only
needs a :class:`~lakeloader.contract.TableContract`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.contract import RunContext, TableContract
from lakeloader.functions.hashing import key_hash, row_hash
from lakeloader.functions.protect import KeyRing, decrypt, encrypt
from lakeloader.functions.timeparse import END_OF_TIME, utc_wall, wall_literal
from lakeloader.operators.conform import (
    drop_ignored,
    fill_defaults,
    is_delete,
    localize,
    record_type,
    with_lineage,
)
from lakeloader.operators.history import latest_per_state
from lakeloader.sources.delimited import cast_to_contract, read_delimited, read_structured

DELIMITED = ("csv", "txt", "tsv")


def bronze_from_files(
    spark: SparkSession, path: str, contract: TableContract, run: RunContext, keys: KeyRing
) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, quarantined records) of the landing files under ``path``.

    Delimited files are read by position as text with the contract's options;
    other formats with their own schema. Columns are typed by the contract
    (dates by pattern, timestamps kept as text), lineage is added from the file
    name and run, and personal columns are encrypted."""
    if contract.file.extension.lower() in DELIMITED:
        good, bad = read_delimited(spark, path, contract)
    else:
        good, bad = read_structured(spark, path, contract)
    typed = with_lineage(cast_to_contract(good, contract), contract, run)
    key = keys.key("default")
    return typed.withColumns({c: encrypt(c, key, kind) for c, kind in contract.pii.items()}), bad


def silver_stage(
    bronze: DataFrame,
    contract: TableContract,
    run: RunContext,
    keys: KeyRing,
    *,
    dedupe: bool = True,
) -> DataFrame:
    """Stage bronze rows for a history load.

    Personal columns are decrypted, defaults filled and timestamps localized
    (``<col>_aet``) on plaintext, then hashed and encrypted again, so a new
    random ciphertext of unchanged data is never seen as a change. Effective
    time is the localized business-time column, else the file's time."""
    key = keys.key("default")
    d = bronze.withColumns({c: decrypt(c, key, kind) for c, kind in contract.pii.items()})
    d = drop_ignored(fill_defaults(d, contract), contract)
    d = localize(d, contract)
    eff = F.col(f"{contract.history_time}_aet") if contract.history_time else utc_wall("source_timestamp")
    op = contract.operation
    d = d.withColumns(
        {
            "effective_dttm": eff,
            "record_type": record_type(op) if op else F.lit("I"),
            "is_delete": is_delete(op) if op else F.lit(False),
            "pk_hash": key_hash(contract.keys),
            "row_hash": row_hash(contract.payload),
            "source_app_name": F.lit(contract.source_app),
            "expiry_dttm": wall_literal(END_OF_TIME),
            "is_current": F.lit(True),
            "year_month": F.lit(run.year_month),
        }
    )
    d = d.withColumns({c: encrypt(c, key, kind) for c, kind in contract.pii.items()})
    if dedupe:
        d = latest_per_state(d, contract.keys, ["row_hash", "is_delete"], ["effective_dttm", *contract.tiebreak])
    return d


def read_key_extract(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """A source's list of live keys, read with the table contract's reader
    options; keys are typed by the contract and each row keeps its file name."""
    keys = TableContract(
        name=f"{contract.name}_keys",
        columns=tuple(c for c in contract.columns if c.key),
        file=contract.file,
    )
    if contract.file.extension.lower() in DELIMITED:
        good, _ = read_delimited(spark, path, keys)
    else:
        good, _ = read_structured(spark, path, keys)
    return cast_to_contract(good, keys).select("file_name", *keys.names)
