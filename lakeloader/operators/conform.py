"""Conforming operators: operation codes, defaults, localization, lineage and guards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.contract import RunContext, TableContract
from lakeloader.functions.timeparse import file_time, parse_wall, shift_zone, utc_date


def operation_letter(op: str | Column) -> Column:
    """Upper-cased first character of an operation code; NULL when there is none."""
    c = F.col(op) if isinstance(op, str) else op
    return F.upper(F.substring(c, 1, 1))


def record_type(op: str | Column, default: str | None = None) -> Column:
    """Record type from the operation: its first letter, or ``default`` without one."""
    letter = operation_letter(op)
    return F.coalesce(letter, F.lit(default)) if default is not None else letter


def is_delete(op: str | Column) -> Column:
    """True when the operation's first letter is D."""
    return F.coalesce(operation_letter(op) == "D", F.lit(False))


def payload_text(cols: Sequence[str]) -> list[Column]:
    """Payload values as text, NULL read as empty, for hashing and comparison."""
    return [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]


def fill_defaults(df: DataFrame, contract: TableContract) -> DataFrame:
    """Fill NULLs of non-nullable columns that declare a default, typed as the column."""
    fills = {
        c.name: F.coalesce(F.col(c.name), F.lit(c.default).cast(c.dtype))
        for c in contract.columns
        if not c.nullable and c.default is not None and c.name in df.columns
    }
    return df.withColumns(fills) if fills else df


def drop_ignored(df: DataFrame, contract: TableContract) -> DataFrame:
    """Drop contract columns flagged ignored, unless they are keys."""
    gone = [c.name for c in contract.columns if c.ignore and not c.key and c.name in df.columns]
    return df.drop(*gone)


def localize(df: DataFrame, contract: TableContract, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``<col>_aet``: the column's text parsed with its pattern and shown as
    wall time of the contract's target zone; NULL when it does not parse."""
    cols = list(cols) if cols is not None else contract.timestamps
    add = {}
    for name in cols:
        spec = contract.column(name)
        wall = parse_wall(name, spec.pattern or "yyyy-MM-dd HH:mm:ss")
        add[f"{name}_aet"] = shift_zone(wall, spec.zone, contract.target_zone)
    return df.withColumns(add)


def with_lineage(df: DataFrame, contract: TableContract, run: RunContext, file_col: str = "file_name") -> DataFrame:
    """Bronze lineage: file name, extract time and date from the name, run start
    and ingestion month."""
    ts = file_time(file_col, contract.file.name_regex, contract.file.name_pattern)
    return df.withColumns(
        {
            "source_file_name": F.col(file_col),
            "source_timestamp": ts,
            "source_date": utc_date(ts),
            "process_start_timestamp": F.lit(run.start_utc).cast("timestamp"),
            "year_month": F.lit(run.year_month),
        }
    )


def require_not_null(df: DataFrame, cols: Sequence[str], table: str = "table") -> DataFrame:
    """Fail the write when a listed column is NULL (Parquet does not enforce NOT NULL)."""
    guards = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in non-nullable column {table}.{c}"))).otherwise(
            F.col(c)
        )
        for c in cols
    }
    return df.withColumns(guards)


def null_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the count of NULLs per listed column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def as_run_time(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def select_latest_batch(bronze: DataFrame, month_col: str = "year_month", run_col: str = "process_start_timestamp") -> DataFrame:
    """Rows of the latest run in the latest ingestion month (truncate loads).
    Both predicates are stated so the month prunes partitions."""
    month = bronze.select(F.max(month_col)).scalar()
    last = bronze.filter(F.col(month_col) == month).select(F.max(run_col)).scalar()
    return bronze.filter((F.col(month_col) == month) & (F.col(run_col) == last))


def select_snapshot(bronze: DataFrame, ts: datetime, ts_col: str = "source_timestamp") -> DataFrame:
    """Rows of one extract (full-snapshot loads)."""
    return bronze.filter(F.col(ts_col) == F.lit(ts).cast("timestamp"))


def select_incremental(bronze: DataFrame, since: datetime, month_col: str = "year_month",
                       run_col: str = "process_start_timestamp") -> DataFrame:
    """Rows ingested strictly after the previous run; the month predicate lets
    partitions before that run's month be skipped."""
    from lakeloader.functions.timeparse import year_month_of

    return bronze.filter((F.col(month_col) >= F.lit(year_month_of(since))) & (F.col(run_col) > F.lit(since).cast("timestamp")))


def split_refresh(staged: DataFrame, op_col: str = "op") -> tuple[DataFrame, DataFrame]:
    """(ordinary rows, refresh rows): refresh rows have the operation exactly R.
    Split before deduplication so a refresh row never competes with a change."""
    is_refresh = F.col(op_col).eqNullSafe(F.lit("R"))
    return staged.filter(~is_refresh), staged.filter(is_refresh)
