"""Table contracts and run context.

A contract declares, per source table, its file format, its columns with type,
parse pattern, key flag, personal-data protection, nullability and default,
and which column carries business time and which the change operation. Every
layer derives its schema and its work from the contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from lakeloader.functions.protect import DETERMINISTIC, RANDOMIZED
from lakeloader.functions.timeparse import DEFAULT_TARGET_ZONE, year_month_of

__all__ = ["ColumnSpec", "FileSpec", "TableContract", "RunContext", "DETERMINISTIC", "RANDOMIZED"]


@dataclass(frozen=True)
class ColumnSpec:
    """One source column.

    ``dtype`` is a Spark SQL type name; ``date`` and ``timestamp`` columns are
    parsed from text with ``pattern``. Timestamps stay text in bronze and get a
    wall-clock twin ``<name>_aet`` in silver, converted from ``zone``.
    """

    name: str
    dtype: str = "string"
    key: bool = False
    pii: str | None = None
    pattern: str | None = None
    zone: str = "UTC"
    nullable: bool = True
    default: str | None = None
    ignore: bool = False


@dataclass(frozen=True)
class FileSpec:
    """Reader options of landing files and how their names carry the extract time."""

    extension: str = "csv"
    delimiter: str = ","
    header: bool = True
    quote: str = '"'
    escape: str = "\\"
    multiline: bool = False
    encoding: str | None = None
    name_regex: str = r"_(\d{14})"
    name_pattern: str = "yyyyMMddHHmmss"

    def reader_options(self) -> dict[str, str]:
        opts = {
            "sep": self.delimiter,
            "header": str(self.header).lower(),
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": str(self.multiline).lower(),
            "ignoreTrailingWhiteSpace": "true",
            "mode": "PERMISSIVE",
        }
        if self.encoding and self.encoding.upper() != "AUTO":
            opts["encoding"] = self.encoding
        return opts


@dataclass(frozen=True)
class TableContract:
    """Declared shape of one source table and its loading rules."""

    name: str
    columns: tuple[ColumnSpec, ...]
    file: FileSpec = field(default_factory=FileSpec)
    operation: str | None = None
    history_time: str | None = None
    tiebreak: tuple[str, ...] = ()
    source_app: str = "unknown"
    target_zone: str = DEFAULT_TARGET_ZONE

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.key]

    @property
    def kept(self) -> list[str]:
        """Columns kept past bronze: not ignored, or keys."""
        return [c.name for c in self.columns if not c.ignore or c.key]

    @property
    def pii(self) -> dict[str, str]:
        return {c.name: c.pii for c in self.columns if c.pii}

    @property
    def payload(self) -> list[str]:
        """Change-tracked columns: kept non-keys less the operation, business-time
        and tie-break columns."""
        skip = set(self.keys) | {self.operation, self.history_time, *self.tiebreak}
        return [n for n in self.kept if n not in skip]

    @property
    def timestamps(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype == "timestamp"]


@dataclass(frozen=True)
class RunContext:
    """Values of one load run: id, start instant and the source system's name."""

    run_id: str
    started_at: datetime
    source_app: str = "unknown"

    @property
    def start_utc(self) -> datetime:
        s = self.started_at
        return s if s.tzinfo else s.replace(tzinfo=timezone.utc)

    @property
    def year_month(self) -> int:
        return year_month_of(self.start_utc)
