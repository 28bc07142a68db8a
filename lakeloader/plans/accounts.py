"""Account system: weekly full snapshots landed as delimited files.

Each landing file is a full snapshot of one shard; key extracts list every id
alive at the source. These jobs parse the landed lines (``account_lines``:
file name, delivery time, line number, raw text), quarantine malformed lines,
load bronze, detect hard deletes from key extracts and build type-2 history
from the snapshots.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.contract import DETERMINISTIC, RANDOMIZED, ColumnSpec, FileSpec, RunContext, TableContract
from lakeloader.functions.hashing import key_hash, row_hash
from lakeloader.functions.protect import KeyRing, encrypt
from lakeloader.functions.timeparse import (
    wall_literal,
    END_OF_TIME,
    file_time,
    instant_text,
    parse_wall,
    shift_zone,
    utc_date,
    utc_wall,
)
from lakeloader.operators.conform import record_type
from lakeloader.operators.history import FIRST_IS_INSERT, HistorySpec, close_intervals, latest_per_state
from lakeloader.plans.members import latest_deliveries
from lakeloader.sources.delimited import cast_to_contract, field_count, parse_lines

ACCOUNT = TableContract(
    name="account",
    columns=(
        ColumnSpec("id", "bigint", key=True, nullable=False),
        ColumnSpec("name", pii=DETERMINISTIC),
        ColumnSpec("born", "date", pattern="dd/MM/yyyy", pii=RANDOMIZED),
        ColumnSpec("balance", "decimal(12,2)", nullable=False, default="0.00"),
        ColumnSpec("changed", "timestamp", pattern="yyyy-MM-dd HH:mm:ss", zone="UTC"),
        ColumnSpec("note", ignore=True),
        ColumnSpec("operation"),
    ),
    file=FileSpec(extension="csv", delimiter=",", header=True, quote='"', escape="\\"),
    operation="operation",
    history_time="changed",
    source_app="account",
)

RUN = RunContext("account-load", datetime(2024, 7, 5, tzinfo=timezone.utc), "account")
STAGE_SNAPSHOT = datetime(2024, 3, 1, 9, 30, tzinfo=timezone.utc)
SNAPSHOT_SPEC = HistorySpec(key=("id",), tiebreak=(), state=("row_hash", "is_delete"), split=None)

BRONZE_COLUMNS = [
    "id", "balance", "changed", "note", "operation", "source_file_name", "source_timestamp", "source_date",
    "year_month",
]
HISTORY_COLUMNS = [
    "id", "effective_dttm", "expiry_dttm", "record_type", "is_current", "balance", "changed",
    "source_file_name", "year_month",
]


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/account_lines.parquet")


def parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows typed by the contract, quarantined lines) of every delivery."""
    good, bad = parse_lines(lines, ACCOUNT)
    return cast_to_contract(good, ACCOUNT), bad


def quarantined_account_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed data lines of every delivery, with how many fields they gave."""
    _, bad = parsed_lines(read_lines(spark, source_dir))
    return bad.select("file_name", "landed_at", "line_no", "line", "fields")


def bronze_rows(lines: DataFrame, run: RunContext = RUN) -> DataFrame:
    """Well-formed rows of the latest delivery of each file, with lineage;
    personal columns still in plaintext."""
    good, _ = parsed_lines(latest_deliveries(lines))
    ts = file_time("file_name", ACCOUNT.file.name_regex, ACCOUNT.file.name_pattern)
    return good.withColumns(
        {
            "source_file_name": F.col("file_name"),
            "source_timestamp": ts,
            "source_date": utc_date(ts),
            "process_start_timestamp": F.lit(run.start_utc).cast("timestamp"),
            "year_month": F.lit(run.year_month),
        }
    )


def protect_bronze(df: DataFrame, keys: KeyRing) -> DataFrame:
    key = keys.key("default")
    return df.withColumns({c: encrypt(c, key, kind) for c, kind in ACCOUNT.pii.items()})


def bronze_load_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze account table: one row per data line of the latest delivery of
    each file, typed, name and birth date encrypted."""
    bronze = protect_bronze(bronze_rows(read_lines(spark, source_dir)), KeyRing.from_conf(spark))
    return bronze.select(*BRONZE_COLUMNS)


def ingest_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: lines, data lines, quarantined lines and rows kept."""
    lines = read_lines(spark, source_dir)
    spec = ACCOUNT.file
    data = F.col("line_no") != 1
    bad = data & (field_count("line", spec) != len(ACCOUNT.columns))
    per = lines.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(bad).alias("quarantined"),
    )
    w = Window.partitionBy("file_name")
    latest = F.col("landed_at") == F.max("landed_at").over(w)
    return per.select(
        "file_name",
        "landed_at",
        "lines",
        "data_lines",
        "quarantined",
        F.when(latest, F.col("data_lines") - F.col("quarantined")).otherwise(F.lit(0)).cast("bigint").alias("kept"),
        file_time("file_name", spec.name_regex, spec.name_pattern).alias("source_timestamp"),
    )


def shard_of(file_name: str | F.Column) -> F.Column:
    """The shard in a file name, between its first two underscores; '' where only a time follows."""
    return F.regexp_extract(file_name, r"^[^_]*_(?!\d{14}(?:\D|$))([^_]*)_", 1)


def extract_keys(keys: DataFrame) -> DataFrame:
    """Ids of each key extract (trimmed, as bigint, repeats once) with the
    extract's time from its name."""
    ids = keys.select("file_name", "landed_at", F.trim("id").try_cast("bigint").alias("id")).filter(
        F.col("id").isNotNull()
    )
    return ids.distinct()


def hard_deletes(bronze: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete rows for ids live in their shard's latest snapshot not after an
    extract's time but absent from that extract."""
    extracts = keys.select("file_name", "landed_at").distinct().withColumn(
        "_t", file_time("file_name", ACCOUNT.file.name_regex, ACCOUNT.file.name_pattern)
    )
    snaps = bronze.filter(F.col("source_timestamp").isNotNull()).select(
        F.col("source_file_name").alias("_snap"), F.col("source_timestamp").alias("_t")
    ).distinct()
    timeline = snaps.select("_t", F.lit(0).alias("_kind"), "_snap", F.lit(None).cast("string").alias("file_name"),
                            F.lit(None).cast("timestamp").alias("landed_at")).unionByName(
        extracts.select("_t", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_snap"), "file_name", "landed_at")
    )
    timeline = timeline.withColumn("_shard", shard_of(F.coalesce("_snap", "file_name")))
    w = Window.partitionBy("_shard").orderBy("_t", "_kind", "_snap").rowsBetween(Window.unboundedPreceding, 0)
    paired = timeline.withColumn("_live", F.last("_snap", ignorenulls=True).over(w)).filter(
        (F.col("_kind") == 1) & F.col("_live").isNotNull()
    )
    live = bronze.filter(F.col("id").isNotNull()).select(F.col("source_file_name").alias("_live"), "id").distinct()
    cand = live.join(paired.select("_live", "file_name", "landed_at", "_t"), "_live")
    gone = cand.join(extract_keys(keys).select("file_name", "id"), ["file_name", "id"], "left_anti")
    return gone.select(
        "id",
        F.lit("D").alias("operation"),
        instant_text("landed_at").alias("changed"),
        F.col("file_name").alias("source_file_name"),
        F.col("_t").alias("source_timestamp"),
        F.date_format(utc_wall("landed_at"), "yyyyMM").cast("int").alias("year_month"),
    )


def bronze_hard_deletes_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = bronze_rows(read_lines(spark, source_dir))
    keys = spark.read.parquet(f"{source_dir}/account_keys.parquet")
    return hard_deletes(bronze, keys)


# ---------------------------------------------------------------- silver

def snapshot_rows(bronze: DataFrame) -> DataFrame:
    """One row per id and snapshot (source_timestamp): the smallest
    (changed, balance) when an id repeats, payload text hashed."""
    d = bronze.filter(F.col("id").isNotNull() & F.col("source_timestamp").isNotNull())
    d = d.withColumn("balance", F.coalesce("balance", F.lit("0.00").cast("decimal(12,2)")))
    d = d.withColumn("row_hash", row_hash(["name", "born", "balance", "changed"]))
    row = F.struct(*[F.col(c) for c in d.columns])
    best = F.min_by(row, F.struct("changed", "balance"))
    return d.groupBy("id", "source_timestamp").agg(best.alias("_r")).select("_r.*")


def snapshot_index(rows: DataFrame) -> DataFrame:
    """Snapshots in time order: (source_timestamp, k). One row per snapshot."""
    snaps = rows.select("source_timestamp").distinct()
    return snaps.withColumn("k", F.row_number().over(Window.orderBy("source_timestamp")))


def snapshot_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot: ids, new, re-inserted, changed, unchanged and deleted ids
    against the snapshot before."""
    rows = snapshot_rows(bronze_rows(read_lines(spark, source_dir)))
    idx = snapshot_index(rows)
    r = rows.join(idx, "source_timestamp").select("id", "k", "row_hash")
    w = Window.partitionBy("id").orderBy("k")
    r = r.withColumns(
        {"_pk": F.lag("k").over(w), "_ph": F.lag("row_hash").over(w), "_nk": F.lead("k").over(w)}
    )
    last_k = idx.select(F.max("k")).scalar()
    present = r.groupBy("k").agg(
        F.count("*").alias("ids"),
        F.count_if(F.col("_pk").isNull()).alias("new_ids"),
        F.count_if(F.col("_pk") < F.col("k") - 1).alias("reinserted_ids"),
        F.count_if((F.col("_pk") == F.col("k") - 1) & (F.col("_ph") != F.col("row_hash"))).alias("changed_ids"),
        F.count_if((F.col("_pk") == F.col("k") - 1) & (F.col("_ph") == F.col("row_hash"))).alias("unchanged_ids"),
    )
    gone = (
        r.filter((F.col("_nk").isNull() | (F.col("_nk") > F.col("k") + 1)) & (F.col("k") < last_k))
        .groupBy((F.col("k") + 1).alias("k"))
        .agg(F.count("*").alias("deleted_ids"))
    )
    out = idx.join(present, "k", "left").join(gone, "k", "left")
    cols = ["ids", "new_ids", "reinserted_ids", "changed_ids", "unchanged_ids", "deleted_ids"]
    return out.select(
        utc_wall("source_timestamp").alias("snapshot_time"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
    )


def snapshot_history(rows: DataFrame, run: RunContext = RUN) -> DataFrame:
    """Type-2 history from full snapshots applied in time order. A version
    starts where an id's state differs from the previous snapshot; absence is
    a delete carrying the payload and file of the version before it."""
    idx = snapshot_index(rows)
    r = rows.join(idx, "source_timestamp")
    w = Window.partitionBy("id").orderBy("k")
    r = r.withColumns({"_pk": F.lag("k").over(w), "_ph": F.lag("row_hash").over(w), "_nk": F.lead("k").over(w)})
    r = r.withColumn(
        "_start", F.col("_pk").isNull() | (F.col("_pk") < F.col("k") - 1) | (F.col("_ph") != F.col("row_hash"))
    )
    # The file of the version a row belongs to: that of the latest start so far.
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_vfile", F.last(F.when(F.col("_start"), F.col("source_file_name")), ignorenulls=True).over(upto))
    last_k = idx.select(F.max("k")).scalar()
    starts = r.filter(F.col("_start")).withColumn("is_delete", F.lit(False))
    ends = (
        r.filter((F.col("_nk").isNull() | (F.col("_nk") > F.col("k") + 1)) & (F.col("k") < last_k))
        .withColumns({"k": F.col("k") + 1, "source_file_name": F.col("_vfile")})
        .drop("source_timestamp")
        .join(idx, "k")
        .withColumn("is_delete", F.lit(True))
    )
    versions = starts.unionByName(ends).drop("_pk", "_ph", "_nk", "k", "_start", "_vfile")
    versions = versions.withColumns(
        {"effective_dttm": utc_wall("source_timestamp"), "year_month": F.lit(run.year_month)}
    )
    return close_intervals(versions, SNAPSHOT_SPEC, FIRST_IS_INSERT)


_STEPS = """array<struct<t: timestamp, live: boolean, row: struct<
    row_hash: binary, balance: decimal(12,2), changed: string, source_file_name: string, shard: string>>>"""


def history_with_extracts(rows: DataFrame, keys: DataFrame, run: RunContext = RUN) -> DataFrame:
    """Type-2 history from full snapshots and key extracts taken in time order.

    An extract deletes the live ids that it lacks and whose version in force
    comes from a file of its shard; it never adds or revives one. At equal
    times the snapshot comes first and only the state after all of them counts.
    A delete carries the payload and file of the version before it.

    Each id folds over the list of snapshots and extracts, one entry per file;
    what it holds is bounded by their number, not by the rows."""
    extracts = keys.select("file_name").distinct().select(
        file_time("file_name", ACCOUNT.file.name_regex, ACCOUNT.file.name_pattern).alias("t"), F.lit(1).alias("kind"),
        F.col("file_name").alias("name"), shard_of("file_name").alias("shard"),
    ).filter(F.col("t").isNotNull())
    snaps = rows.select(F.col("source_timestamp").alias("t")).distinct().selectExpr("t", "0 as kind", "'' as name", "'' as shard")
    events = snaps.unionByName(extracts).agg(F.array_sort(F.collect_list(F.struct("t", "kind", "name", "shard")))).scalar()

    row = F.struct("row_hash", "balance", "changed", "source_file_name", shard_of("source_file_name").alias("shard"))
    ids = rows.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("source_timestamp", row))).alias("held"))
    listed = extract_keys(keys).groupBy("id").agg(F.collect_set("file_name").alias("listed"))
    ids = ids.join(listed, "id", "left").withColumns({"listed": F.coalesce("listed", F.array().cast("array<string>")), "events": events})
    # The state after each event; the first one stands before all of them.
    ids = ids.withColumn("steps", F.expr(f"""
        aggregate(events, cast(array(named_struct('t', null, 'live', false, 'row', null)) as {_STEPS}), (steps, e) ->
            cast(concat(steps, transform(slice(steps, -1, 1), s -> named_struct(
                't', e.t,
                'live', if(e.kind = 0, try_element_at(held, e.t) is not null,
                           s.live and (s.row.shard != e.shard or array_contains(listed, e.name))),
                'row', if(e.kind = 0 and try_element_at(held, e.t) is not null
                              and not (s.live and s.row.row_hash = try_element_at(held, e.t).row_hash),
                          try_element_at(held, e.t), s.row)))) as {_STEPS}))"""))
    ids = ids.withColumn("steps", F.expr("filter(steps, (s, i) -> i = 0 or not (get(steps, i + 1).t <=> s.t))"))
    ids = ids.withColumn("steps", F.expr("""
        filter(steps, (s, i) -> i > 0 and (s.live != get(steps, i - 1).live
                                           or s.live and s.row.row_hash != get(steps, i - 1).row.row_hash))"""))
    versions = ids.select("id", F.inline(F.expr("""
        transform(steps, (s, i) -> struct(s.t as t, s.live as live, if(s.live, s.row, get(steps, i - 1).row) as row))""")))
    versions = versions.select(
        "id", "row.*", (~F.col("live")).alias("is_delete"), utc_wall("t").alias("effective_dttm"), F.lit(run.year_month).alias("year_month"))
    return close_intervals(versions.drop("shard"), SNAPSHOT_SPEC, FIRST_IS_INSERT)


def hard_deletes_in_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account history from snapshots and both kinds of key extracts."""
    rows = snapshot_rows(bronze_rows(read_lines(spark, source_dir)))
    keys = [spark.read.parquet(f"{source_dir}/{name}.parquet").select("file_name", "landed_at", "id") for name in ("account_keys", "account_spot_keys")]
    return history_with_extracts(rows, keys[0].unionByName(keys[1])).select(*HISTORY_COLUMNS)


def silver_full_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = snapshot_rows(bronze_rows(read_lines(spark, source_dir)))
    return snapshot_history(rows).select(*HISTORY_COLUMNS)


_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("_t", T.LongType()),
        T.StructField("is_delete", T.BooleanType()),
        T.StructField("row_hash", T.BinaryType()),
        T.StructField("balance", T.DecimalType(12, 2)),
        T.StructField("changed", T.StringType()),
        T.StructField("source_file_name", T.StringType()),
    ]
)


def _fold_snapshots(order: list):
    """Per-id fold of snapshots applied in landing order. ``order`` lists the
    snapshot times in that order (one entry per snapshot file)."""

    schema, names = _arrow_schema(), list(_FOLD_SCHEMA.names)

    def run(batches):
        cur, seen = None, {}

        def flush(idv, present):
            versions: list = []
            for t in order:
                holding = None
                for v in versions:
                    if v[0] <= t and (holding is None or v[0] > holding[0]):
                        holding = v
                if t in present:
                    h, bal, chg, f = present[t]
                    prop = (t, False, h, bal, chg, f)
                elif holding is not None and not holding[1]:
                    prop = (t, True, holding[2], holding[3], holding[4], holding[5])
                else:
                    continue
                if holding is not None and holding[1] == prop[1] and holding[2] == prop[2]:
                    continue
                versions = [v for v in versions if v[0] != t] + [prop]
            return [(idv, *v) for v in versions]

        out: list = []
        for rb in batches:
            cols = {n: rb.column(n).to_pylist() for n in ("id", "_t", "row_hash", "balance", "changed", "source_file_name")}
            for i in range(rb.num_rows):
                idv = cols["id"][i]
                if idv != cur:
                    if cur is not None:
                        out.extend(flush(cur, seen))
                    cur, seen = idv, {}
                seen[cols["_t"][i]] = (
                    cols["row_hash"][i], cols["balance"][i], cols["changed"][i], cols["source_file_name"][i]
                )
            if len(out) >= 8192:
                yield pa.RecordBatch.from_pylist([dict(zip(names, o)) for o in out], schema=schema)
                out = []
        if cur is not None:
            out.extend(flush(cur, seen))
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, o)) for o in out], schema=schema)

    return run


def _arrow_schema() -> pa.Schema:
    return pa.schema(
        [
            ("id", pa.int64()),
            ("_t", pa.int64()),
            ("is_delete", pa.bool_()),
            ("row_hash", pa.binary()),
            ("balance", pa.decimal128(12, 2)),
            ("changed", pa.string()),
            ("source_file_name", pa.string()),
        ]
    )


def late_snapshot_history(rows: DataFrame, lines: DataFrame, run: RunContext = RUN) -> DataFrame:
    """History from snapshots applied in the order their files first landed,
    so a snapshot landing late is stitched in at its own time."""
    first_landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("_landed"))
    rows = rows.withColumn("_t", F.unix_micros("source_timestamp"))
    snaps = rows.select("_t", F.col("source_file_name").alias("file_name")).distinct()
    snaps = snaps.join(first_landed, "file_name")
    order = [r._t for r in snaps.orderBy("_landed", "file_name").select("_t").collect()]
    n = rows.sparkSession.sparkContext.defaultParallelism
    fold_in = [f.name for f in _FOLD_SCHEMA.fields if f.name != "is_delete"]
    ordered = rows.select(*fold_in).repartition(n, "id").sortWithinPartitions("id")
    versions = ordered.mapInArrow(_fold_snapshots(order), _FOLD_SCHEMA)
    versions = versions.withColumn("source_timestamp", F.timestamp_micros("_t")).drop("_t")
    versions = versions.withColumns(
        {"effective_dttm": utc_wall("source_timestamp"), "year_month": F.lit(run.year_month)}
    )
    return close_intervals(versions, SNAPSHOT_SPEC, FIRST_IS_INSERT)


def silver_late_snapshot_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_lines(spark, source_dir)
    rows = snapshot_rows(bronze_rows(lines))
    return late_snapshot_history(rows, lines).select(*HISTORY_COLUMNS)


def stage_snapshot(bronze: DataFrame, at: datetime, run: RunContext = RUN) -> DataFrame:
    """Silver staging of one snapshot: defaults, localized change time, record
    type, hashes on plaintext, and equal rows collapsed."""
    at_col = F.lit(at).cast("timestamp")
    day = at.astimezone(timezone.utc).date()
    d = bronze.filter((F.col("source_date") == F.lit(day)) & (F.col("source_timestamp") == at_col))
    d = d.drop("note").withColumn("balance", F.coalesce("balance", F.lit("0.00").cast("decimal(12,2)")))
    d = d.withColumns(
        {
            "changed_aet": shift_zone(parse_wall("changed", "yyyy-MM-dd HH:mm:ss"), "UTC", ACCOUNT.target_zone),
            "effective_dttm": utc_wall("source_timestamp"),
            "record_type": record_type("operation"),
            "is_delete": F.coalesce(record_type("operation") == "D", F.lit(False)),
            "row_hash": row_hash(["name", "born", "balance", "changed"]),
            "pk_hash": key_hash(["id"]),
            "expiry_dttm": wall_literal(END_OF_TIME),
            "is_current": F.lit(True),
            "year_month": F.lit(run.year_month),
        }
    )
    return latest_per_state(d, ["id"], ["row_hash", "is_delete"], ["effective_dttm", "line_no"])


def silver_stage_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = bronze_rows(read_lines(spark, source_dir))
    staged = stage_snapshot(bronze, STAGE_SNAPSHOT)
    return staged.select(
        "id", "balance", "changed", "changed_aet", "effective_dttm", "expiry_dttm", "record_type", "is_current",
        "source_file_name", "year_month",
    )


def snapshot_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: extract time from its name, first and last delivery,
    number of deliveries, hours from extract to first delivery, and whether it
    first landed after a file with a later extract time (a late snapshot)."""
    lines = read_lines(spark, source_dir)
    spec = ACCOUNT.file
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("landed_at").alias("deliveries"),
    ).withColumn("source_timestamp", file_time("file_name", spec.name_regex, spec.name_pattern))
    lag = (F.unix_micros("first_landed_at") - F.unix_micros("source_timestamp")) / F.lit(3_600_000_000)
    later = Window.orderBy(F.col("source_timestamp").desc_nulls_last(), "file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return files.select(
        "file_name", "source_timestamp", "first_landed_at", "last_landed_at", "deliveries",
        F.round(lag, 2).alias("landing_lag_hours"),
        F.coalesce(
            F.col("source_timestamp").isNotNull() & (F.min("first_landed_at").over(later) < F.col("first_landed_at")),
            F.lit(False),
        ).alias("landed_late"),
    )
