"""Member change feed: bronze, silver and gold loads and the reports built on them.

The member system delivers a change extract (insert, update, delete and
refresh rows) as self-describing files. These jobs take the delivered rows
(``member_changes``: the records plus ``file_name`` and ``landed_at`` of their
delivery) through the layers. Every job takes the folder holding the table and
returns a DataFrame; writing is left to :mod:`lakeloader.sources.sinks`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloader.contract import DETERMINISTIC, RANDOMIZED, ColumnSpec, FileSpec, RunContext, TableContract
from lakeloader.functions.calendar import date_spine
from lakeloader.functions.hashing import key_hash, row_hash
from lakeloader.functions.protect import KeyRing, Principal, classified_view, decrypt_view, encrypt
from lakeloader.functions.timeparse import END_OF_TIME, parse_date, parse_utc_instant, parse_wall, shift_zone, utc_wall, wall_literal
from lakeloader.operators.conform import is_delete, record_type, require_not_null, split_refresh, with_lineage
from lakeloader.operators.history import (
    BY_ARRIVAL,
    FIRST_IS_INSERT,
    LAST_IS_INSERT,
    HistorySpec,
    Stamp,
    apply_batch,
    close_intervals,
    collapse_repeats,
    latest_per_state,
    load_all,
    neighbours,
    replay_batches,
    stamp_touched,
    versions_in_force,
)
from lakeloader.sources.workspace import materialize

MEMBER = TableContract(
    name="member",
    columns=(
        ColumnSpec("change_seq", "bigint"),
        ColumnSpec("member_id", "bigint", key=True, nullable=False),
        ColumnSpec("op"),
        ColumnSpec("changed_at", "timestamp", pattern="yyyy-MM-dd HH:mm:ss.SSS", zone="UTC"),
        ColumnSpec("full_name", pii=DETERMINISTIC),
        ColumnSpec("email", pii=DETERMINISTIC),
        ColumnSpec("birth_date", "date", pattern="dd/MM/yyyy", pii=RANDOMIZED),
        ColumnSpec("plan_code"),
        ColumnSpec("balance", "decimal(12,2)"),
        ColumnSpec("status"),
        ColumnSpec("notes", ignore=True),
    ),
    file=FileSpec(extension="parquet"),
    operation="op",
    history_time="changed_at",
    tiebreak=("change_seq",),
    source_app="member",
)

#: Gold target of the business query over members; ``plan_key`` links to plan codes.
GOLD_MEMBER = TableContract(
    name="gold_member",
    columns=(
        ColumnSpec("change_seq", "bigint"),
        ColumnSpec("member_id", "bigint", key=True, nullable=False),
        ColumnSpec("full_name", pii=DETERMINISTIC),
        ColumnSpec("email", pii=RANDOMIZED),
        ColumnSpec("plan_code"),
        ColumnSpec("balance", "decimal(12,2)", nullable=False, default="0.00"),
        ColumnSpec("status"),
    ),
    tiebreak=("change_seq",),
    source_app="member",
)
GOLD_INTEGRATION_KEYS = {"plan_key": ["plan_code"]}

RUN = RunContext("member-load", datetime(2024, 7, 5, tzinfo=timezone.utc), "member")
STAMP = Stamp(RUN.run_id, RUN.started_at)
#: The second run of a two-batch load.
LATER = Stamp(RUN.run_id + "-2", RUN.started_at)
SPLIT_DATE = datetime(2024, 4, 1, tzinfo=timezone.utc)
AS_OF = datetime(2024, 4, 15)
SPEC = HistorySpec(key=("member_id",))
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"

SILVER_COLUMNS = [
    "change_seq", "member_id", "effective_dttm", "expiry_dttm", "record_type", "is_current",
    "plan_code", "balance", "status", "source_file_name", "year_month",
]
GOLD_COLUMNS = [
    "change_seq", "member_id", "effective_dttm", "expiry_dttm", "record_type", "is_current",
    "plan_code", "balance", "status", "year_month", "plan_key",
]


def read_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/member_changes.parquet")


def latest_deliveries(df: DataFrame, file_col: str = "file_name", landed_col: str = "landed_at") -> DataFrame:
    """Rows of the latest delivery of each file name: a re-delivered file
    replaces every row of its earlier deliveries.

    There is one row per file to join, so the delivered rows stay where they are."""
    last = df.groupBy(file_col).agg(F.max(landed_col).alias(landed_col))
    return df.join(F.broadcast(last), [file_col, landed_col], "left_semi")


# ---------------------------------------------------------------- bronze

def bronze_members(raw: DataFrame, keys: KeyRing, run: RunContext = RUN) -> DataFrame:
    """Bronze member rows: every record of the latest delivery of each file,
    with lineage and personal data encrypted (birth date parsed first)."""
    key = keys.key("default")
    rows = latest_deliveries(raw)
    rows = with_lineage(rows, MEMBER, run)
    birth = parse_date("birth_date", "dd/MM/yyyy")
    return rows.withColumns(
        {
            "full_name": encrypt("full_name", key, DETERMINISTIC),
            "email": encrypt("email", key, DETERMINISTIC),
            "birth_date": encrypt(birth, key, RANDOMIZED),
        }
    )


BRONZE_COLUMNS = [
    "change_seq", "member_id", "op", "changed_at", "plan_code", "balance", "status", "notes",
    "source_file_name", "source_timestamp", "source_date", "year_month",
]


def bronze_load_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze load of the member change extract (personal columns stored encrypted)."""
    bronze = bronze_members(read_changes(spark, source_dir), KeyRing.from_conf(spark))
    return bronze.select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------- silver

def usable(df: DataFrame) -> DataFrame:
    """Rows that can enter history: a member id and a parsable change time."""
    return df.filter(F.col("member_id").isNotNull() & parse_wall("changed_at", TIME_PATTERN).isNotNull())


def unusable_rows(df: DataFrame) -> DataFrame:
    """Rows left out of staging, with the reason."""
    reason = F.when(F.col("member_id").isNull(), "member_id is NULL").when(
        parse_wall("changed_at", TIME_PATTERN).isNull(), "changed_at does not parse"
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def unusable_member_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows that staging leaves out, with the reason."""
    out = unusable_rows(read_changes(spark, source_dir))
    return out.select("change_seq", "member_id", "op", "changed_at", "file_name", "landed_at", "reason")


def stage_members(
    raw: DataFrame,
    *,
    deletes: bool = True,
    dedupe: bool = True,
    batch_col: str | None = None,
    run: RunContext = RUN,
) -> DataFrame:
    """Silver staging: usable rows, Melbourne wall-time effective time, record
    type, key and row hashes over plaintext, and (by default) only the latest
    row per member, payload and delete flag.

    ``batch_col`` names a column whose values are staged as separate batches.
    """
    wall = parse_wall("changed_at", TIME_PATTERN)
    local = shift_zone(wall, "UTC", MEMBER.target_zone)
    d = raw.filter(F.col("member_id").isNotNull()).withColumn("effective_dttm", local)
    d = d.filter(F.col("effective_dttm").isNotNull())
    d = d.withColumns(
        {
            "changed_at_aet": F.col("effective_dttm"),
            "is_delete": is_delete("op") if deletes else F.lit(False),
            "record_type": record_type("op"),
            "row_hash": row_hash(MEMBER.payload),
            "pk_hash": key_hash(MEMBER.keys),
            "source_file_name": F.col("file_name"),
            "source_app_name": F.lit(run.source_app),
            "expiry_dttm": wall_literal(END_OF_TIME),
            "is_current": F.lit(True),
            "year_month": F.lit(run.year_month),
        }
    ).drop("notes")
    if dedupe:
        group = ["member_id", *([batch_col] if batch_col else [])]
        d = latest_per_state(d, group, ["row_hash", "is_delete"], ["effective_dttm", "change_seq"])
    return d


def protect_silver(df: DataFrame, keys: KeyRing) -> DataFrame:
    """Encrypt the personal columns of silver rows (after hashing on plaintext)."""
    key = keys.key("default")
    return df.withColumns({c: encrypt(c, key, kind) for c, kind in MEMBER.pii.items()})


def silver_stage_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged member changes, ready for a history load."""
    staged = protect_silver(stage_members(read_changes(spark, source_dir)), KeyRing.from_conf(spark))
    return staged.select(
        "change_seq", "member_id", "changed_at", "changed_at_aet", "effective_dttm", "expiry_dttm",
        "record_type", "is_current", "plan_code", "balance", "status", "source_file_name", "year_month",
        "pk_hash", "row_hash",
    )


def guarded(history: DataFrame) -> DataFrame:
    """Fail the write on a version without key or effective time."""
    return require_not_null(history, ["member_id", "effective_dttm"], "member history")


def cdc_history(raw: DataFrame) -> DataFrame:
    """Delete-aware member history from all change rows loaded at once: deletes
    are D, a member's last version I and earlier ones U."""
    return guarded(load_all(stage_members(raw), SPEC, LAST_IS_INSERT, STAMP))


def silver_cdc_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return cdc_history(read_changes(spark, source_dir)).select(*SILVER_COLUMNS)


def silver_delta_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two batches (landed before 1 April, then the rest) upserted without
    deletes; stored versions of members the second batch changed become U."""
    raw = read_changes(spark, source_dir)
    first = raw.filter(F.col("landed_at") < F.lit(SPLIT_DATE).cast("timestamp"))
    second = raw.filter(F.col("landed_at") >= F.lit(SPLIT_DATE).cast("timestamp"))
    # The table as batch 1 left it, materialized as a load writes it.
    stored = materialize(load_all(stage_members(first, deletes=False), SPEC, BY_ARRIVAL, STAMP))
    out = apply_batch(stored, stage_members(second, deletes=False), SPEC, BY_ARRIVAL, LATER)
    return guarded(out).select(*SILVER_COLUMNS)


def silver_insert_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append-only load: batch 1, then a full replay; a staged row is appended
    unless a stored row has its member and payload. Nothing is closed."""
    raw = read_changes(spark, source_dir)
    first = stage_members(raw.filter(F.col("landed_at") < F.lit(SPLIT_DATE).cast("timestamp")))
    second = stage_members(raw)
    appended = second.join(first.select("member_id", "row_hash"), ["member_id", "row_hash"], "left_anti")
    return guarded(first.unionByName(appended)).select(*SILVER_COLUMNS)


def silver_truncate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivered batch, staged, replaces the table."""
    raw = read_changes(spark, source_dir)
    batch = raw.filter(F.col("landed_at") == raw.select(F.max("landed_at")).scalar())
    return stage_members(batch).select(*SILVER_COLUMNS)


def apply_refresh(
    history: DataFrame, refresh: DataFrame, spec: HistorySpec = SPEC, stamp: Stamp | None = None
) -> DataFrame:
    """Apply refresh rows as a full snapshot at T, their greatest effective time.

    A member live at T but absent from the refresh gets a delete at T carrying
    the payload in force; a refresh row equal to the state in force at T is
    dropped. Members the refresh changed are relabelled first-is-insert."""
    key = list(spec.key)
    t = refresh.select(F.max(spec.time)).scalar()
    snap = refresh.withColumns({spec.time: t, "is_delete": F.lit(False)})
    holding = history.filter((F.col(spec.time) <= t) & (F.col("expiry_dttm") >= t))
    in_force = holding.select(*key, F.col("row_hash").alias("_h"), F.col("is_delete").alias("_d"))
    proposals = snap.join(in_force, key, "left").filter(
        F.col("_h").isNull() | ~(F.col("_h") == F.col("row_hash")) | F.col("_d")
    ).drop("_h", "_d")
    tombstones = (
        holding.filter(~F.col("is_delete"))
        .join(snap.select(*key), key, "left_anti")
        .withColumns({spec.time: t, "is_delete": F.lit(True), "record_type": F.lit("D")})
    )
    new = proposals.unionByName(tombstones, allowMissingColumns=True).withColumn("_staged", F.lit(True))
    changed = new.select(*key).distinct()
    steady = history.join(changed, key, "left_anti")
    redo = history.join(changed, key, "left_semi").withColumn("_staged", F.lit(False))
    redo = redo.unionByName(new.select(*redo.columns))
    redo = close_intervals(redo, spec, FIRST_IS_INSERT, extra_order=["_staged"])
    if stamp is not None:
        redo = stamp_touched(redo, stamp)
    return steady.unionByName(redo.select(*steady.columns))


def silver_cdc_refresh_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinary change rows as delete-aware history, then the refresh (op R)
    rows as a full snapshot. The two sets are split before deduplication."""
    ordinary, refresh_rows = split_refresh(read_changes(spark, source_dir))
    base = materialize(load_all(stage_members(ordinary), SPEC, LAST_IS_INSERT, STAMP))
    refresh = stage_members(refresh_rows)
    return guarded(apply_refresh(base, refresh, stamp=LATER)).select(*SILVER_COLUMNS)


def delivery_order(raw: DataFrame) -> DataFrame:
    """Rank of each delivery (file_name, landed_at) in landing order.

    The window runs over the distinct deliveries, one row per delivered file."""
    deliveries = raw.select("file_name", "landed_at").distinct()
    w = Window.orderBy("landed_at", "file_name")
    return deliveries.withColumn("delivery", F.row_number().over(w))


def replay_history(raw: DataFrame) -> DataFrame:
    """Member history as if every delivery had been loaded in turn, in landing
    order, each staged alone, through the delete-aware timeline load."""
    ranked = raw.join(delivery_order(raw), ["file_name", "landed_at"])
    # Materialize the staged deliveries in the shared checkpoint folder: the
    # ordered scan of a long key is the longest task, and a lost executor then
    # restarts it from staged rows instead of from the raw extract.
    staged = materialize(stage_members(ranked, batch_col="delivery"))
    kept = replay_batches(staged, SPEC, "delivery")
    return guarded(load_all(kept.drop("delivery"), SPEC, LAST_IS_INSERT, STAMP))


def rebuild_silver_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_history(read_changes(spark, source_dir)).select(*SILVER_COLUMNS)


def late_rows_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery, rows older than what earlier-landed deliveries already held
    for the same member."""
    raw = usable(read_changes(spark, source_dir))
    raw = raw.withColumn("_at", parse_utc_instant("changed_at", TIME_PATTERN))
    per = raw.groupBy("member_id", "landed_at", "file_name").agg(F.max("_at").alias("_mx"))
    w = Window.partitionBy("member_id").orderBy("landed_at", "file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per = per.withColumn("_before", F.max("_mx").over(w)).drop("_mx")
    rows = raw.join(per, ["member_id", "landed_at", "file_name"])
    late = F.col("_at") < F.col("_before")
    lag_s = F.floor((F.unix_micros("_before") - F.unix_micros("_at")) / 1_000_000)
    return rows.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("member_id"))).alias("late_members"),
        F.max(F.when(late, lag_s)).cast("bigint").alias("max_lag_seconds"),
    )


# ---------------------------------------------------------------- reports on silver

def change_counts_of(history: DataFrame) -> DataFrame:
    """Rows of a history table by record type."""
    return history.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("record_type") == "I").alias("inserted"),
        F.count_if(F.col("record_type") == "U").alias("updated"),
        F.count_if(F.col("record_type") == "D").alias("deleted"),
    )


def change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_counts_of(cdc_history(read_changes(spark, source_dir)))


def live_versions(history: DataFrame) -> DataFrame:
    """Current versions that are not deletes."""
    return history.filter(F.col("is_current") & (F.col("record_type") != "D"))


def current_members(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = live_versions(cdc_history(read_changes(spark, source_dir)))
    return cur.select("member_id", "change_seq", "effective_dttm", "plan_code", "balance", "status")


def version_at(history: DataFrame, at: datetime | F.Column) -> DataFrame:
    """As-of probe: per key, the version whose validity holds ``at``."""
    probe = wall_literal(at) if isinstance(at, datetime) else at
    return history.filter((F.col("effective_dttm") <= probe) & (F.col("expiry_dttm") >= probe))


def member_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = cdc_history(read_changes(spark, source_dir))
    live = version_at(hist, AS_OF).filter(F.col("record_type") != "D")
    return live.select("member_id", "change_seq", "effective_dttm", "plan_code", "balance", "status")


def backfill_against_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every backfilled change with the silver version in force at its time, and
    whether that version already had its state."""
    hist = cdc_history(read_changes(spark, source_dir))
    backfill = spark.read.parquet(f"{source_dir}/member_backfill.parquet").dropDuplicates(["change_seq"])
    probes = backfill.select(
        "change_seq", "member_id",
        shift_zone(parse_wall("changed_at", TIME_PATTERN), "UTC", MEMBER.target_zone).alias("effective_dttm"),
        row_hash(MEMBER.payload).alias("row_hash"), is_delete("op").alias("is_delete"),
    )
    fields = ["change_seq", "effective_dttm", "record_type", "plan_code", "balance", "status", "row_hash", "is_delete"]
    found = versions_in_force(hist, probes, SPEC, fields)
    same = (F.col("version.row_hash") == F.col("row_hash")) & (F.col("version.is_delete") == F.col("is_delete"))
    return found.select(
        "change_seq", "member_id", "effective_dttm", F.col("version.change_seq").alias("version_seq"),
        F.col("version.effective_dttm").alias("version_dttm"), F.col("version.record_type").alias("version_type"),
        "version.plan_code", "version.balance", "version.status", same.alias("confirmed"),
    )


def _end_of_day(day: F.Column) -> F.Column:
    """23:59:59.999 wall time of a date."""
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")) + F.expr("INTERVAL '23:59:59.999' HOUR TO SECOND")


def live_per_day(history: DataFrame, first: str, last: str) -> DataFrame:
    """Live keys at the end (23:59:59.999) of each day from ``first`` to ``last``.

    Each live version adds one on the first day it covers and removes one after
    the last; a running sum over the day spine gives the count. The work is
    linear in versions, not versions times days."""
    live = history.filter(F.col("record_type") != "D")
    first_day = F.to_date("effective_dttm")
    exp_day = F.to_date("expiry_dttm")
    last_day = F.when(_end_of_day(exp_day) <= F.col("expiry_dttm"), exp_day).otherwise(F.date_sub(exp_day, 1))
    spans = live.select(first_day.alias("_from"), last_day.alias("_to")).filter(F.col("_to") >= F.col("_from"))
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    spans = spans.select(F.greatest("_from", lo).alias("_from"), F.least("_to", hi).alias("_to")).filter(
        F.col("_to") >= F.col("_from")
    )
    deltas = spans.select(F.col("_from").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select(F.date_add("_to", 1).alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"))
    spine = date_spine(history.sparkSession, first, last, "day")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.join(per_day, "day", "left").withColumn(
        "live_members", F.coalesce(F.sum(F.coalesce("d", F.lit(0))).over(w), F.lit(0)).cast("bigint")
    )
    return out.select("day", "live_members")


def daily_live_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_per_day(cdc_history(read_changes(spark, source_dir)), "2024-01-01", "2024-06-30")


def history_checks(history: DataFrame, spec: HistorySpec = SPEC) -> DataFrame:
    """Health of a history: members without exactly one current version, with
    overlapping versions, with gaps, and with empty intervals."""
    d = neighbours(history, spec.key, spec.order, ["expiry_dttm"], split=spec.split_col(), prev="_prev", nxt=None)
    pe = F.col("_prev.expiry_dttm")
    flags = d.groupBy(*spec.key).agg(
        (F.count_if(F.col("is_current")) != 1).alias("one_current"),
        F.max(F.coalesce(F.col(spec.time) <= pe, F.lit(False))).alias("overlap"),
        F.max(F.coalesce(F.col(spec.time) > pe + F.expr("INTERVAL '0.001' SECOND"), F.lit(False))).alias("gap"),
        F.max(F.col("expiry_dttm") < F.col(spec.time)).alias("empty_interval"),
    )
    counts = flags.agg(*[F.count_if(c).alias(c) for c in ("one_current", "overlap", "gap", "empty_interval")])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_members"))
                    for c in ("one_current", "overlap", "gap", "empty_interval")
                ]
            )
        ).alias("c")
    ).select("c.*")


def assert_history(checks: DataFrame) -> None:
    """Fail a load whose history has members without one current version,
    overlaps or gaps."""
    bad = checks.filter(F.col("check_name").isin("one_current", "overlap", "gap") & (F.col("failing_members") > 0))
    rows = bad.collect()
    if rows:
        raise ValueError("history checks failed: " + ", ".join(f"{r.check_name}={r.failing_members}" for r in rows))


def history_checks_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_checks(cdc_history(read_changes(spark, source_dir)))


def live_by_plan(history: DataFrame) -> DataFrame:
    """Per plan code: live members and their balance, versions and deletions."""
    live = F.col("is_current") & (F.col("record_type") != "D")
    return history.groupBy("plan_code").agg(
        F.count_if(live).alias("live_members"),
        F.coalesce(F.sum(F.when(live, F.col("balance"))), F.lit(0)).cast("decimal(22,2)").alias("live_balance"),
        F.count("*").alias("versions"),
        F.count_if(F.col("record_type") == "D").alias("deletions"),
    )


def live_members_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_by_plan(cdc_history(read_changes(spark, source_dir)))


def decrypted_members_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver members through the decrypting view, read by a privileged user."""
    keys = KeyRing.from_conf(spark)
    silver = protect_silver(cdc_history(read_changes(spark, source_dir)), keys)
    reader = Principal("analyst", frozenset({"pii-privileged"}))
    view = decrypt_view(
        silver, MEMBER.pii, keys.key("default"), reader, typed={"birth_date": lambda c: parse_date(c, "dd/MM/yyyy")}
    )
    return view.select("change_seq", "member_id", "full_name_decrypt", "email_decrypt", "birth_date_decrypt")


# ---------------------------------------------------------------- gold

def business_members(raw: DataFrame) -> DataFrame:
    """The business query feeding gold: usable member rows with their change
    time as effective time and the operation's letter (I without one)."""
    d = usable(raw)
    return d.select(
        *GOLD_MEMBER.names,
        parse_wall("changed_at", TIME_PATTERN).alias("effective_dttm"),
        record_type("op", default="I").alias("record_type"),
    )


def gold_stage(mrg: DataFrame, keys: KeyRing, unit: str = "retail", run: RunContext = RUN) -> DataFrame:
    """Stage business rows for gold: hash raw values, then apply defaults and
    encryption, add integration keys and audit columns. No deduplication."""
    key = keys.key(unit)
    d = mrg.withColumns(
        {
            "row_hash": row_hash(GOLD_MEMBER.payload),
            "pk_hash": key_hash(GOLD_MEMBER.keys),
            **{name: key_hash(cols) for name, cols in GOLD_INTEGRATION_KEYS.items()},
        }
    )
    d = d.withColumn("balance", F.coalesce(F.col("balance"), F.lit("0.00").cast("decimal(12,2)")))
    d = d.withColumns({c: encrypt(c, key, kind) for c, kind in GOLD_MEMBER.pii.items()})
    return d.withColumns(
        {
            "is_delete": F.col("record_type") == "D",
            "expiry_dttm": wall_literal(END_OF_TIME),
            "is_current": F.lit(True),
            "source_app_name": F.lit(run.source_app),
            "year_month": F.lit(run.year_month),
        }
    )


def gold_stage_members(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = gold_stage(business_members(read_changes(spark, source_dir)), KeyRing.from_conf(spark, ("retail",)))
    return staged.select(*GOLD_COLUMNS, "row_hash")


def gold_history(raw: DataFrame, keys: KeyRing) -> DataFrame:
    """Delete-aware gold history loaded at once: repeats of the previous state
    are dropped, the first version is I, later ones U, deletes D."""
    staged = gold_stage(business_members(raw), keys)
    history = load_all(collapse_repeats(staged, SPEC), SPEC, FIRST_IS_INSERT, STAMP)
    return require_not_null(history, ["member_id", "effective_dttm", "balance"], "gold members")


def gold_delta_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_history(read_changes(spark, source_dir), KeyRing.from_conf(spark, ("retail",))).select(*GOLD_COLUMNS)


def gold_delta_members_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold history of changes and backfill loaded in two runs, split by landing time.

    The second run stitches its rows into the stored versions, which all stay.
    ``record_update_dttm`` is set where a later run than the inserting one
    changed a member."""
    keys = KeyRing.from_conf(spark, ("retail",))
    raw = read_changes(spark, source_dir).unionByName(spark.read.parquet(f"{source_dir}/member_backfill.parquet"))
    early = F.coalesce(F.col("landed_at") < F.lit(SPLIT_DATE).cast("timestamp"), F.lit(False))
    first, second = RunContext("gold-load-1", SPLIT_DATE, "member"), RunContext("gold-load-2", RUN.started_at, "member")

    staged = gold_stage(business_members(raw.filter(early)), keys, run=first)
    stored = load_all(collapse_repeats(staged, SPEC), SPEC, FIRST_IS_INSERT, Stamp(first.run_id, first.started_at))
    staged = gold_stage(business_members(raw.filter(~early)), keys, run=second)
    history = apply_batch(materialize(stored), staged, SPEC, FIRST_IS_INSERT, Stamp(second.run_id, second.started_at))
    history = require_not_null(history, ["member_id", "effective_dttm", "balance"], "gold members")
    updated = F.when(F.col("record_update_dttm") > F.col("record_insert_dttm"), F.col("record_update_dttm"))
    return history.select(
        *[c for c in GOLD_COLUMNS if c not in ("year_month", "plan_key")],
        utc_wall("record_insert_dttm").alias("record_insert_dttm"),
        utc_wall(updated).alias("record_update_dttm"),
        "year_month",
    )


def gold_insert_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append-only gold: batch 1, then every row; rows whose member and payload
    the table already held are skipped. All appended rows are I."""
    keys = KeyRing.from_conf(spark, ("retail",))
    raw = read_changes(spark, source_dir)
    first = gold_stage(business_members(raw.filter(F.col("landed_at") < F.lit(SPLIT_DATE).cast("timestamp"))), keys)
    second = gold_stage(business_members(raw), keys)
    appended = second.join(first.select("member_id", "row_hash"), ["member_id", "row_hash"], "left_anti")
    out = first.unionByName(appended).withColumn("record_type", F.lit("I"))
    return out.select(*GOLD_COLUMNS)


def gold_truncate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = KeyRing.from_conf(spark, ("retail",))
    return gold_stage(business_members(read_changes(spark, source_dir)), keys).select(*GOLD_COLUMNS)


def classified_members_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold members through the retail unit's classified view, read by a member
    of role-retail-classified."""
    keys = KeyRing.from_conf(spark, ("retail",))
    gold = gold_history(read_changes(spark, source_dir), keys)
    reader = Principal("retail-analyst", frozenset({"role-retail-classified"}))
    view = classified_view(gold, GOLD_MEMBER.pii, keys, reader, "retail")
    return view.select("change_seq", "member_id", "full_name_pii", "email_pii")


def plan_codes(ref_codes: DataFrame) -> DataFrame:
    """Plan reference codes: one row per code key with its smallest description
    and the key digest that gold's ``plan_key`` links to."""
    plans = ref_codes.filter(F.col("rfrnc_type_nm") == "PLAN")
    plans = plans.groupBy("rfrnc_cd_key").agg(F.min("rfrnc_cd_vl_prmtr_1").alias("plan_desc"))
    return plans.select(key_hash(["rfrnc_cd_key"]).alias("plan_key"), "plan_desc", F.lit(True).alias("_hit"))


def member_plan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold member versions with the description of their plan code."""
    gold = gold_history(read_changes(spark, source_dir), KeyRing.from_conf(spark, ("retail",)))
    plans = plan_codes(spark.read.parquet(f"{source_dir}/ref_codes.parquet"))
    link = F.when(F.col("plan_code").isNotNull(), F.col("plan_key"))
    j = gold.withColumn("_link", link).join(plans.withColumnRenamed("plan_key", "_link"), "_link", "left")
    return j.select(
        "change_seq", "member_id", "effective_dttm", "plan_code", "plan_desc",
        F.col("_hit").isNotNull().alias("matched"),
    )
