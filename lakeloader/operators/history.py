"""Type-2 history (SCD2) operators.

A history table holds versions of each key. A version is valid from its
``effective_dttm`` to its ``expiry_dttm``, both ends included; the expiry is
1 ms before the next version starts, and the last version is open until
9999-12-31 00:00:00 and flagged current, even when it is a delete.

The same kernel serves every load strategy:

1. drop staged rows already stored (same key, time, tie-break and state);
2. union the staged rows with the stored history of their keys;
3. order by effective time, tie-break columns, stored before staged;
4. drop each staged row whose state (row hash, delete flag) equals the state
   of the row before it (the *timeline rule*);
5. leave keys without a surviving staged row exactly as stored, and re-close
   the intervals and relabel the versions of the others.

Windows run per key and per time bucket (``HistorySpec.split``); the edges of
the buckets are patched from a small per-(key, bucket) summary. A key with a
very long history (a test account holding a tenth of all rows, say) is thus
spread over many tasks instead of being sorted in one.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloader.functions.timeparse import END_OF_TIME, wall_literal

LAST_IS_INSERT = "last_is_insert"
FIRST_IS_INSERT = "first_is_insert"
BY_ARRIVAL = "by_arrival"



def one_ms() -> Column:
    """One millisecond, the gap between a version's expiry and the next start."""
    return F.expr("INTERVAL '0.001' SECOND")


def week_bucket(time_col: str) -> Column:
    """Week number of a wall time, independent of the session time zone."""
    return F.floor(F.datediff(F.to_date(F.col(time_col)), F.lit("1970-01-01").cast("date")) / 7)


@dataclass(frozen=True)
class HistorySpec:
    """Column roles of a history table.

    ``state`` columns decide whether two consecutive rows are the same version
    (normally the row hash and the delete flag). ``split`` buckets rows along
    the time order for skew-safe windows; ``None`` windows per key only.
    """

    key: tuple[str, ...]
    time: str = "effective_dttm"
    tiebreak: tuple[str, ...] = ("change_seq",)
    state: tuple[str, ...] = ("row_hash", "is_delete")
    split: Callable[[str], Column] | None = field(default=week_bucket)

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tiebreak]

    def split_col(self) -> Column | None:
        return self.split(self.time) if self.split is not None else None


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    *,
    split: Column | None = None,
    prev: str | None = "_prev",
    nxt: str | None = "_next",
) -> DataFrame:
    """Add the previous and next row's ``fields`` (as structs) within each key.

    ``order`` must be a total order within a key. ``split`` must not decrease
    along ``order``; rows are windowed per (key, split) and the first and last
    row of each bucket get their neighbour from the adjacent non-empty bucket.
    """
    keys, order, fields = list(keys), list(order), list(fields)
    val = F.struct(*[F.col(c).alias(c) for c in fields])
    part = "_nb_part"
    base = df.withColumn(part, split if split is not None else F.lit(0))
    w = Window.partitionBy(*keys, part).orderBy(*order)
    add = {}
    if prev:
        add[prev] = F.lag(val).over(w)
    if nxt:
        add[nxt] = F.lead(val).over(w)
    d = base.withColumns(add)
    if split is None:
        return d.drop(part)
    # First and last row of every (key, bucket), aggregated from the same
    # shuffle the window reads; then each bucket learns its neighbours' edges.
    ordkey = F.struct(*[F.col(c) for c in order])
    summary = base.groupBy(*keys, part).agg(
        F.max_by(val, ordkey).alias("_nb_last"), F.min_by(val, ordkey).alias("_nb_first")
    )
    ws = Window.partitionBy(*keys).orderBy(part)
    summary = summary.select(
        *keys,
        part,
        F.lag("_nb_last").over(ws).alias("_nb_edge_prev"),
        F.lead("_nb_first").over(ws).alias("_nb_edge_next"),
    )
    d = d.join(summary, [*keys, part], "left")
    fix = {}
    if prev:
        fix[prev] = F.coalesce(F.col(prev), F.col("_nb_edge_prev"))
    if nxt:
        fix[nxt] = F.coalesce(F.col(nxt), F.col("_nb_edge_next"))
    return d.withColumns(fix).drop(part, "_nb_edge_prev", "_nb_edge_next")


def versions_in_force(
    history: DataFrame, probes: DataFrame, spec: HistorySpec, fields: Sequence[str], name: str = "version"
) -> DataFrame:
    """``probes`` (with the key and time columns of ``spec``) and, as struct
    ``name``, the ``fields`` of their key's version in force at their time, NULL
    without one.

    Versions and probes are ordered together per (key, time bucket), and a probe
    takes the last version before it. The last version of each bucket is carried
    into the ones after it, so neither a key with many probes nor one with a long
    history has to fit into one task."""
    key, time = list(spec.key), spec.time
    value = F.struct(*[F.col(c).alias(c) for c in fields], F.col("expiry_dttm").alias("_until"))
    versions = history.select(*key, time, *spec.tiebreak, value.alias("_version"))
    asked = probes.select(*key, time, F.struct(*probes.columns).alias("_probe"))
    both = versions.unionByName(asked, allowMissingColumns=True)
    both = both.withColumn("_part", spec.split_col() if spec.split else F.lit(0))
    order = [time, F.col("_probe").isNotNull(), *spec.tiebreak]
    upto = Window.partitionBy(*key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_found", F.last("_version", ignorenulls=True).over(upto))
    lasts = both.groupBy(*key, "_part").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.struct(time, *spec.tiebreak))).alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select(*key, "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = both.filter(F.col("_probe").isNotNull()).join(lasts, [*key, "_part"], "left")
    version = F.coalesce("_found", "_carried")
    valid = F.when(version["_until"] >= F.col(time), version.dropFields("_until"))
    return found.select("_probe.*", valid.alias(name))


def latest_per_state(df: DataFrame, keys: Sequence[str], state: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per (keys, state): the one latest in ``order``.

    An aggregate, so rows are combined map-side before the shuffle and a hot
    key does not land whole in one task.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    best = F.max_by(row, F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys, *state).agg(best.alias("_row")).select("_row.*")


def _same_state(left: str, state: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in state:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(c))
    return cond


def record_types(policy: str, *, is_delete: str = "is_delete") -> Column:
    """``record_type`` of a version under a labelling policy.

    Needs ``_prev`` / ``_next`` (from :func:`neighbours`) and, for
    ``by_arrival``, the ``_staged`` flag.
    """
    d = F.coalesce(F.col(is_delete), F.lit(False))
    if policy == LAST_IS_INSERT:
        return F.when(d, "D").when(F.col("_next").isNull(), "I").otherwise("U")
    if policy == FIRST_IS_INSERT:
        return F.when(d, "D").when(F.col("_prev").isNull(), "I").otherwise("U")
    if policy == BY_ARRIVAL:
        return F.when(d, "D").when(F.col("_staged"), "I").otherwise("U")
    raise ValueError(f"unknown labelling policy {policy!r}")


def close_intervals(
    df: DataFrame,
    spec: HistorySpec,
    policy: str | None,
    *,
    extra_order: Sequence[str] = (),
) -> DataFrame:
    """Set ``expiry_dttm``, ``is_current`` and (unless ``policy`` is None)
    ``record_type`` for every version of every key in ``df``."""
    order = [*spec.order, *extra_order]
    need_prev = policy == FIRST_IS_INSERT
    d = neighbours(
        df,
        spec.key,
        order,
        [spec.time],
        split=spec.split_col(),
        prev="_prev" if need_prev else None,
        nxt="_next",
    )
    nxt_time = F.col(f"_next.{spec.time}")
    out = {
        "expiry_dttm": F.coalesce(nxt_time - one_ms(), wall_literal(END_OF_TIME)),
        "is_current": F.col("_next").isNull(),
    }
    if policy is not None:
        out["record_type"] = record_types(policy)
    d = d.withColumns(out)
    return d.drop("_next", *(["_prev"] if need_prev else []))


@dataclass(frozen=True)
class Stamp:
    """Audit values of one load run."""

    run_id: str
    at: datetime


def stamp_inserted(df: DataFrame, stamp: Stamp) -> DataFrame:
    """Audit columns of versions created by this run."""
    return df.withColumns(
        {
            "record_insert_dttm": F.lit(stamp.at).cast("timestamp"),
            "record_update_dttm": F.lit(stamp.at).cast("timestamp"),
            "process_instance_id": F.lit(stamp.run_id),
            "update_process_instance_id": F.lit(stamp.run_id),
        }
    )


def stamp_updated(df: DataFrame, stamp: Stamp) -> DataFrame:
    """Every stored version of a key this run touched gets the run's update stamp."""
    return df.withColumns(
        {
            "record_update_dttm": F.lit(stamp.at).cast("timestamp"),
            "update_process_instance_id": F.lit(stamp.run_id),
        }
    )


def stamp_touched(df: DataFrame, stamp: Stamp, staged: str = "_staged") -> DataFrame:
    """Audit columns of a touched key's versions in one pass: new versions get
    the run's insert and update stamps, stored ones its update stamp."""
    new = F.col(staged)
    at = F.lit(stamp.at).cast("timestamp")
    run = F.lit(stamp.run_id)
    cols = set(df.columns)

    def keep(c: str, value):
        return F.when(new, value).otherwise(F.col(c)) if c in cols else F.when(new, value)

    return df.withColumns(
        {
            "record_insert_dttm": keep("record_insert_dttm", at),
            "record_update_dttm": at,
            "process_instance_id": keep("process_instance_id", run),
            "update_process_instance_id": run,
        }
    )


def load_all(staged: DataFrame, spec: HistorySpec, policy: str, stamp: Stamp | None = None) -> DataFrame:
    """Every staged row becomes a version of an empty table."""
    out = staged.withColumn("_staged", F.lit(True))
    out = close_intervals(out, spec, policy).drop("_staged")
    return stamp_inserted(out, stamp) if stamp else out


def collapse_repeats(staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """Drop each row whose state equals the state of the row before it in its
    key's time order (for loads that keep repeats in staging)."""
    d = neighbours(staged, spec.key, spec.order, spec.state, split=spec.split_col(), prev="_prev", nxt=None)
    return d.filter(F.col("_prev").isNull() | ~_same_state("_prev", spec.state)).drop("_prev")


TIMELINE = "timeline"
CURRENT = "current"


def apply_batch(
    stored: DataFrame,
    staged: DataFrame,
    spec: HistorySpec,
    policy: str,
    stamp: Stamp | None = None,
    rule: str = TIMELINE,
) -> DataFrame:
    """Stitch one staged batch into stored history with the timeline rule.

    Staged rows must already be deduplicated per (key, state). Late rows fall
    into place by their effective time; keys whose staged rows are all no-ops
    keep their stored versions untouched.

    ``rule="current"`` instead drops only staged rows equal to the key's
    current version and keeps every other staged row; it reproduces the
    older behaviour (a late no-op can be lost, a replay can repeat versions)
    for parity checks.
    """
    if rule not in (TIMELINE, CURRENT):
        raise ValueError(f"unknown no-op rule {rule!r}")
    key = list(spec.key)
    if rule == CURRENT:
        staged = drop_current_duplicates(stored, staged, spec)
    touched = staged.select(*key).distinct()
    hist = stored.join(touched, key, "left_semi")
    rest = stored.join(touched, key, "left_anti")
    comb = hist.withColumn("_staged", F.lit(False)).unionByName(
        staged.withColumn("_staged", F.lit(True)), allowMissingColumns=True
    )
    comb = neighbours(
        comb, key, [*spec.order, "_staged"], spec.state, split=spec.split_col(), prev="_prev", nxt=None
    )
    keep = ~F.col("_staged") | F.col("_prev").isNull() | ~_same_state("_prev", spec.state)
    kept = comb.filter(keep if rule == TIMELINE else F.lit(True)).drop("_prev")
    changed = kept.filter(F.col("_staged")).select(*key).distinct()
    steady = hist.join(changed, key, "left_anti")
    redo = kept.join(changed, key, "left_semi")
    redo = close_intervals(redo, spec, policy, extra_order=["_staged"])
    if stamp is not None:
        redo = stamp_touched(redo, stamp)
    redo = redo.drop("_staged")
    return rest.unionByName(steady).unionByName(redo.select(*rest.columns))


def _replay_partition(
    key: list[str], state: list[str], batch: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per-partition replay scan; rows arrive sorted by key, order, batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur_key = None
        last_same: dict = {}
        frontier_b: list = []
        frontier_v: list = []
        pos = 0
        for rb in batches:
            if rb.num_rows == 0:
                continue
            keys = list(zip(*[rb.column(k).to_pylist() for k in key]))
            states = list(zip(*[rb.column(s).to_pylist() for s in state]))
            bs = rb.column(batch).to_pylist()
            keep = [True] * rb.num_rows
            for i in range(rb.num_rows):
                k = keys[i]
                if k != cur_key:
                    cur_key, last_same, frontier_b, frontier_v = k, {}, [], []
                b, st = bs[i], states[i]
                pos += 1
                same = last_same.get(b)
                j = bisect.bisect_left(frontier_b, b) - 1
                older = frontier_v[j] if j >= 0 else None
                drop = older is not None and (same is None or older[0] > same[0]) and older[1] == st
                last_same[b] = (pos, st)
                if drop:
                    keep[i] = False
                    continue
                while frontier_b and frontier_b[-1] >= b:
                    frontier_b.pop()
                    frontier_v.pop()
                frontier_b.append(b)
                frontier_v.append((pos, st))
            yield rb.filter(pa.array(keep))

    return run


def replay_batches(staged: DataFrame, spec: HistorySpec, batch: str, *, partitions: int | None = None) -> DataFrame:
    """Rows of many batches applied one batch at a time, in ``batch`` order.

    Each batch must be deduplicated on its own. The result is the set of rows
    that the timeline rule keeps when the batches are loaded in turn into an
    empty table: a row is dropped when the nearest earlier row it can see has
    its state, where a row sees the rows of its own batch and the rows kept
    from earlier batches. This is one ordered scan per key over the decision
    columns only, streamed through a sorted partition with state bounded by
    the number of batches.
    """
    key = list(spec.key)
    # Only the columns the decision needs go through the ordered scan; the
    # surviving rows are then picked from the full rows by a semi-join on a
    # unique row identity, so a long key's task moves tens of bytes per row.
    ident = list(dict.fromkeys([*key, *spec.order, batch, *spec.state]))
    n = partitions or staged.sparkSession.sparkContext.defaultParallelism
    ordered = staged.select(*ident).repartition(n, *key).sortWithinPartitions(*key, *spec.order, batch)
    fn = _replay_partition(key, list(spec.state), batch)
    kept = ordered.mapInArrow(fn, schema=ordered.schema)
    k = kept.select(*[F.col(c).alias(f"_k_{c}") for c in ident])
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in ident]
    return staged.join(k, cond, "left_semi")


def drop_current_duplicates(stored: DataFrame, staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """The current-version no-op rule: drop staged rows equal in state to their
    key's *current* stored version (only when both or neither are deletes). The
    timeline rule of :func:`apply_batch` agrees with it whenever batches
    arrive in order with one row per key."""
    cur = stored.filter("is_current").select(*spec.key, *spec.state)
    return staged.join(cur, [*spec.key, *spec.state], "left_anti")


def high_water_mark(df: DataFrame, col: str) -> Column:
    """Latest value of ``col`` (process time or effective time) as a scalar."""
    return df.select(F.max(col)).scalar()


def live_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys whose current version is not a delete."""
    return history.filter(F.col("is_current") & ~F.coalesce(F.col("is_delete"), F.lit(False))).select(*keys).distinct()
