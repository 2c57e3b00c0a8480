"""Per-device ordered windows that stay parallel when one device holds a large share of rows.

Most lamp analytics look at a device's readings in time order: the previous reading for
energy intervals, the last ten for rolling statistics, rows three and six ahead for failure
labels, running counts for alert episodes. ``Window.partitionBy("device_id")`` puts every row
of a device into one task, so a single chatty controller (a test bench, a stuck clock)
would serialise the whole job.

:class:`DeviceSequence` keeps the exact row-offset semantics while splitting such a device:

1. One cheap aggregate (device id and a count; partial aggregation before the shuffle) finds
   the devices with more than ``rows_per_segment`` rows. There are at most
   ``total_rows / rows_per_segment`` of them, so the list is small by construction; it is
   the only thing brought to the Spark driver. Without such devices the plan is a plain window.
2. The rows of hot devices are range-partitioned by device and order columns. Spark samples the
   rows for the cuts, so a segment holds about ``rows_per_segment`` rows also where many share a
   timestamp or a clock jumps. The segmented rows are stored once, as all later steps read them.
3. Each segment receives a *halo*: the last ``before`` rows of each of the ``before``
   preceding non-empty segments (and the first ``after`` rows of the following ones), which
   always contains the rows immediately around the segment. Those rows are found with a
   per-segment ``row_number() <= k`` filter, planned as a group limit before the shuffle.
4. Running sums get one *carry* row per segment holding the total of all earlier segments,
   and the minimums of the hot devices are joined by broadcast.

Window expressions are then evaluated over ``partitionBy(device, segment)`` and the halo and
carry rows are dropped. The result equals the plain per-device window for any segmentation,
which the tests check by forcing tiny segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lampkit.session import new_version_path

#: Rows per segment before a device is split. A reading with its lamps takes about 600 bytes in a sort, so that a segment
#: takes about 300 MB of one task's memory.
DEFAULT_ROWS_PER_SEGMENT = 500_000
#: Session setting that overrides :data:`DEFAULT_ROWS_PER_SEGMENT`.
ROWS_PER_SEGMENT_CONF = "lampkit.sequence.rowsPerSegment"

SEG = "_seq_segment"
KIND = "_seq_kind"  # 0 carry row, 1 halo row, 2 own row
_OWN, _HALO, _CARRY = 2, 1, 0


def rows_per_segment(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    value = df.sparkSession.conf.get(ROWS_PER_SEGMENT_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_SEGMENT


class DeviceSequence:
    """Ordered per-key window evaluation with hot keys split into segments.

    ``before`` and ``after`` are the largest row offsets the caller's expressions look back
    and ahead (a frame ``rowsBetween(-9, 0)`` needs ``before=9``; ``lead(n)`` needs
    ``after=n``). ``carry`` names numeric columns whose running sums the caller needs and
    ``minimum`` columns whose per-device minimum it needs.
    """

    def __init__(self, df: DataFrame, key: str = "device_id", order: Sequence[str] = ("timestamp", "id"),
                 before: int = 0, after: int = 0, carry: Iterable[str] = (), minimum: Iterable[str] = (),
                 segment_rows: int | None = None):
        self.df = df
        self.key = key
        self.order = list(order)
        self.before = int(before)
        self.after = int(after)
        self.carry = list(carry)
        self.minimum = list(minimum)
        self.limit = rows_per_segment(df, segment_rows)
        self.window: WindowSpec = Window.partitionBy(key, SEG).orderBy(*[F.col(c).asc_nulls_first() for c in self.order])
        self.hot = self._hot_devices()

    # -- finding and splitting hot devices ----------------------------------------------------

    def _hot_devices(self) -> DataFrame | None:
        """The devices above the limit with their row counts, or None when there are none."""
        counts = self.df.groupBy(self.key).agg(F.count(F.lit(1)).alias("_n"))
        # At most total_rows / limit rows, so collecting the list is bounded.
        hot = counts.where(F.col("_n") > self.limit).collect()
        if not hot:
            return None
        self.segments = sum(-(-r["_n"] // self.limit) for r in hot)
        kind = self.df.schema[self.key].dataType.simpleString()
        return F.broadcast(self.df.sparkSession.createDataFrame([(r[self.key],) for r in hot], f"{self.key} {kind}"))

    def _hot_rows(self) -> DataFrame:
        rows = (self.df.join(self.hot, self.key, "left_semi").repartitionByRange(self.segments, self.key, *self.order)
                .withColumn(SEG, F.spark_partition_id().cast("long")).withColumn("_hot", F.lit(True)))
        path = new_version_path(self.df.sparkSession, "device_segments")
        rows.write.parquet(path)
        return self.df.sparkSession.read.schema(rows.schema).parquet(path)

    def framed(self) -> DataFrame:
        """Own rows plus halo and carry rows, each tagged with :data:`SEG` and :data:`KIND`."""
        if self.hot is None:
            return self.df.withColumn(SEG, F.lit(0).cast("long")).withColumn(KIND, F.lit(_OWN))
        hot_rows = self._hot_rows()
        others = (self.df.join(self.hot, self.key, "left_anti")
                  .withColumn(SEG, F.lit(0).cast("long")).withColumn("_hot", F.lit(False)))
        if self.minimum:
            mins = hot_rows.groupBy(self.key).agg(*[F.min(c).alias(f"_min_{i}") for i, c in enumerate(self.minimum)])
            hot_rows = hot_rows.join(F.broadcast(mins), self.key)
        parts = [x.withColumn(KIND, F.lit(_OWN)) for x in (hot_rows, others)]
        if self.before or self.after or self.carry:
            segments = hot_rows.groupBy(self.key, SEG).agg(
                *[F.sum(F.col(c)).alias(f"_tot_{i}") for i, c in enumerate(self.carry)],
                F.count(F.lit(1)).alias("_rows"))
            by_segment = Window.partitionBy(self.key).orderBy(SEG)
            if self.before:
                parts.append(self._halo(hot_rows, segments, by_segment, self.before, forward=True))
            if self.after:
                parts.append(self._halo(hot_rows, segments, by_segment, self.after, forward=False))
            if self.carry:
                parts.append(self._carry_rows(segments, by_segment))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out.drop("_hot")

    def _halo(self, hot_rows: DataFrame, segments: DataFrame, by_segment: WindowSpec, k: int,
              forward: bool) -> DataFrame:
        # forward: the last k rows of a segment go to each of the next k segments;
        # backward: the first k rows go to each of the previous k segments.
        frame = by_segment.rowsBetween(1, k) if forward else by_segment.rowsBetween(-k, -1)
        targets = (segments.select(self.key, SEG, F.collect_list(SEG).over(frame).alias("_targets"))
                   .select(self.key, SEG, F.explode("_targets").alias("_target")))
        direction = [F.col(c).desc() for c in self.order] if forward else [F.col(c).asc() for c in self.order]
        edge = (hot_rows.withColumn("_rk", F.row_number().over(Window.partitionBy(self.key, SEG).orderBy(*direction)))
                .where(F.col("_rk") <= k).drop("_rk"))
        return (edge.join(targets, [self.key, SEG])
                .withColumn(SEG, F.col("_target")).drop("_target")
                .withColumn(KIND, F.lit(_HALO)))

    def _carry_rows(self, segments: DataFrame, by_segment: WindowSpec) -> DataFrame:
        earlier = by_segment.rowsBetween(Window.unboundedPreceding, -1)
        cols = [F.coalesce(F.sum(f"_tot_{i}").over(earlier), F.lit(0)).alias(f"_carry_{i}")
                for i in range(len(self.carry))]
        return segments.select(self.key, SEG, *cols).withColumn(KIND, F.lit(_CARRY))

    # -- evaluating ------------------------------------------------------------------------

    def running_sum(self, column: str) -> Column:
        """Sum of ``column`` over the device's rows up to and including the current one."""
        if column not in self.carry:
            raise ValueError(f"declare {column!r} in carry= to take its running sum")
        frame = self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if self.hot is None:
            return F.sum(F.coalesce(F.col(column), F.lit(0))).over(frame)
        carried = F.col(f"_carry_{self.carry.index(column)}")
        value = (F.when(F.col(KIND) == _CARRY, carried)
                 .when(F.col(KIND) == _HALO, F.lit(0))
                 .otherwise(F.coalesce(F.col(column), F.lit(0))))
        return F.sum(value).over(frame)

    def device_min(self, column: str) -> Column:
        """The device's minimum of ``column`` over all its rows."""
        if column not in self.minimum:
            raise ValueError(f"declare {column!r} in minimum= to take its device minimum")
        own = F.min(column).over(Window.partitionBy(self.key, SEG))
        return own if self.hot is None else F.coalesce(F.col(f"_min_{self.minimum.index(column)}"), own)

    def apply(self, columns: Callable[[WindowSpec], dict[str, Column]] | dict[str, Column]) -> DataFrame:
        """Add window columns, computed over the segmented input, to the original rows."""
        framed = self.framed()
        exprs = columns(self.window) if callable(columns) else columns
        out = framed.select("*", *[expr.alias(name) for name, expr in exprs.items()])
        out = out.where(F.col(KIND) == _OWN).drop(SEG, KIND)
        helpers = [f"_carry_{i}" for i in range(len(self.carry))] + [f"_min_{i}" for i in range(len(self.minimum))]
        return out.drop(*[h for h in helpers if h in out.columns])


def plain_window(key: str = "device_id", order: Sequence[str] = ("timestamp", "id")) -> WindowSpec:
    """The unsplit per-key window, for small inputs and for checking :class:`DeviceSequence`."""
    return Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
