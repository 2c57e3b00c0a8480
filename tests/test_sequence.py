"""Splitting hot devices into segments never changes a per-device window result."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lampkit.operators.sequence import DeviceSequence, plain_window, rows_per_segment

T0 = dt.datetime(2025, 5, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.integers(min_value=0, max_value=400),          # minutes after T0; repeats give equal times
              st.one_of(st.none(), st.integers(min_value=-3, max_value=5))),
    min_size=1, max_size=120)


def _frame(spark, rows):
    data = [(i, dev, T0 + dt.timedelta(minutes=m), v) for i, (dev, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, device_id string, timestamp timestamp_ntz, v int")


def _columns(w, seq=None):
    cols = {
        "lag1": F.lag("v", 1).over(w), "lag3": F.lag("v", 3).over(w), "lead2": F.lead("v", 2).over(w),
        "roll_sum": F.sum("v").over(w.rowsBetween(-3, 0)), "roll_cnt": F.count("v").over(w.rowsBetween(-3, 0)),
        "prev_ts": F.lag("timestamp", 1).over(w),
    }
    if seq is not None:
        cols["run"] = seq.running_sum("v")
        cols["first"] = seq.device_min("timestamp")
    else:
        cols["run"] = F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
        cols["first"] = F.min("timestamp").over(Window.partitionBy("device_id"))
    return cols


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, segment=st.integers(min_value=1, max_value=7))
def test_segmented_equals_plain(spark, rows, segment):
    df = _frame(spark, rows)
    plain = df.select("*", *[c.alias(k) for k, c in _columns(plain_window()).items()])
    seq = DeviceSequence(df, before=3, after=2, carry=["v"], minimum=["timestamp"], segment_rows=segment)
    split = seq.apply(lambda w: _columns(w, seq))
    key = ["id"]
    a = sorted(tuple(r) for r in plain.orderBy(*key).collect())
    b = sorted(tuple(r) for r in split.select(*plain.columns).orderBy(*key).collect())
    assert a == b


def test_hot_device_is_split(spark):
    df = _frame(spark, [("hot", m % 50, m % 4) for m in range(300)] + [("cold", 1, 1)])
    seq = DeviceSequence(df, before=1, segment_rows=20)
    assert seq.hot is not None
    segments = seq.framed().where(F.col("device_id") == "hot").select("_seq_segment").distinct().count()
    assert segments > 1


def test_a_segment_of_readings_fits_a_task(spark):
    """A reading with its lamps takes about 600 bytes in a sort; a busy controller's segment must stay far below a task's memory."""
    assert rows_per_segment(spark.range(1)) * 600 <= 500e6
