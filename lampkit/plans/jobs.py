"""Jobs: each reads the stored tables under a folder, runs one operator chain and returns the
result as a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters; the defaults describe the
reporting period the stored tables cover (May 2025, reported as of 2025-05-31 00:00). Jobs
that maintain a table (snapshots, stream sinks, models) write under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lampkit.functions.columns import DARK_ABOVE, FAULT_ABOVE, ts_lit
from lampkit.operators import alerts as alerts_ops
from lampkit.operators import devices as devices_ops
from lampkit.operators import energy, features, lamps, maintenance, notifications, quality, report, traffic
from lampkit.operators import predictions as predictions_ops
from lampkit.operators import readings as rd
from lampkit.models import failure, isolation_forest, scoring, split
from lampkit.models.registry import ModelRegistry, missing_path
from lampkit.session import new_version_path, shared_root
from lampkit.sources import readings_store, telemetry, training_csv
from lampkit.sources.tables import read_table, readings_from, write_snapshot
from lampkit.streaming import alerts as stream_alerts
from lampkit.streaming import fleet_view as stream_fleet_view
from lampkit.streaming import ingest as stream_ingest
from lampkit.streaming import notifications as stream_notifications
from lampkit.streaming import scoring as stream_scoring
from lampkit.streaming.common import table_source

log = logging.getLogger("lampkit")

#: End of the reporting period of the stored tables; the default "now" of every report.
REPORT_AS_OF = dt.datetime(2025, 5, 31)
#: Time of the previous daily-energy run: readings stored since then are merged as late rows.
DAILY_ENERGY_LAST_RUN = dt.datetime(2025, 5, 30)
#: Bytes of a row group of stored training features, so that many tasks share the rows of a busy controller.
FEATURE_ROW_GROUP = 8 * 2 ** 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


# -- energy ---------------------------------------------------------------------------------

def energy_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 7,
                   watts_per_light: float = energy.WATTS_PER_LIGHT,
                   cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    """What did each controller's lighting consume and cost over the trailing days?"""
    return energy.energy_summary(_readings(spark, tables_dir), as_of, days, watts_per_light, cost_per_kwh)


def energy_intervals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 7,
                     watts_per_light: float = energy.WATTS_PER_LIGHT,
                     cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    return energy.energy_intervals(_readings(spark, tables_dir), as_of, days, watts_per_light, cost_per_kwh)


def energy_by_hour(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 7,
                   watts_per_light: float = energy.WATTS_PER_LIGHT) -> DataFrame:
    return energy.energy_by_hour(_readings(spark, tables_dir), as_of, days, watts_per_light)


def location_energy_rollup(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                           days: float = 7, watts_per_light: float = energy.WATTS_PER_LIGHT,
                           cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    return report.location_energy_rollup(_readings(spark, tables_dir), _table(spark, tables_dir, "devices"), as_of,
                                         days, watts_per_light, cost_per_kwh)


def daily_energy(spark: SparkSession, tables_dir: str, stored_before: dt.datetime | None = DAILY_ENERGY_LAST_RUN,
                 watts_per_light: float = energy.WATTS_PER_LIGHT,
                 cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    """Maintain the per-device daily energy table.

    The table as it stood after the run at ``stored_before`` (readings stored before then) is
    written first; readings stored since are then merged in, recomputing only the device-days
    they touch. The merged table is written as a new version and returned.
    """
    readings = _readings(spark, tables_dir)
    if stored_before is None:
        full = energy.daily_energy(readings, watts_per_light, cost_per_kwh)
        return spark.read.parquet(write_snapshot(full, spark, "daily_energy"))
    cut = ts_lit(stored_before)
    earlier = readings.where(F.col("created_at") < cut)
    late = readings.where(~(F.col("created_at") < cut) | F.col("created_at").isNull())
    stored = spark.read.parquet(write_snapshot(energy.daily_energy(earlier, watts_per_light, cost_per_kwh),
                                               spark, "daily_energy"))
    merged = energy.merge_daily_energy(stored, readings, late, watts_per_light, cost_per_kwh)
    return spark.read.parquet(write_snapshot(merged, spark, "daily_energy"))


# -- traffic and optimisation ------------------------------------------------------------------

def traffic_by_hour(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                    days: float = 7) -> DataFrame:
    return traffic.traffic_by_hour(_readings(spark, tables_dir), as_of, days)


def traffic_by_weekday(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                       days: float = 7) -> DataFrame:
    return traffic.traffic_by_weekday(_readings(spark, tables_dir), as_of, days)


def traffic_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                    days: float = 7) -> DataFrame:
    return traffic.traffic_summary(_readings(spark, tables_dir), as_of, days)


def low_traffic_hours(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 7,
                      factor: float = traffic.LOW_TRAFFIC_FACTOR) -> DataFrame:
    return traffic.low_traffic_hours(_readings(spark, tables_dir), as_of, days, factor)


def energy_suggestions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                       days: float = 7) -> DataFrame:
    return traffic.energy_suggestions(_readings(spark, tables_dir), as_of, days)


def savings_estimate(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 7,
                     watts_per_light: float = energy.WATTS_PER_LIGHT,
                     cost_per_kwh: float = energy.COST_PER_KWH) -> DataFrame:
    return traffic.savings_estimate(_readings(spark, tables_dir), as_of, days, watts_per_light, cost_per_kwh)


def device_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                  days: float = 30) -> DataFrame:
    """The full per-device report, written as a table and returned from it.

    Readings are scanned once into the small per-device-hour activity table, cached while the
    report is written because every section reads it.
    """
    activity = report.device_activity(_readings(spark, tables_dir), as_of, days).persist()
    out = report.report_from_activity(activity, _table(spark, tables_dir, "alerts"),
                                      _table(spark, tables_dir, "devices"), as_of, days)
    path = write_snapshot(out, spark, "device_report")
    activity.unpersist()
    return spark.read.parquet(path)


# -- readings -----------------------------------------------------------------------------------

def filter_readings(spark: SparkSession, tables_dir: str, device_id: str | None = None,
                    start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return rd.filter_readings(_readings(spark, tables_dir), device_id, start, end)


def explode_lamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.explode_lamps(_readings(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.latest_readings(_readings(spark, tables_dir))


def reading_history(spark: SparkSession, tables_dir: str, start: dt.datetime | None = None,
                    end: dt.datetime | None = None, limit: int = 1000,
                    as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    start = start if start is not None else as_of - dt.timedelta(hours=24)
    return rd.reading_history(_readings(spark, tables_dir), start, end, limit)


def chart_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, hours: float = 1,
                 points: int = 100) -> DataFrame:
    return rd.chart_series(_readings(spark, tables_dir), as_of, hours, points)


def scoring_context(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, hours: float = 1,
                    rows: int = 10) -> DataFrame:
    return rd.scoring_context(_readings(spark, tables_dir), as_of, hours, rows)


def reporting_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.reporting_devices(_readings(spark, tables_dir))


def eligible_readings(spark: SparkSession, tables_dir: str, start: dt.datetime | None = None,
                      end: dt.datetime | None = None, min_readings: int = 100,
                      as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    start = start if start is not None else as_of - dt.timedelta(days=30)
    end = end if end is not None else as_of
    return rd.eligible_readings(_readings(spark, tables_dir), start, end, min_readings).select(
        "id", "device_id", "timestamp")


def widen_lamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = rd.widen_lamps(_readings(spark, tables_dir).select("id", "lights"))
    return wide.select(F.col("id").alias("reading_id"), *rd.widened_lamp_names())


def with_context(spark: SparkSession, tables_dir: str,
                 since_created: dt.datetime = dt.datetime(2025, 5, 30)) -> DataFrame:
    """Readings stored since the last scoring run (``since_created``) with their devices' history."""
    return rd.with_context(_readings(spark, tables_dir), since_created)


# -- lamp rules and data quality -------------------------------------------------------------------

def scale_ldr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lamps.scale_ldr(_readings(spark, tables_dir))


def expected_lamp_state(spark: SparkSession, tables_dir: str, dark_above: float = DARK_ABOVE) -> DataFrame:
    return lamps.expected_lamp_state(_readings(spark, tables_dir), dark_above)


def detect_lamp_faults(spark: SparkSession, tables_dir: str, fault_above: float = FAULT_ABOVE) -> DataFrame:
    return lamps.detect_lamp_faults(_readings(spark, tables_dir), fault_above)


def count_lamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lamps.count_lamps(_readings(spark, tables_dir))


def daily_fleet_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_fleet_health(_readings(spark, tables_dir))


def approx_reporting_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_reporting_devices_by_day(_readings(spark, tables_dir))


def ambient_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ambient_quantiles_by_hour(_readings(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, late_seconds: float = 300) -> DataFrame:
    return quality.late_arrivals(_readings(spark, tables_dir), late_seconds)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_messages(_readings(spark, tables_dir))


def clock_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clock_anomalies(_readings(spark, tables_dir))


def lamp_fault_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.lamp_fault_rate_by_location(_readings(spark, tables_dir), _table(spark, tables_dir, "devices"))


# -- maintenance ------------------------------------------------------------------------------------

def lamp_sensor_drift(spark: SparkSession, tables_dir: str, window: int = 10) -> DataFrame:
    """How fast did each lamp's lit sensor value rise before each of its faults?"""
    return maintenance.lamp_sensor_drift(_readings(spark, tables_dir), window)


def repair_outcomes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Did each repair hold, and on how many checks does that rest?"""
    return maintenance.repair_outcomes(_table(spark, tables_dir, "alerts"), _readings(spark, tables_dir), as_of)


def maintenance_worklist(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Which lamps need a visit, or have an alert that can be closed?"""
    return maintenance.maintenance_worklist(_readings(spark, tables_dir), _table(spark, tables_dir, "alerts"),
                                            _table(spark, tables_dir, "devices"), as_of)


def controller_duty_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long was each controller's light on each day, and how much of that in daylight?"""
    return energy.controller_duty_cycle(_readings(spark, tables_dir))


# -- devices ------------------------------------------------------------------------------------------

def register_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = devices_ops.register_devices(_table(spark, tables_dir, "devices"), _table(spark, tables_dir, "device_requests"))
    return spark.read.parquet(write_snapshot(out, spark, "devices"))


def update_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = devices_ops.update_devices(_table(spark, tables_dir, "devices"), _table(spark, tables_dir, "device_requests"))
    return spark.read.parquet(write_snapshot(out, spark, "devices"))


def apply_device_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = devices_ops.apply_device_requests(_table(spark, tables_dir, "devices"),
                                            _table(spark, tables_dir, "device_requests"))
    return spark.read.parquet(write_snapshot(out, spark, "devices"))


def device_lookup(spark: SparkSession, tables_dir: str, device_id: str | None = None) -> DataFrame:
    return devices_ops.device_lookup(_table(spark, tables_dir, "devices"), device_id)


def fleet_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices_ops.fleet_snapshot(_table(spark, tables_dir, "devices"), _readings(spark, tables_dir))


def classify_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices_ops.classify_devices(_table(spark, tables_dir, "devices"), _readings(spark, tables_dir))


def fleet_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices_ops.fleet_bounds(_table(spark, tables_dir, "devices"))


def device_statistics(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                      hours: float = 24) -> DataFrame:
    return devices_ops.device_statistics(_table(spark, tables_dir, "devices"), _readings(spark, tables_dir), as_of,
                                         hours)


def stale_devices(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                  hours: float = 2) -> DataFrame:
    return devices_ops.stale_devices(_table(spark, tables_dir, "devices"), _readings(spark, tables_dir), as_of, hours)


# -- alerts -----------------------------------------------------------------------------------------

def raise_fault_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New fault alerts from the readings; the alert table gains them as a new snapshot."""
    stored = _table(spark, tables_dir, "alerts")
    new = alerts_ops.raise_fault_alerts(_readings(spark, tables_dir), stored)
    path = write_snapshot(new, spark, "new_alerts")
    new = spark.read.parquet(path)
    write_snapshot(stored.unionByName(alerts_ops.as_alert_rows(new)), spark, "alerts")
    return new


def resolve_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = alerts_ops.resolve_alerts(_table(spark, tables_dir, "alerts"), _table(spark, tables_dir, "alert_resolves"))
    return spark.read.parquet(write_snapshot(out, spark, "alerts"))


def list_alerts(spark: SparkSession, tables_dir: str, device_id: str | None = None, status: str | None = None,
                limit: int = 100) -> DataFrame:
    return alerts_ops.list_alerts(_table(spark, tables_dir, "alerts"), device_id, status, limit)


def alert_lookup(spark: SparkSession, tables_dir: str, alert_id: int | None = None) -> DataFrame:
    """One alert by id; without an id, the alert the dashboard shows first (newest open one)."""
    alerts = _table(spark, tables_dir, "alerts")
    if alert_id is None:
        newest = alerts_ops.list_alerts(alerts, status="open", limit=1).select("id")
        return alerts.join(newest, "id", "left_semi")
    return alerts_ops.alert_lookup(alerts, alert_id)


def failure_events(spark: SparkSession, tables_dir: str, device_id: str | None = None) -> DataFrame:
    return alerts_ops.failure_events(_table(spark, tables_dir, "alerts"), device_id)


def fault_uptime(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                 days: float = 30) -> DataFrame:
    return alerts_ops.fault_uptime(_table(spark, tables_dir, "alerts"), _table(spark, tables_dir, "devices"), as_of,
                                   days)


def alert_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts_ops.alert_resolution_times(_table(spark, tables_dir, "alerts"))


def alert_backlog_by_day(spark: SparkSession, tables_dir: str, end_date: dt.date = dt.date(2025, 5, 30)) -> DataFrame:
    return alerts_ops.alert_backlog_by_day(_table(spark, tables_dir, "alerts"), end_date)


def fault_hotspots(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 30,
                   k: int = 20) -> DataFrame:
    return alerts_ops.fault_hotspots(_table(spark, tables_dir, "alerts"), _table(spark, tables_dir, "devices"), as_of,
                                     days, k)


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts_ops.alert_history(_readings(spark, tables_dir), _table(spark, tables_dir, "alert_resolves"),
                                    _table(spark, tables_dir, "alerts"))


def fault_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.fault_notifications(_readings(spark, tables_dir))


def notification_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.notification_text(notifications.fault_notifications(_readings(spark, tables_dir)))


# -- telemetry ingest ---------------------------------------------------------------------------------

def build_readings_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add all stored readings to the store laid out by date (a new one by default) and return the store.

    A store that stands as ``readings.parquet`` in a folder of tables serves all jobs on that folder: reports over
    some days then open only those days, and include the controllers whose clock is wrong.
    """
    return readings_store.add_readings(_readings(spark, tables_dir), store or new_version_path(spark, "readings_by_date"))


def ingest_telemetry(spark: SparkSession, tables_dir: str, store: str | None = None,
                     batch_id: str = "raw_messages", by_date: str | None = None) -> DataFrame:
    """Ingest the landed raw messages as one batch into ``store`` (a new one by default).

    Rejected lines are quarantined, unseen controllers registered in a new registry snapshot
    and accepted messages appended as readings; rerunning the batch adds nothing twice. With ``by_date``,
    the batch's readings also join the store of that path, each under its date.
    """
    store = store or new_version_path(spark, "telemetry_store")
    result = telemetry.ingest_batch(spark, _table(spark, tables_dir, "raw_messages"), _table(spark, tables_dir, "devices"),
                                    store, batch_id, new_version_path(spark, "devices"))
    if by_date:
        readings_store.add_readings(readings_from(result.stored), by_date)
    return result.readings


def telemetry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines ingest refuses, with the reason."""
    return telemetry.rejects(telemetry.parse_messages(_table(spark, tables_dir, "raw_messages")))


def uptime_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.uptime_clock(_table(spark, tables_dir, "raw_messages"))


# -- features and training data --------------------------------------------------------------------------

def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir).select(F.col("id").alias("reading_id"), *features.calendar_columns())


def ambient_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir).select(F.col("id").alias("reading_id"), *features.ambient_columns())


def time_since_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.time_since_start(_readings(spark, tables_dir))


def rolling_stats(spark: SparkSession, tables_dir: str, window_size: int = features.WINDOW_SIZE) -> DataFrame:
    return features.sequence_features(_readings(spark, tables_dir), "rolling", window_size=window_size)


def change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.sequence_features(_readings(spark, tables_dir), "change")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.sequence_features(_readings(spark, tables_dir), "lag")


def lamp_ldr_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = rd.widen_lamps(_readings(spark, tables_dir).select("id", "lights"))
    return wide.select(F.col("id").alias("reading_id"), *features.lamp_ldr_columns())


def lamp_rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = rd.widen_lamps(_readings(spark, tables_dir).select("id", "lights"))
    return wide.select(F.col("id").alias("reading_id"), *features.lamp_rate_columns())


def label_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_failures(_readings(spark, tables_dir)).select(F.col("id").alias("reading_id"),
                                                                         "target_failure")


def label_anomalies(spark: SparkSession, tables_dir: str, k: float = features.ANOMALY_K) -> DataFrame:
    return features.label_anomalies(_readings(spark, tables_dir), k).select(F.col("id").alias("reading_id"),
                                                                             "target_anomaly")


def build_features(spark: SparkSession, tables_dir: str, strict_dropna: bool = False) -> DataFrame:
    """Every per-reading feature with the failure label; with ``strict_dropna``, of the rows without a missing value."""
    return features.build_features(_readings(spark, tables_dir), target="failure", strict_dropna=strict_dropna).drop("lights")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_matrix(_readings(spark, tables_dir)).select("reading_id", "device_id", "features")


def collect_training_dataset(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                             days: float = 30, min_readings: int = 100, device_id: str | None = None,
                             path: str | None = None, start: dt.datetime | None = None,
                             end: dt.datetime | None = None) -> DataFrame:
    """Collect the training set, write it as CSV and return it as read back from the file."""
    data = training_csv.training_dataset(_readings(spark, tables_dir), as_of, days, min_readings, device_id, start, end)
    target = path or new_version_path(spark, "training_csv")
    if not training_csv.export_training_csv(data, target):
        log.info("training set is empty; nothing written")
        return spark.createDataFrame([], training_csv.training_schema())
    written = training_csv.read_training_csv(spark, target)
    summary = training_csv.dataset_summary(written).first()
    log.info("training set %s: %d rows from %s to %s, %d controllers, columns %s", target, summary.total_records,
             summary.first_timestamp, summary.last_timestamp, summary.devices, ", ".join(written.columns))
    return written


def dataset_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 30,
                    min_readings: int = 100) -> DataFrame:
    data = training_csv.training_dataset(_readings(spark, tables_dir), as_of, days, min_readings)
    return training_csv.dataset_summary(data)


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    labelled = features.past_warm_up(features.build_features(_readings(spark, tables_dir), target="failure"))
    out = split.stratified_split(labelled.select(F.col("id").alias("reading_id"),
                                                 F.col("target_failure").alias("label")),
                                 "label", "reading_id", test_size, seed)
    return out.select("reading_id", F.col("label").cast("int").alias("label"), "split")


# -- models and predictions ----------------------------------------------------------------------------------

def _training_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime, days: float,
                       min_readings: int, csv_path: str | None = None) -> DataFrame:
    """Feature rows of the training set (eligible devices, past warm-up) with their failure label.

    With ``csv_path`` the set is read from a training CSV written by the collection job. The features are built once and
    stored, a column each, which takes a fraction of the space of cached vectors. Every later pass reads them from there.
    """
    if csv_path:
        rows = features.feature_rows(readings_from(training_csv.read_training_csv(spark, csv_path)), target="failure")
    else:
        rows = features.training_features(_readings(spark, tables_dir), as_of, days, min_readings)
    return features.as_matrix(spark.read.parquet(write_snapshot(rows, spark, "training_features", row_group_bytes=FEATURE_ROW_GROUP)))


def _registry(spark: SparkSession, tables_dir: str, model: str) -> ModelRegistry:
    """The versions of a model (``failure`` or ``anomaly``) that learned from these tables."""
    tables = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return ModelRegistry(spark, f"{shared_root(spark)}/lampkit/registry/{tables}", model)


def _fit_failure(spark: SparkSession, tables_dir: str, rows: DataFrame, as_of: dt.datetime, test_size: float, seed: int):
    """Train the failure classifier, save it as a new version and put it in service."""
    parts = split.stratified_split(rows, "target_failure", "reading_id", test_size, seed)
    counts = {r["split"]: r["count"] for r in parts.groupBy("split").count().collect()}
    model = failure.train(parts.where(F.col("split") == "train"), features.FEATURE_COLUMNS,
                          label="target_failure", seed=seed)
    registry = _registry(spark, tables_dir, "failure")
    path = registry.save(model.save, as_of, counts.get("train", 0))
    registry.put_in_service(path)
    metrics = failure.evaluate(parts.where(F.col("split") == "test"), model, label="target_failure")
    return path, metrics, counts


def train_failure_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 30,
                        min_readings: int = 100, test_size: float = 0.2, seed: int = 42,
                        csv_path: str | None = None) -> DataFrame:
    """Train, store and evaluate the failure classifier; one row of sizes and test metrics."""
    rows = _training_features(spark, tables_dir, as_of, days, min_readings, csv_path)
    _, metrics, counts = _fit_failure(spark, tables_dir, rows, as_of, test_size, seed)
    out = [(len(features.FEATURE_COLUMNS), int(counts.get("train", 0)), int(counts.get("test", 0)),
            float(metrics["accuracy"]), float(metrics["precision_1"]), float(metrics["recall_1"]),
            float(metrics["f1_1"]))]
    return spark.createDataFrame(out, "n_features int, train_rows bigint, test_rows bigint, accuracy double, "
                                      "precision_1 double, recall_1 double, f1_1 double")


def retrain_failure_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF,
                          test_days: float = 7, days: float = 30, min_readings: int = 100, seed: int = 42) -> DataFrame:
    """Train the failure classifier on newer readings and keep it if it beats the version in service.

    Both are judged on the last ``test_days``, which neither has seen. The version in service is the last one that had
    learned when the test days before these began; if there is none, it is trained first. The new one learns from
    all rows before the test days and is saved as a version in any case.
    """
    registry = _registry(spark, tables_dir, "failure")
    test_start, earlier = as_of - dt.timedelta(days=test_days), as_of - dt.timedelta(days=2 * test_days)
    rows = _training_features(spark, tables_dir, as_of, days, min_readings)

    def learn(before: dt.datetime) -> str:
        known = rows.where(F.col("timestamp") < ts_lit(before))
        model = failure.train(known, features.FEATURE_COLUMNS, label="target_failure", seed=seed)
        return registry.save(model.save, before, known.count())

    if registry.in_service(earlier) is None:
        registry.put_in_service(learn(earlier))
    paths = {"current": registry.in_service(earlier).path, "candidate": learn(test_start)}
    test = rows.where(F.col("timestamp") >= ts_lit(test_start))
    test_rows, saved = test.count(), {e.path: e for e in registry.entries()}
    metrics = {name: failure.evaluate(test, failure.FailureModel.load(spark, path), label="target_failure") if test_rows
               else dict.fromkeys(("accuracy", "precision_1", "recall_1", "f1_1"), 0.0) for name, path in paths.items()}
    best = max(("current", "candidate"), key=lambda name: metrics[name]["f1_1"])
    registry.put_in_service(paths[best])
    out = [(name, saved[path].train_rows, test_rows, *(float(metrics[name][m]) for m in ("accuracy", "precision_1", "recall_1", "f1_1")),
            name == best) for name, path in paths.items()]
    return spark.createDataFrame(out, "model string, train_rows bigint, test_rows bigint, accuracy double, precision_1 double, "
                                      "recall_1 double, f1_1 double, in_service boolean")


def _fit_anomaly(spark: SparkSession, tables_dir: str, rows: DataFrame, as_of: dt.datetime, seed: int):
    """Fit the isolation forest, save it as a new version and put it in service."""
    model, scored = isolation_forest.fit(rows, feature_names=features.FEATURE_COLUMNS, seed=seed)
    registry = _registry(spark, tables_dir, "anomaly")
    path = registry.save(model.save, as_of, scored.count())
    registry.put_in_service(path)
    return path, scored


def train_anomaly_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF, days: float = 30,
                        min_readings: int = 100, seed: int = 42) -> DataFrame:
    """Fit and store the isolation forest on all training feature rows; their scores and flags."""
    rows = _training_features(spark, tables_dir, as_of, days, min_readings).select("reading_id", "features")
    _, scored = _fit_anomaly(spark, tables_dir, rows, as_of, seed)
    return scored.select("reading_id", "anomaly_score", "is_anomaly")


def _scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_matrix(_readings(spark, tables_dir))


def _models_in_service(spark: SparkSession, tables_dir: str, *models: str) -> list[str]:
    """Paths of the versions in service. A model that these tables have no version of yet is trained first."""
    found = {m: _registry(spark, tables_dir, m).in_service() for m in models}
    paths = {m: e.path for m, e in found.items() if e is not None}
    if len(paths) < len(models):
        rows = _training_features(spark, tables_dir, REPORT_AS_OF, 30, 100)
        if "failure" in models and "failure" not in paths:
            paths["failure"], _, _ = _fit_failure(spark, tables_dir, rows, REPORT_AS_OF, 0.2, 42)
        if "anomaly" in models and "anomaly" not in paths:
            paths["anomaly"], _ = _fit_anomaly(spark, tables_dir, rows.select("reading_id", "features"), REPORT_AS_OF, 42)
    return [paths[m] for m in models]


def predict_failure(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every reading past its device's warm-up with a stored failure classifier, by default the one in service."""
    path = model_path or _models_in_service(spark, tables_dir, "failure")[0]
    return failure.predict(_scoring_rows(spark, tables_dir), failure.FailureModel.load(spark, path)).select(
        "reading_id", "prediction", "probability", "failure_probability")


def detect_anomalies(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every reading past its device's warm-up with a stored isolation forest, by default the one in service."""
    path = model_path or _models_in_service(spark, tables_dir, "anomaly")[0]
    return isolation_forest.detect(_scoring_rows(spark, tables_dir), isolation_forest.IsolationForestModel.load(spark, path)).select(
        "reading_id", "anomaly_score", "is_anomaly")


def score_readings(spark: SparkSession, tables_dir: str, failure_model_path: str | None = None,
                   anomaly_model_path: str | None = None, store: str | None = None) -> DataFrame:
    """Score stored readings with both models and append the prediction rows to ``store``.

    Rows already in the store (same reading and type) are not appended again. Without any model path, the versions
    in service are used; a single missing model disables only its own predictions.
    """
    if failure_model_path is None and anomaly_model_path is None:
        failure_model_path, anomaly_model_path = _models_in_service(spark, tables_dir, "failure", "anomaly")
    fm, am = scoring.load_models(spark, failure_model_path, anomaly_model_path)
    new = scoring.score_rows(_scoring_rows(spark, tables_dir), fm, am)
    store = store or new_version_path(spark, "predictions")
    try:
        existing = spark.read.parquet(store).select("reading_id", "prediction_type")
        new = new.join(existing, ["reading_id", "prediction_type"], "left_anti")
    except AnalysisException as error:
        if not missing_path(error):
            raise
    new.write.mode("append").parquet(store)
    return spark.read.parquet(store)


def list_predictions(spark: SparkSession, tables_dir: str, prediction_type: str | None = None,
                     limit: int = 100) -> DataFrame:
    return predictions_ops.list_predictions(_table(spark, tables_dir, "predictions"), prediction_type, limit)


def latest_predictions(spark: SparkSession, tables_dir: str, prediction_type: str | None = None) -> DataFrame:
    return predictions_ops.latest_predictions(_table(spark, tables_dir, "predictions"), prediction_type)


def failure_prediction_hits(spark: SparkSession, tables_dir: str, horizon_hours: float = 24) -> DataFrame:
    return predictions_ops.failure_prediction_hits(_table(spark, tables_dir, "predictions"),
                                                   _table(spark, tables_dir, "alerts"), horizon_hours)


# -- streams ------------------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_version_path(spark, f"streams/{name}")
    return f"{root}/out", f"{root}/checkpoint"


def ingest_telemetry_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                            checkpoints: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously ingest the landed raw messages (run here until caught up)."""
    out, ck = _stream_dirs(spark, "ingest")
    paths = stream_ingest.IngestPaths(store or out, checkpoints or ck)
    stored = stream_ingest.ingest_stream(spark, table_source(tables_dir, "raw_messages"),
                                         _table(spark, tables_dir, "devices"), paths, max_files_per_trigger)
    return stored.select(*telemetry.READING_COLUMNS)


def alert_stream(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one open fault alert per lamp over streams of readings and resolve requests."""
    default_out, default_ck = _stream_dirs(spark, "alerts")
    return stream_alerts.run_alert_stream(
        spark, table_source(tables_dir, "readings"), table_source(tables_dir, "alert_resolves"),
        _table(spark, tables_dir, "alerts"), out or default_out, checkpoint or default_ck, max_files_per_trigger)


def notification_stream(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each fault notice once from the stream of readings."""
    default_out, default_ck = _stream_dirs(spark, "notifications")
    return stream_notifications.run_notification_stream(
        spark, table_source(tables_dir, "readings"), out or default_out, checkpoint or default_ck, max_files_per_trigger)


def live_fleet_view(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Keep each controller's newest reading and the dashboard's panels current from the stream of readings."""
    default_out, default_ck = _stream_dirs(spark, "fleet_view")
    return stream_fleet_view.run_fleet_view(spark, table_source(tables_dir, "readings"), out or default_out, checkpoint or default_ck,
                                            max_files_per_trigger, _table(spark, tables_dir, "devices"), as_of)


def scoring_stream(spark: SparkSession, tables_dir: str, failure_model_path: str | None = None,
                   anomaly_model_path: str | None = None, out: str | None = None, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score newly stored readings with both models as they arrive, by default with the versions in service."""
    if failure_model_path is None and anomaly_model_path is None:
        failure_model_path, anomaly_model_path = _models_in_service(spark, tables_dir, "failure", "anomaly")
    default_out, default_ck = _stream_dirs(spark, "scoring")
    return stream_scoring.run_scoring_stream(
        spark, table_source(tables_dir, "readings"), out or default_out, checkpoint or default_ck,
        failure_model_path, anomaly_model_path, max_files_per_trigger)


def lamp_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-lamp lit and fault history, for replacement planning."""
    return lamps.lamp_health(_readings(spark, tables_dir))
