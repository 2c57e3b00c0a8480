"""Table and message schemas.

Every timestamp is zone-less (``TIMESTAMP_NTZ``) and read as UTC. LDR and ambient values are
0..100 where a higher value means darker.
"""

from __future__ import annotations

from pyspark.sql import types as T

LAMP = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("ldr_value", T.DoubleType()),
    T.StructField("ldr_raw", T.IntegerType()),
    T.StructField("ir_sensor", T.BooleanType()),
    T.StructField("light_state", T.BooleanType()),
    T.StructField("fault_detected", T.BooleanType()),
    T.StructField("sms_sent", T.BooleanType()),
])

LAMPS = T.ArrayType(LAMP)

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("ambient_light", T.DoubleType()),
    T.StructField("ambient_light_raw", T.IntegerType()),
    T.StructField("gps_latitude", T.DoubleType()),
    T.StructField("gps_longitude", T.DoubleType()),
    T.StructField("gps_valid", T.BooleanType()),
    T.StructField("lights", LAMPS),
    T.StructField("is_dark", T.BooleanType()),
    T.StructField("active_lights_count", T.IntegerType()),
    T.StructField("faulty_lights_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("configuration", T.StringType()),
])

ALERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("light_id", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("resolved_at", T.TimestampNTZType()),
])

ALERT_RESOLVES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("alert_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

DEVICE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("configuration", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("prediction_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("prediction_value", T.DoubleType()),
    T.StructField("prediction_label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("features", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

#: Fields of a device row that an update request may patch, in registry column order.
PATCHABLE_DEVICE_FIELDS = ("name", "location_name", "latitude", "longitude", "status", "configuration")

#: Stored tables by name.
TABLES = {
    "readings": READINGS,
    "raw_messages": RAW_MESSAGES,
    "devices": DEVICES,
    "alerts": ALERTS,
    "alert_resolves": ALERT_RESOLVES,
    "device_requests": DEVICE_REQUESTS,
    "predictions": PREDICTIONS,
}
