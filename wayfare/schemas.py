"""Declared schemas of the raw inputs and of every table the jobs write."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRACK_LINES = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("value", StringType()),
    StructField("file_modified", TimestampType()),
])

LABEL_ROWS = StructType([
    StructField("file_path", StringType()),
    StructField("start_time", StringType()),
    StructField("end_time", StringType()),
    StructField("transport_mode", StringType()),
])

POINTS = StructType([
    StructField("user_id", StringType()),
    StructField("traj_id", StringType()),
    StructField("seq", IntegerType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("altitude_ft", DoubleType()),
    StructField("day_serial", DoubleType()),
    StructField("timestamp", TimestampType()),
])

INTERVALS = StructType([
    StructField("user_id", StringType()),
    StructField("start_ts", TimestampType()),
    StructField("end_ts", TimestampType()),
    StructField("mode", StringType()),
])

# The nine per-segment features, in the slot order of the feature vector.
FEATURES = [
    "total_distance_m",
    "max_speed",
    "median_speed",
    "var_speed",
    "mean_accel",
    "max_accel",
    "stop_duration_seconds",
    "duration_seconds",
    "mean_speed_calculated",
]

_MEASURES = [
    StructField("total_distance_m", DoubleType()),
    StructField("max_speed", DoubleType()),
    StructField("median_speed", DoubleType()),
    StructField("var_speed", DoubleType()),
    StructField("mean_accel", DoubleType()),
    StructField("max_accel", DoubleType()),
    StructField("stop_duration_seconds", DoubleType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("duration_seconds", LongType()),
    StructField("mean_speed_calculated", DoubleType()),
]

SEGMENTS = StructType([
    StructField("user_id", StringType()),
    StructField("traj_id", StringType()),
    StructField("mode", StringType()),
    *_MEASURES,
])

UNLABELLED_SEGMENTS = StructType([
    StructField("user_id", StringType()),
    StructField("traj_id", StringType()),
    *_MEASURES,
])

SCORES = StructType([
    StructField("model", StringType()),
    StructField("accuracy", DoubleType()),
    StructField("f1", DoubleType()),
])

TRACK_FILE_SUMMARY = StructType([
    StructField("file_path", StringType()),
    StructField("user_id", StringType()),
    StructField("traj_id", StringType()),
    StructField("n_lines", LongType()),
    StructField("n_points", LongType()),
    StructField("n_rejected", LongType()),
    StructField("n_blank", LongType()),
    StructField("first_fix", TimestampType()),
    StructField("last_fix", TimestampType()),
    StructField("file_modified", TimestampType()),
    StructField("crlf", BooleanType()),
])
