"""Declared column types of the input tables.

Readers check that these columns exist and cast them to these types; any
other input column passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_COLUMNS: dict[str, T.DataType] = {
    "VendorID": T.IntegerType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.DoubleType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.IntegerType(),
    "DOLocationID": T.IntegerType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "Airport_fee": T.DoubleType(),
    "source_month": T.StringType(),
}

# Columns the features job cannot run without; the rest of TRIP_COLUMNS is optional.
TRIP_REQUIRED = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
    "PULocationID",
    "DOLocationID",
)

ZONE_COLUMNS: dict[str, T.DataType] = {
    "LocationID": T.IntegerType(),
    "Borough": T.StringType(),
    "Zone": T.StringType(),
    "service_zone": T.StringType(),
}

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

SHAPE_COLUMNS: dict[str, T.DataType] = {
    "shape_id": T.IntegerType(),
    "LocationID": T.IntegerType(),
    "geometry": GEOMETRY,
}

LISTING_COLUMNS: dict[str, T.DataType] = {
    "page_id": T.LongType(),
    "url": T.StringType(),
    "fetched_at": T.TimestampNTZType(),
    "html": T.StringType(),
}

VIDEO_COLUMNS: dict[str, T.DataType] = {
    "video_id": T.LongType(),
    "file_name": T.StringType(),
    "fps": T.DoubleType(),
    "width": T.IntegerType(),
    "height": T.IntegerType(),
    "frame_count": T.IntegerType(),
}

BOX_COLUMNS: dict[str, T.DataType] = {
    "video_id": T.LongType(),
    "frame_idx": T.LongType(),
    "box_idx": T.IntegerType(),
    "cls": T.IntegerType(),
    "x1": T.DoubleType(),
    "y1": T.DoubleType(),
    "x2": T.DoubleType(),
    "y2": T.DoubleType(),
    "conf": T.DoubleType(),
}

KEYPOINT = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("conf", T.DoubleType()),
    ]
)

POSE_COLUMNS: dict[str, T.DataType] = {
    "video_id": T.LongType(),
    "frame_idx": T.LongType(),
    "pose_idx": T.IntegerType(),
    "cls": T.IntegerType(),
    "x1": T.DoubleType(),
    "y1": T.DoubleType(),
    "x2": T.DoubleType(),
    "y2": T.DoubleType(),
    "conf": T.DoubleType(),
    "keypoints": T.ArrayType(KEYPOINT),
}

FORECAST_COLUMNS: dict[str, T.DataType] = {
    "predict_for_ts": T.TimestampNTZType(),
    "predict_for_date": T.DateType(),
    "predict_for_hour": T.IntegerType(),
    "pickup_dow": T.IntegerType(),
    "is_weekend": T.IntegerType(),
    "PU_borough": T.StringType(),
    "PU_zone": T.StringType(),
    "predicted_trips_count": T.DoubleType(),
    "trips_lag_1d": T.DoubleType(),
    "trips_lag_7d": T.DoubleType(),
    "trips_ma_7d": T.DoubleType(),
    "hour_sin": T.DoubleType(),
    "hour_cos": T.DoubleType(),
    "prediction_run_ts": T.TimestampNTZType(),
    "model_name": T.StringType(),
}


def struct_of(columns: dict[str, T.DataType]) -> T.StructType:
    """A nullable StructType with the given columns in order."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns.items()])
