"""Fixed schemas of the landed tables and of the tables the jobs write.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

EVENT_SCHEDULE = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("RoundNumber", T.IntegerType()),
    T.StructField("EventName", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("EventDate", T.TimestampType()),
    T.StructField("EventFormat", T.StringType()),
])

RACE_RESULTS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("RoundNumber", T.IntegerType()),
    T.StructField("DriverNumber", T.StringType()),
    T.StructField("Abbreviation", T.StringType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("GridPosition", T.StringType()),
    T.StructField("Position", T.StringType()),
    T.StructField("Points", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

QUALIFYING = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("RoundNumber", T.IntegerType()),
    T.StructField("Abbreviation", T.StringType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("Position", T.DoubleType()),
    T.StructField("entry_order", T.IntegerType()),
])

PREDICTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("race_name", T.StringType()),
])

# The typed results fact table, one row per race and driver result.
RESULTS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("circuitId", T.StringType()),
    T.StructField("raceName", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("driverId", T.StringType()),
    T.StructField("constructorId", T.StringType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]
# What the calendar adds to a result.
CALENDAR_COLUMNS = ["circuitId", "raceName", "date"]

FORM_COLUMNS = [
    "driver_form_points",
    "driver_form_position",
    "avg_positions_gained",
    "constructor_form_points",
]

# The training table: results plus label and form.
FEATURES = T.StructType(RESULTS.fields + [
    T.StructField("is_winner", T.IntegerType()),
    T.StructField("positions_gained", T.IntegerType()),
    T.StructField("driver_form_points", T.DoubleType()),
    T.StructField("driver_form_position", T.DoubleType()),
    T.StructField("avg_positions_gained", T.DoubleType()),
    T.StructField("constructor_form_points", T.DoubleType()),
])

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

# Model inputs, in the order the classifier sees them.
MODEL_INPUTS = [
    "grid",
    "driver_form_points",
    "driver_form_position",
    "constructor_form_points",
    "avg_positions_gained",
]

LABEL = "is_winner"

PREDICTION = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("driver", T.StringType()),
    T.StructField("win_probability", T.DoubleType()),
])
