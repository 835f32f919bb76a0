"""Declared schemas of the rating tables; reads never infer types."""

from pyspark.sql import types as T

GRADER_RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("points_scored", T.DoubleType()),
    T.StructField("grader_name", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

COHORT_RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("points_scored", T.DoubleType()),
    T.StructField("grader_name", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])

RUBRIC_KEY = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_order", T.IntegerType()),
    T.StructField("feature", T.StringType()),
])

ITEM_WEIGHTS = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight1", T.DoubleType()),
    T.StructField("weight2", T.DoubleType()),
    T.StructField("weight3", T.DoubleType()),
])

SQUAD_ROSTER = T.StructType([
    T.StructField("participant", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("platoon", T.StringType()),
])

TRIAL_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("participant", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("trial", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("opens_at", T.TimestampType()),
    T.StructField("closes_at", T.TimestampType()),
])

SCHEMAS = {
    "grader_ratings": GRADER_RATINGS,
    "cohort_ratings": COHORT_RATINGS,
    "rubric_key": RUBRIC_KEY,
    "item_weights": ITEM_WEIGHTS,
    "squad_roster": SQUAD_ROSTER,
    "trial_sessions": TRIAL_SESSIONS,
}

# Double columns whose NaN means "missing" and is turned into NULL on read,
# because Spark aggregates do not skip NaN the way they skip NULL.
NAN_AS_NULL = {
    "grader_ratings": ("points_scored",),
    "cohort_ratings": ("points_scored",),
    "item_weights": ("weight1", "weight2", "weight3"),
}
