"""Fixed schemas of the inputs and the stored tables (never inferred)."""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

# Rows of the yearly swipe files, split into fields but not cleaned.
SWIPE_ROWS = T.StructType([
    T.StructField("line_no", L), T.StructField("file_year", I),
    T.StructField("swipe_date", S), T.StructField("swipe_time", S),
    T.StructField("poi_name", S), T.StructField("poi_device", S),
    T.StructField("card_id", S), T.StructField("card_activation", S),
    T.StructField("extra_6", S), T.StructField("extra_7", S),
    T.StructField("card_type", S), T.StructField("more_fields", T.ArrayType(S)),
])

# Raw text lines of a delivered file.
SWIPE_LINES = T.StructType([
    T.StructField("line_no", L), T.StructField("file_year", I), T.StructField("line", S),
])

# When each row of the yearly files arrived, and in which upload.
SWIPE_ARRIVALS = T.StructType([
    T.StructField("line_no", L), T.StructField("upload_id", L), T.StructField("arrived_at", T.TimestampNTZType()),
])

# A batch of visit questions.
VISIT_QUESTIONS = T.StructType([
    T.StructField("question_id", L), T.StructField("kind", S),
    T.StructField("poi_a", S), T.StructField("poi_b", S),
    T.StructField("year", I), T.StructField("month", I), T.StructField("day", D),
])

# The cleaned swipes table: one row per swipe key.
SWIPES = T.StructType([
    T.StructField("source_year", I), T.StructField("card_id", S),
    T.StructField("card_type", S), T.StructField("card_activation", D),
    T.StructField("poi_name", S), T.StructField("poi_device", S),
    T.StructField("swipe_date", D), T.StructField("swipe_time", S),
])
SWIPE_COLUMNS = [f.name for f in SWIPES.fields]
SWIPE_KEY = ["source_year", "card_id", "swipe_date", "swipe_time"]

# Quarantine of refused rows.
REJECTED_ROWS = T.StructType([
    T.StructField("line_no", L), T.StructField("file_year", I), T.StructField("reason", S),
])

# One record per attraction and file year.
_POI_SWIPE = T.StructType([
    T.StructField("swipe_date", D), T.StructField("swipe_time", S),
    T.StructField("card_id", S), T.StructField("poi_device", S),
])
POIS = T.StructType([
    T.StructField("source_year", I), T.StructField("poi_name", S),
    T.StructField("swipes", T.ArrayType(_POI_SWIPE)),
])

# The nine positional fields of a swipe file line, in file order.
LINE_FIELDS = ["swipe_date", "swipe_time", "poi_name", "poi_device", "card_id",
               "card_activation", "extra_6", "extra_7", "card_type"]
