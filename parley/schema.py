"""Schemas, verdict and route names, and transcript markers."""

from pyspark.sql import types as T

# Verdicts of the ban-on-first-offence rule.
VERDICT_OK = "ok"
VERDICT_BANNED_WORD = "banned_word"
VERDICT_USER_BANNED = "user_banned"

# Routes: a message goes to the banned output when its text holds a term,
# whatever its author's ban status.
ACCEPTED = "accepted"
BANNED = "banned"

# Transcript markers: blocked lines are wrapped in red terminal colour codes.
ANSI_RED = "\u001b[31m"
ANSI_RESET = "\u001b[0m"
TRANSCRIPT_SEPARATOR = " || "
NOTICE_BANNED_WORD = "Message contains banned word"
NOTICE_USER_BANNED = "User Banned"

# The six message fields in their positional order, as columns of a chat table.
MESSAGE_COLUMNS = ["target", "msg_id", "date_text", "flag", "user_name", "text"]

# Keys of the JSON payload that carries one message, in the same order.
PAYLOAD_KEYS = ["target", "id", "date", "flag", "user", "text"]

CHAT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("target", T.IntegerType(), True),
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("date_text", T.StringType(), True),
        T.StructField("flag", T.StringType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Every payload field read as text, plus the slot that receives a value that
# is not a JSON object.
PAYLOAD_TEXT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in PAYLOAD_KEYS]
    + [T.StructField("_corrupt_record", T.StringType(), True)]
)

TERM_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType(), False),
        T.StructField("from_seq", T.LongType(), False),
        T.StructField("terms", T.ArrayType(T.StringType(), True), False),
    ]
)
