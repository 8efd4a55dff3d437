"""Explicit schemas for every stored layout and landed response.

Every stored table is positional text: the reader never infers a schema.
"""

from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

# The 14 snapshot columns, in run-file order.
SNAPSHOT_COLUMNS = [
    "Timestamp", "StreamID", "StreamerUserID", "StreamerLoginName",
    "StreamerDisplayName", "StreamerStartTime", "StreamerTitle", "GameID",
    "GameName", "StreamType", "StreamLanguage", "Maturity", "ThumbnailURL",
    "ViewerCount",
]

# Listing-record field feeding each snapshot column after Timestamp.
SNAPSHOT_SOURCE_FIELDS = [
    ("StreamID", "id"), ("StreamerUserID", "user_id"),
    ("StreamerLoginName", "user_login"), ("StreamerDisplayName", "user_name"),
    ("StreamerStartTime", "started_at"), ("StreamerTitle", "title"),
    ("GameID", "game_id"), ("GameName", "game_name"), ("StreamType", "type"),
    ("StreamLanguage", "language"), ("Maturity", "is_mature"),
    ("ThumbnailURL", "thumbnail_url"), ("ViewerCount", "viewer_count"),
]

# The 10 user-profile columns, in stored order.
USER_COLUMNS = [
    "id", "login", "display_name", "type", "broadcaster_type", "description",
    "profile_image_url", "offline_image_url", "view_count", "created_at",
]

SNAPSHOT_KEY = "StreamerUserID"
USER_KEY = "id"
CORRUPT = "_corrupt"


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


SNAPSHOT_SCHEMA = text_schema(SNAPSHOT_COLUMNS)
USER_SCHEMA = text_schema(USER_COLUMNS)

PAGES_SCHEMA = StructType([
    StructField("run_id", StringType(), True),
    StructField("page_no", IntegerType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
    StructField("body", StringType(), True),
])

LOOKUPS_SCHEMA = StructType([
    StructField("id", StringType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
    StructField("body", StringType(), True),
])

LANDING_SCHEMA = StructType([
    StructField("path", StringType(), True),
    StructField("modified_at", TimestampNTZType(), True),
    StructField("content", StringType(), True),
])

REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType(), True),
    StructField("client_id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("requested_at", TimestampNTZType(), True),
    StructField("logged_at", TimestampNTZType(), True),
    StructField("cost", IntegerType(), True),
])

# One listing record. viewer_count and is_mature are typed so that a value of
# another JSON type marks the record corrupt.
LISTING_RECORD = StructType([
    StructField("id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("user_login", StringType(), True),
    StructField("user_name", StringType(), True),
    StructField("started_at", StringType(), True),
    StructField("title", StringType(), True),
    StructField("game_id", StringType(), True),
    StructField("game_name", StringType(), True),
    StructField("type", StringType(), True),
    StructField("language", StringType(), True),
    StructField("is_mature", BooleanType(), True),
    StructField("thumbnail_url", StringType(), True),
    StructField("viewer_count", LongType(), True),
    StructField(CORRUPT, StringType(), True),
])

# One user-lookup record; view_count is typed for the same reason.
USER_RECORD = StructType(
    [StructField(c, StringType(), True) for c in USER_COLUMNS if c != "view_count"]
    + [StructField("view_count", LongType(), True), StructField(CORRUPT, StringType(), True)]
)
