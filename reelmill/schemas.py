"""Topic definitions and table schemas shared by the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Topic:
    """An event type's topic name, payload fields and destination table."""

    name: str
    table: str
    time_field: str
    extra_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The payload field names. All fields are strings."""
        return ("user_id", "movie_id", *self.extra_fields, self.time_field)

    @property
    def table_schema(self) -> str:
        """The table's DDL schema: payload fields, arrival timestamp and parsed event time."""
        fields = ", ".join(f"{field} string" for field in self.fields)
        return f"{fields}, kafka_timestamp timestamp, event_time timestamp"


# Topic names and payload field names are the wire format agreed with the event producers.
WATCHES = Topic("movie-stream", "stream_watches", "watch_time")
LIKES = Topic("movie-likes", "stream_likes", "liked_at")
REVIEWS = Topic(
    "movie-reviews", "stream_reviews", "reviewed_at", extra_fields=("text",)
)
TOPICS = (WATCHES, LIKES, REVIEWS)

MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, payload string, kafka_timestamp timestamp"
LINE_SCHEMA = "line_no bigint, line_text string"
FACTOR_SCHEMA = "id bigint, features array<float>"
REQUEST_SCHEMA = (
    "request_id bigint, kind string, user_id bigint, movie_id bigint, top_n int"
)
