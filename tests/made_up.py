"""Test data generators. All ids, titles, reviews and deliberately invalid values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.schemas import LIKES, REVIEWS, TOPICS, WATCHES, Topic
from reelmill.sources.exports import EXPORTS

HOT_USER, HOT_MOVIE = 7, 3
USERS = [*range(1, 41), -5, 2**31 - 1]
MOVIES = [*range(30), -2]

# The stored events span a daylight saving time transition and a week boundary (Monday).
STORED_FROM = datetime(2024, 3, 8, tzinfo=UTC)
BACKLOG_FROM = datetime(2024, 4, 30, tzinfo=UTC)

BAD_IDS = [None, "", "guest", "7e2", ".5", "2147483648", "1 2", "１２", "\x0b7"]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-05-01T10:00:00",
    "2024-05-01 24:00:00",
]
BAD_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "7",
    "null",
    '{"user_id": "1"',
    '{"user_id": "1"} and more',
]
REVIEW_TEXTS = [
    None,
    "",
    "Très TRÈS bien!",
    'a "long"\nslow\\film',
    "slow-slow FILM",
    "映画映画 ok",
]

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_FACTORS = {"id": pa.int64(), "features": pa.list_(pa.float32())}
_TYPES = {
    **{
        export.line_table: {"line_no": pa.int64(), "line_text": _TEXT}
        for export in EXPORTS
    },
    **{
        topic.table: dict.fromkeys(topic.fields, _TEXT)
        | {"kafka_timestamp": _INSTANT, "event_time": _INSTANT}
        for topic in TOPICS
    },
    "topic_messages": {
        "topic": _TEXT,
        "partition_no": pa.int32(),
        "offset_no": pa.int64(),
        "payload": _TEXT,
        "kafka_timestamp": _INSTANT,
    },
    "user_factors": _FACTORS,
    "item_factors": _FACTORS,
    "service_requests": {
        "request_id": pa.int64(),
        "kind": _TEXT,
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "top_n": pa.int32(),
    },
}


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    column_types = _TYPES[table_name]
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as two Parquet files. Tables missing from `tables` are written empty."""
    for name in _TYPES:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            arrow_table = to_arrow_table(name, tables.get(name, [])[part::2])
            pq.write_table(
                arrow_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)


def write_exports(export_dir: Path) -> str:
    """Write the four text exports with a few lines each."""
    file_contents = {
        "ratings.dat": "1::10::4.5::100\n \t\n 1::10::2::200::surplus\n2::::n/a\n1,10,5,300",
        "movies.dat": '10::Kiln, The (1998)::Drama|War\r\n010::"Été: again \r\n11::::Drama\r\n',
        "title.basics.tsv": "tconst\ttitleType\n"
        'tt1\tmovie\t"Open\tx\t0\t1998\t\\N\t90\tDrama\n'
        "tconst\ttitleType\n"
        "tt2\tshort\tUnrated\tx\t0\t\\N\n"
        "\\N\tmovie\tKeyless\n",
        "title.ratings.tsv": "tconst\taverageRating\ntt1\t7.5\t3\ntt1\t8\nTT2\t5\t1\n\\N\t1\t1\n",
    }
    export_dir.mkdir()
    for name, text in file_contents.items():
        (export_dir / name).write_bytes(text.encode())
    return str(export_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all tables, with many ties. One user and one movie each have a third of events."""
    rng = Random(11)
    event_counts = {WATCHES: 900, LIKES: 300, REVIEWS: 150}
    tables = {
        topic.table: _generate_stored_events(rng, topic, n)
        for topic, n in event_counts.items()
    }
    return tables | {
        "topic_messages": _generate_messages(rng, replayed=tables[WATCHES.table][:20]),
        "rating_lines": _add_line_numbers(_generate_rating_lines(rng)),
        "movie_lines": _add_line_numbers(_generate_movie_lines(rng)),
        "title_basics_lines": _add_line_numbers(_generate_title_basics_lines(rng)),
        "title_rating_lines": _add_line_numbers(_generate_title_rating_lines(rng)),
        "user_factors": _generate_factors(rng, [*USERS[4:], 2**40]),
        "item_factors": _generate_factors(rng, [*MOVIES[2:-3], 77]),
        "service_requests": _generate_requests(rng),
    }


def _pick_skewed_id(rng: Random, ids: list[int], hot_id: int) -> int:
    return hot_id if rng.random() < 1 / 3 else rng.choice(ids)


def _random_id_string(rng: Random, ids: list[int], hot_id: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(BAD_IDS)
    id_format = rng.choice(["{}"] * 20 + [" {} ", "{:03}", "{:+}", "{}.", "{}.9"])
    return id_format.format(_pick_skewed_id(rng, ids, hot_id))


def _generate_event(rng: Random, topic: Topic, start: datetime) -> tuple:
    event_time = start + timedelta(
        days=rng.randrange(5), minutes=15 * rng.randrange(24)
    )
    lag_seconds = rng.choice(
        [0, 0.25, 2, 2, 3_600, 3_600.5, 200_000, -60, -3_600, -5_000]
    )
    arrival_time = event_time + timedelta(seconds=lag_seconds)
    if rng.random() < 0.02:
        event_time = event_time.replace(year=rng.choice([1969, 2077]))
    time_text = event_time.strftime(
        rng.choice(["%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S"])
    )
    if rng.random() < 0.06:
        event_time = None
        time_text = rng.choice(BAD_TIMES)
    ids = _random_id_string(rng, USERS, HOT_USER), _random_id_string(
        rng, MOVIES, HOT_MOVIE
    )
    extra_values = (rng.choice(REVIEW_TEXTS) for _ in topic.extra_fields)
    return (*ids, *extra_values, time_text, arrival_time, event_time)


def _generate_stored_events(rng: Random, topic: Topic, n: int) -> list[tuple]:
    events = [_generate_event(rng, topic, STORED_FROM) for _ in range(n)]
    return events + events[:10] + events[:1] * 20


def _generate_messages(rng: Random, replayed: list[tuple]) -> list[tuple]:
    topics = rng.choices(TOPICS, weights=[6, 3, 1], k=700)
    events = [(topic, _generate_event(rng, topic, BACKLOG_FROM)) for topic in topics]
    events += [(WATCHES, (*event[:-2], BACKLOG_FROM, None)) for event in replayed]
    produced = [
        ("movie-searches", "{}", BACKLOG_FROM),
        ("Movie-Stream", "{}", BACKLOG_FROM),
    ]
    for topic, (*values, arrival_time, _) in events + events[:40]:
        body = dict(zip(topic.fields, values, strict=True))
        body |= rng.choice(
            [{}] * 8 + [{"user_id": HOT_USER}, {"device": {"user_id": "1"}}]
        )
        payload = json.dumps(body, sort_keys=rng.random() < 0.1, ensure_ascii=False)
        is_malformed = rng.random() < 0.05
        produced.append(
            (
                topic.name,
                rng.choice(BAD_PAYLOADS) if is_malformed else payload,
                arrival_time,
            )
        )
    messages, last_offsets = [], {}
    for topic_name, payload, arrival_time in sorted(
        produced, key=lambda message: message[2]
    ):
        topic_partition = topic_name, rng.randrange(2)
        offset_step = rng.choice([1] * 30 + [2, 3, 64, 200, 2**21])
        last_offsets[topic_partition] = (
            last_offsets.get(topic_partition, 2**32 - 20) + offset_step
        )
        messages.append(
            (*topic_partition, last_offsets[topic_partition], payload, arrival_time)
        )
    return messages


def _add_line_numbers(lines: list[str]) -> list[tuple]:
    return [
        (3 * index, line) for index, line in enumerate(["", *lines, " \t"], start=1)
    ][::-1]


def _generate_rating_lines(rng: Random) -> list[str]:
    ratings = ["0.5", "3", "3.1", "4.5", "5.0"] * 6 + [
        "0.4",
        "11",
        "NaN",
        "n/a",
        "4.",
        " 4",
        "",
    ]
    timestamps = ["0", "1600000000", "1700000000", "9999999999"] * 6 + [
        "12345678901",
        "-1",
        "",
    ]
    records = (
        (
            _random_id_string(rng, USERS, HOT_USER) or "",
            _random_id_string(rng, MOVIES, HOT_MOVIE) or "",
            rng.choice(ratings),
            rng.choice(timestamps),
        )
        for _ in range(600)
    )
    equal_ratings = [f"{user}::51::3.1::5" for user in (1, 2, 3)]
    return [
        *map("::".join, records),
        *equal_ratings,
        "1,2,3,4",
        "3::9",
        "1::50::2::5::extra",
        ":::::",
    ]


def _generate_movie_lines(rng: Random) -> list[str]:
    genres = ["Drama", "Drama|Comedy", "comedy|Drama|Drama", "|War|", "", "Épopée|War"]
    valid_lines = [
        f"{i}::Kiln {i}, The ({1990 + i % 3})::{rng.choice(genres)}"
        for i in MOVIES[:25]
    ]
    return valid_lines + [
        '04::  "Open: quote, An (1991) ::War::surplus',
        "5.0::::Drama",
        "6::ÉTÉ (1990)",
        "8::No year::Drama",
        "8::No year::Drama",
        "60:: ::",
        "guest::Nobody (2000)::Drama",
        "::No id",
        "9",
    ]


def _generate_title_basics_lines(rng: Random) -> list[str]:
    header = "\t".join(EXPORTS[2].fields)
    titles = [f"the KILN {i}" for i in range(12)] + [
        'An "Open: quote',
        "été",
        "ÉtÉ",
        "\\N",
    ]
    lines = [
        f"tt{rng.randrange(150)}\t{rng.choice(['movie'] * 4 + ['short', 'Movie'])}\t"
        f"{rng.choice(titles)}\tx\t0\t{rng.choice([1990, 1991, 1992])}\t\\N\t90\t"
        + rng.choice(["Drama", "Drama,War", "War,,War", "\\N", "drama\tsurplus"])
        for _ in range(200)
    ]
    null_key_line = "\\N\tmovie\tThe Kiln 1\tx\t0\t1991"
    return [
        header,
        *lines,
        header,
        null_key_line,
        "tt500",
        *["tt1\tshort\tRepeated"] * 12,
    ]


def _generate_title_rating_lines(rng: Random) -> list[str]:
    header = "\t".join(EXPORTS[3].fields)
    averages = ["7.5", "7.50", "9", "10.0"] * 3 + ["NaN", "\\N", ""]
    votes = ["100", "250"] * 4 + ["99", "1e3", "1" * 19]
    lines = [
        f"tt{_pick_skewed_id(rng, list(range(170)), 1)}\t{rng.choice(averages)}\t{rng.choice(votes)}"
        for _ in range(250)
    ]
    return [header, *lines, header, "TT2\t9.9\t900", "\\N\t9.9\t900", "tt3"]


def _generate_factors(rng: Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.randint(-255, 255) / 256 for _ in range(10)] for _ in ids]
    vectors[1] = [0.0] * 10
    vectors[5] = vectors[9] = vectors[13] = vectors[4]
    vectors[6] = [2 * component for component in vectors[4]]
    return list(zip(ids, vectors, strict=True))


def _generate_requests(rng: Random) -> list[tuple]:
    kinds = ["movies_for_user", "users_for_movie", "similar_users"] * 5 + ["other"]
    requests = []
    for request_id in range(150):
        kind = rng.choice(kinds)
        user_id = _pick_skewed_id(rng, [*USERS, None, 999, 2**40], HOT_USER)
        movie_id = _pick_skewed_id(rng, [*MOVIES, None, 77], HOT_MOVIE)
        ids = (None, movie_id) if kind == "users_for_movie" else (user_id, None)
        requests.append(
            (request_id, kind, *ids, rng.choice([None, None, 1, 3, 12, 50, 0, -1]))
        )
    return requests
