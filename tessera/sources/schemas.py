"""Declared schemas of the landed tables.

Every reader passes one of these, so no job pays for schema inference and nested documents keep their shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, DT, B = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


VISA_CASES = _struct(
    ("case_number", S), ("case_status", S), ("visa_class", S), ("received_date", DT), ("job_title", S),
    ("soc_code", S), ("employer_name", S), ("employer_city", S), ("employer_state", S),
    ("wage_rate_from", D), ("wage_unit", S),
)

EMPLOYER_ALIASES = _struct(("alias", S), ("canonical", S))

POSTS = _struct(("post_id", L), ("ts", TS), ("lang", S), ("user_name", S), ("text", S))

ARTISTS = _struct(
    ("id", S), ("name", S), ("genre_query", S), ("pos", L),
    ("followers", _struct(("href", S), ("total", L))),
    ("popularity", L), ("genres", T.ArrayType(S, True)), ("crawled_at", TS),
)

ALBUM_ITEM = _struct(
    ("id", S), ("name", S), ("album_type", S), ("release_date", S), ("release_date_precision", S),
    ("total_tracks", L), ("artists", T.ArrayType(_struct(("id", S), ("name", S)), True)),
)

ALBUM_PAGES = _struct(
    ("page_id", L), ("artist_id", S), ("artist", S), ("offset", L), ("total", L), ("fetched_at", TS),
    ("items", T.ArrayType(ALBUM_ITEM, True)),
)

TRACKS = _struct(
    ("id", S), ("name", S), ("album_id", S), ("artist", S), ("track_pos", L), ("disc_number", L),
    ("duration_ms", L), ("explicit", B), ("popularity", L),
)

TRACK_LOOKUPS = _struct(("track_id", S), ("looked_up_at", TS), ("status", S), ("popularity", L))

# The eight audio features analysed per track, in report order.
FEATURES = [
    "acousticness", "liveness", "instrumentalness", "speechiness", "danceability", "energy", "valence", "tempo",
]

# The seven features that identify a re-released copy of a track (tempo is not part of it).
FINGERPRINT = FEATURES[:7]

TRACK_FEATURES = _struct(
    ("id", S), ("analysis_url", S), ("track_name", S), ("album", S), ("release_date", S), ("album_id", S),
    ("artist", S), *[(f, D) for f in FEATURES], ("loudness", D), ("key", L), ("mode", L), ("duration_ms", L),
    ("album_pos", L), ("track_pos", L),
)

AUDIO_FEATURES = _struct(
    ("id", S), ("analysis_url", S), *[(f, D) for f in FEATURES], ("loudness", D), ("key", L), ("mode", L),
)

SNAPSHOTS = _struct(("snapshot_date", DT), ("artist", S), ("followers", L), ("popularity", L))

EMPLOYEES = _struct(("id", L), ("first_name", S), ("second_name", S), ("floor", L))

TABLES: dict[str, T.StructType] = {
    "visa_cases": VISA_CASES,
    "employer_aliases": EMPLOYER_ALIASES,
    "posts": POSTS,
    "artists": ARTISTS,
    "album_pages": ALBUM_PAGES,
    "tracks": TRACKS,
    "track_lookups": TRACK_LOOKUPS,
    "track_features": TRACK_FEATURES,
    "audio_features": AUDIO_FEATURES,
    "snapshots": SNAPSHOTS,
    "employees": EMPLOYEES,
}
