"""Feed layouts and target table specifications.

A :class:`TableSpec` describes one target: its columns and types, the
natural key it is upserted on, whether that key may be NULL, its surrogate
id column, its audit columns and the text length limits its columns carry.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the earthquake CSV feed, in the order the service sends them.
QUAKE_FEED_COLUMNS = [
    "time", "latitude", "longitude", "depth", "mag", "magType", "nst", "gap",
    "dmin", "rms", "net", "id", "updated", "place", "type", "horizontalError",
    "depthError", "magError", "magNst", "status", "locationSource", "magSource",
]

# The twelve numeric fields of the earthquake feed.
QUAKE_NUMERIC = [
    "latitude", "longitude", "depth", "mag", "nst", "gap", "dmin", "rms",
    "horizontalError", "depthError", "magError", "magNst",
]

# The two instant fields of the earthquake feed.
QUAKE_INSTANTS = ["time", "updated"]

# The text fields of the earthquake feed (stored as varchar(255)).
QUAKE_TEXT = [c for c in QUAKE_FEED_COLUMNS if c not in QUAKE_NUMERIC and c not in QUAKE_INSTANTS]

# Feed names that change on the way into the tables; the rest keep their name.
QUAKE_RENAMES = {
    "magType": "mag_type",
    "horizontalError": "horizontal_error",
    "depthError": "depth_error",
    "magError": "mag_error",
    "magNst": "mag_nst",
    "locationSource": "location_source",
    "magSource": "mag_source",
}

# Null tokens of the CSV feed: these field texts mean "no value".
CSV_NULL_TOKENS = ["", "NA", "NaN", "null"]

# Largest magnitude a single-precision float holds.
FLOAT_MAX = 3.4028235e38

# Default text length limit of the target tables.
TEXT_LIMIT = 255

# The day from which runs load the earthquake warehouse.
WAREHOUSE_CUTOFF = "2000-01-01"


def quake_name(feed_column: str) -> str:
    """Table column name of an earthquake feed field."""
    return QUAKE_RENAMES.get(feed_column, feed_column)


@dataclass(frozen=True)
class TableSpec:
    """Shape and rules of one target table."""

    name: str
    columns: list[tuple[str, str]]
    key: str | None = None
    key_nullable: bool = False
    surrogate: str | None = None
    created: str | None = None
    updated: str | None = None
    limits: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def value_columns(self) -> list[str]:
        """Columns an upsert overwrites: all but key, surrogate and audit."""
        skip = {self.key, self.surrogate, self.created, self.updated}
        return [c for c in self.names if c not in skip]


def _strings(names: str) -> list[tuple[str, str]]:
    return [(n, "string") for n in names.split()]


def _floats(names: str) -> list[tuple[str, str]]:
    return [(n, "float") for n in names.split()]


JOKES = TableSpec(
    name="jokes",
    columns=[("id", "bigint"), ("joke_id", "int"), ("joke_type", "string"),
             ("setup", "string"), ("punchline", "string"), ("created_at", "timestamp")],
    key="joke_id", key_nullable=True, surrogate="id", created="created_at",
    limits={"joke_type": 50},
)

PERSON = TableSpec(
    name="person",
    columns=[("id", "bigint")] + _strings(
        "gender email phone cell nat name_title name_first name_last dob_date dob_age "
        "registered_date registered_age id_name id_value picture_large picture_medium "
        "picture_thumbnail") + [("created_at", "timestamp")],
    key="id_value", key_nullable=True, surrogate="id", created="created_at",
)

PERSON_LOCATION = TableSpec(
    name="person_location",
    columns=[("id", "bigint"), ("user_id", "bigint")] + _strings(
        "street_number street_name city state country postcode coordinates_latitude "
        "coordinates_longitude timezone_offset timezone_description") + [("created_at", "timestamp")],
    key="user_id", key_nullable=True, surrogate="id", created="created_at",
)

PERSON_LOGIN = TableSpec(
    name="person_login",
    columns=[("id", "bigint"), ("user_id", "bigint")] + _strings(
        "uuid username password salt md5 sha1 sha256") + [("created_at", "timestamp")],
    key="user_id", key_nullable=True, surrogate="id", created="created_at",
)

QUAKE_HISTORY = TableSpec(
    name="quake_history",
    columns=[("time", "timestamp")] + _floats("latitude longitude depth mag")
    + [("mag_type", "string")] + _floats("nst gap dmin rms")
    + [("net", "string"), ("id", "string"), ("updated", "timestamp"), ("place", "string"),
       ("type", "string")] + _floats("horizontal_error depth_error mag_error mag_nst")
    + _strings("status location_source mag_source") + [("updated_at", "timestamp")],
)

QUAKE_FACT = TableSpec(
    name="quake_fact",
    columns=[("id", "string"), ("type", "string"), ("status", "string"), ("time", "timestamp"),
             ("mag", "float"), ("mag_type", "string"), ("updated_at", "timestamp")],
    key="id", updated="updated_at",
)

QUAKE_LOCATIONS = TableSpec(
    name="quake_locations",
    columns=[("event_id", "string")] + _floats("latitude longitude")
    + [("place", "string"), ("updated_at", "timestamp")],
    key="event_id", updated="updated_at",
)

QUAKE_OBSERVATIONS = TableSpec(
    name="quake_observations",
    columns=[("event_id", "string")] + _floats(
        "depth nst gap dmin rms horizontal_error depth_error mag_error mag_nst")
    + [("updated_at", "timestamp")],
    key="event_id", updated="updated_at",
)

QUAKE_SOURCES = TableSpec(
    name="quake_sources",
    columns=[("event_id", "string"), ("net", "string"), ("updated", "timestamp"),
             ("location_source", "string"), ("mag_source", "string"), ("updated_at", "timestamp")],
    key="event_id", updated="updated_at",
)

# The 34 leaves of a person result, as dotted JSON paths, in the order the
# feed delivers them.
PERSON_LEAVES = [
    "gender", "name.title", "name.first", "name.last",
    "location.street.number", "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "location.coordinates.latitude",
    "location.coordinates.longitude", "location.timezone.offset",
    "location.timezone.description", "email", "login.uuid", "login.username",
    "login.password", "login.salt", "login.md5", "login.sha1", "login.sha256",
    "dob.date", "dob.age", "registered.date", "registered.age", "phone", "cell",
    "id.name", "id.value", "picture.large", "picture.medium", "picture.thumbnail", "nat",
]

# The joke feed's keys, each required in a loadable body.
JOKE_KEYS = ["id", "type", "setup", "punchline"]
