"""JSON decoding of response bodies, as Spark expressions.

Bodies are parsed into Spark's VARIANT type.  Unlike a struct schema, a
variant keeps what a body really holds: a missing key reads as SQL NULL
while a JSON null reads as a variant null, a number keeps its numeric type
(so a string "12" is told apart from the number 12), and a number read as
text gives its decimal digits (49 reads as '49').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(body: Column) -> Column:
    """The body as a variant, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def json_type(value: Column) -> Column:
    """Type name of a variant value: OBJECT, ARRAY, STRING, BIGINT, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)


def is_object(value: Column) -> Column:
    return json_type(value) == "OBJECT"


def is_array(value: Column) -> Column:
    return json_type(value) == "ARRAY"


def path_of(dotted: str) -> str:
    """JSON path of a dotted key chain, each key quoted."""
    return "$" + "".join(f"['{k}']" for k in dotted.split("."))


def node(value: Column, dotted: str) -> Column:
    """Variant at a dotted key chain; SQL NULL when a key is missing."""
    return F.variant_get(value, path_of(dotted), "variant")


def has_path(value: Column, dotted: str) -> Column:
    """True when the key chain exists, whatever its value (JSON null too)."""
    return node(value, dotted).isNotNull()


def text_at(value: Column, dotted: str) -> Column:
    """Value at a key chain as text: strings as decoded, numbers as digits."""
    return F.try_variant_get(value, path_of(dotted), "string")


def is_int32(value: Column) -> Column:
    """True for a JSON integer (no fraction or exponent) within 32 bits."""
    return ((json_type(value) == "BIGINT")
            & F.try_variant_get(value, "$", "int").isNotNull())


def members(value: Column) -> Column:
    """An object's members as map<string, variant>; NULL for any non-object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def leaf_paths(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """One row per leaf of the JSON objects in column ``value``.

    A leaf is reached through a chain of object keys and holds anything but
    an object: a string, number, boolean, array or null.  Returns the
    ``keep`` columns with ``path`` (keys joined by '.') and ``leaf`` (the
    variant).  Objects are opened one level at a time until none is left,
    so any depth is covered; every level is a narrow step on the executors.
    """
    level = df.select(*keep, F.lit(None).cast("string").alias("path"),
                      members(F.col(value)).alias("kids"), F.col(value).alias("leaf"))
    out = None
    while True:
        leaves = level.filter(F.col("kids").isNull() & F.col("path").isNotNull())
        out = leaves if out is None else out.unionByName(leaves)
        objects = level.filter(F.col("kids").isNotNull())
        if objects.isEmpty():
            return out.select(*keep, "path", "leaf")
        opened = objects.select(*keep, "path", F.explode("kids").alias("k", "v"))
        level = opened.select(
            *keep,
            F.when(F.col("path").isNull(), F.col("k")).otherwise(F.concat_ws(".", "path", "k")).alias("path"),
            members(F.col("v")).alias("kids"),
            F.col("v").alias("leaf"))
