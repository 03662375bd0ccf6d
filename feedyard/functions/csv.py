"""CSV decoding of response bodies, as Spark expressions.

A landed response holds a whole CSV document in one string.  These
expressions split it into records, split records into fields and bind the
fields to names through the document's own header row, so a body whose
columns are reordered, extended or missing one still decodes by name.
All of it runs inside the JVM; nothing is parsed in Python.

Quoting follows RFC 4180: a field in double quotes may hold commas,
line breaks and doubled quotes (read as one quote).  Records end at LF or
CRLF outside quotes.  Blank lines are not records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.specs import CSV_NULL_TOKENS, FLOAT_MAX

# One record: runs of unquoted text or quoted sections, up to a line break
# outside quotes.  Possessive quantifiers keep the regex engine from
# backtracking over long bodies.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+(?:""[^"]*+)*+")++'

# One field with the comma in front of it.  Records are matched with a comma
# put in front, so no match is ever empty: after an empty match the regex
# engine moves on one character, which would swallow the next comma.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Text a decimal number may have: sign, digits with an optional point, an
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def records(body: Column) -> Column:
    """All records of a CSV document, header included, as array<string>."""
    return F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)


def unquote(field: Column) -> Column:
    """Field text without its enclosing quotes, doubled quotes read as one."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"') & (F.length(field) >= 2), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """The fields of one record, unquoted, as array<string>."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), unquote)


def null_token(value: Column) -> Column:
    """NULL for the feed's null tokens, else the text itself."""
    return F.when(value.isin(*CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def values(record: Column) -> Column:
    """The fields of one record with null tokens mapped to NULL; only fields in quotes are unquoted."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(found, lambda field: F.when(field.startswith('"'), null_token(unquote(field))).otherwise(null_token(field)))


def field_at(values: Column, position: Column) -> Column:
    """Field at a 0-based position, NULL for a negative one or one past the end."""
    return F.get(values, position)


def header_positions(header: Column, names: list[str]) -> list[Column]:
    """0-based position of each name in the header, -1 when it is absent."""
    return [F.array_position(header, F.lit(n)).cast("int") - 1 for n in names]


def is_decimal(text: Column) -> Column:
    """True when the text is a decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """Decimal text to a double; NULL for NULL or text that is not a number."""
    return F.when(is_decimal(text), text.try_cast("double"))


# A number that is decimal and in range for sure.
PLAIN_NUMBER = r"(?:-?[0-9]{1,30}+(?:\.[0-9]{1,30}+)?+)?+"


def plain_numbers(texts: list[Column]) -> Column:
    """True only if ``number_problem`` finds nothing in any of the texts, told by one search.

    The pattern counts the commas, so a text with a comma of its own never passes.
    """
    joined = F.array_join(F.array(*texts), ",", "")
    return joined.rlike(f"^{PLAIN_NUMBER}(?:,{PLAIN_NUMBER}){{{len(texts) - 1}}}\\z")


def number_problem(text: Column) -> Column:
    """Why a numeric field cannot be stored as a single-precision float."""
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(~is_decimal(text), F.lit("unparseable"))
            .when(F.abs(text.try_cast("double")) > F.lit(FLOAT_MAX), F.lit("out_of_range")))


# Date and time of an ISO-8601 instant; a cast alone also takes a bare year or hour.
INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"


def instant_problem(text: Column) -> Column:
    """Why an instant field cannot be stored as a timestamp."""
    return F.when(text.isNotNull() & (~text.rlike(INSTANT) | text.try_cast("timestamp").isNull()), F.lit("unparseable"))


def short_texts(texts: list[Column], limit: int) -> Column:
    """True only if ``text_problem`` finds nothing in any of the texts: all of them together are within the limit."""
    return F.octet_length(F.concat_ws("", *texts)) <= limit


def text_problem(text: Column, limit: int) -> Column:
    """Why a text field cannot be stored under a length limit."""
    return F.when(F.length(text) > limit, F.lit("too_long"))
