"""Normalising landed IP-location provider responses.

Two providers are supported. The primary answers with a flat JSON object
(``country``, ``region``, ``city``, ``org``); the fallback with an object that
carries ``success``, ``country_code``, ``region``, ``city`` and a nested
``connection`` object (``isp``, ``org``). A response is either accepted as a
whole record or rejected; fields are never mixed between providers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMARY_BODY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("org", T.StringType()),
    ]
)
FALLBACK_BODY = T.StructType(
    [
        T.StructField("success", T.BooleanType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField(
            "connection",
            T.StructType([T.StructField("isp", T.StringType()), T.StructField("org", T.StringType())]),
        ),
    ]
)

PRIMARY = "primary"
FALLBACK = "fallback"

#: A JSON string: no raw control characters, and only the escapes that JSON knows.
JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'

_NUMBER = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
#: Latitude and longitude in one text.
PLACE = rf"^\s*{_NUMBER}\s*,\s*{_NUMBER}\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body: Column | str) -> Column:
    """True when the whole text parses as one JSON object (``{}`` included).

    The parser stops at the end of the first value. As the only element of an
    array and as the only value of an object, a text with anything after its
    object fails at least once. It also takes strings in single quotes and with
    raw control characters, so no quote may be left without the valid strings.
    """
    text = _col(body)
    plain_strings = ~F.regexp_replace(text, JSON_STRING, "").rlike("[\"']")
    alone_in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone_in_object = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone_in_array & alone_in_object & plain_strings, F.lit(False))


def primary_accepted(status: Column | str, body: Column | str) -> Column:
    return F.coalesce((_col(status) == 200) & is_json_object(body), F.lit(False))


def position(provider: Column | str, body: Column | str) -> list[Column]:
    """Latitude and longitude of an accepted body, both null unless both are valid numbers of degrees."""
    parsed = F.from_json(_col(body), "loc string, latitude double, longitude double")
    primary = _col(provider) == PRIMARY

    def degrees(group: int, name: str) -> Column:
        in_text = F.regexp_extract(parsed["loc"], PLACE, group).try_cast("double")
        return F.when(primary, in_text).otherwise(parsed[name])

    latitude, longitude = degrees(1, "latitude"), degrees(2, "longitude")
    valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return [F.when(valid, latitude), F.when(valid, longitude)]
