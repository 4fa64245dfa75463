"""Reading the JSON envelope of a saved service response, JVM-side.

A body is one JSON object whose single root key (``GET_STATS_DATA``,
``GET_META_INFO``, or another on errors) holds ``RESULT.STATUS`` and
``RESULT.ERROR_MSG``. Data pages add ``STATISTICAL_DATA``; metadata adds
``METADATA_INF``. Fields that may be "one object or an array" are read as raw
JSON text first and parsed again with a top-level array schema, which wraps a
lone object into a one-element array.

Numbers that steer control flow (status, cursor, totals) are read as text and
cast with ``try_cast`` so that an unexpected JSON type never nulls the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str, types: dict | None = None) -> T.StructType:
    types = types or {}
    return T.StructType([T.StructField(n, types.get(n, S), True) for n in names])


# Value of the root key, with only the fields any operator reads.
ROOT_SCHEMA = T.StructType([
    T.StructField("RESULT", _struct("STATUS", "ERROR_MSG")),
    T.StructField("STATISTICAL_DATA", T.StructType([
        T.StructField("RESULT_INF", _struct("TOTAL_NUMBER", "NEXT_KEY")),
        T.StructField("DATA_INF", _struct("VALUE")),
    ])),
    T.StructField("METADATA_INF", T.StructType([
        T.StructField("CLASS_INF", _struct("CLASS_OBJ")),
    ])),
])
BODY_SCHEMA = T.MapType(S, ROOT_SCHEMA)
# The root key's result only: enough to triage a response, and cheaper to
# parse because page contents are skipped rather than copied out as text.
STATUS_SCHEMA = T.MapType(S, T.StructType([T.StructField("RESULT", _struct("STATUS", "ERROR_MSG"))]))

# One wire observation; every field is kept as text.
WIRE_OBSERVATION = T.ArrayType(_struct("@tab", "@cat01", "@area", "@time", "@unit", "$"))
# One dimension of the catalog; CLASS is "one or many" and read as text.
CLASS_OBJECT = T.ArrayType(_struct("@id", "@name", "CLASS"))
# One member of a dimension.
CLASS_MEMBER = T.ArrayType(_struct("@code", "@name", "@level", "@parentCode"))

# Outcomes of a response.
OK, RETRYABLE, FATAL = "ok", "retryable", "fatal"
# Body statuses meaning success (1: no matching rows) and temporary failure.
OK_STATUSES = [0, 1, 2]
RETRY_STATUSES = [200, 201, 202, 203, 299]


def parse_body(body: Column, schema: T.MapType = BODY_SCHEMA) -> Column:
    """The body as a map from root key to root object; NULL unless a JSON object.

    Every caller builds the identical expression, so within one projection
    Spark evaluates it once (common subexpression elimination).
    """
    return F.from_json(body, schema)


def parse_root(body: Column, schema: T.MapType = BODY_SCHEMA) -> Column:
    """The value of the body's first root key as a struct."""
    return F.try_element_at(F.map_values(parse_body(body, schema)), F.lit(1))


def body_is_object(body: Column, schema: T.MapType = BODY_SCHEMA) -> Column:
    """True when the body parses as a JSON object (possibly empty)."""
    return parse_body(body, schema).isNotNull()


def body_status(root: Column) -> Column:
    return root["RESULT"]["STATUS"].try_cast("int")


def error_message(root: Column) -> Column:
    return root["RESULT"]["ERROR_MSG"]


def outcome(http_status: Column, body: Column, status: Column, schema: T.MapType = BODY_SCHEMA) -> Column:
    """Triage a response: the first matching rule wins."""
    return (
        F.when(http_status.isNull(), F.lit(RETRYABLE))
        .when((http_status == 429) | http_status.between(500, 599), F.lit(RETRYABLE))
        .when(http_status != 200, F.lit(FATAL))
        .when(~F.coalesce(body_is_object(body, schema), F.lit(False)), F.lit(FATAL))
        .when(status.isin(OK_STATUSES), F.lit(OK))
        .when(status.isin(RETRY_STATUSES), F.lit(RETRYABLE))
        .otherwise(F.lit(FATAL))
    )


def next_key(root: Column) -> Column:
    return root["STATISTICAL_DATA"]["RESULT_INF"]["NEXT_KEY"].try_cast("bigint")


def total_number(root: Column) -> Column:
    return root["STATISTICAL_DATA"]["RESULT_INF"]["TOTAL_NUMBER"].try_cast("bigint")


def value_text(root: Column) -> Column:
    """Raw JSON text of ``DATA_INF.VALUE``: an array, a lone object, or NULL."""
    return root["STATISTICAL_DATA"]["DATA_INF"]["VALUE"]


def observations(root: Column) -> Column:
    """Wire observations of a page as an array; a lone object gives one element."""
    return F.from_json(value_text(root), WIRE_OBSERVATION)


def class_objects(root: Column) -> Column:
    return F.from_json(root["METADATA_INF"]["CLASS_INF"]["CLASS_OBJ"], CLASS_OBJECT)


def class_members(class_text: Column) -> Column:
    return F.from_json(class_text, CLASS_MEMBER)


def redact_app_id(text: Column) -> Column:
    """Replace every ``appId=...`` value with ``appId=***``."""
    return F.regexp_replace(text, r"appId=[^&\s\"'<>]*", "appId=***")
