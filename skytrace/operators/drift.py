"""What the messages carry, next to the record that the jobs read."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse_whole_object, whole_object_members
from ..schemas import RECORD_SCHEMA

_MEMBERS = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())]))
#: First two letters of a variant's type, where the JSON type is not simply a number.
_JSON_TYPES = {"ST": "string", "BO": "boolean", "AR": "array", "OB": "object", "VO": "null"}


def _member_types(text: Column) -> Column:
    """Name and JSON type of every member of a whole JSON object; null for other text."""
    names = F.create_map(*[F.lit(word) for pair in _JSON_TYPES.items() for word in pair])

    def member(entry: Column) -> Column:
        letters = F.substring(F.schema_of_variant(entry["value"]), 1, 2)
        return F.struct(entry["key"].alias("field"), F.coalesce(names[letters], F.lit("number")).alias("json_type"))

    return F.transform(F.map_entries(whole_object_members(text)), member)


@F.pandas_udf(_MEMBERS)
def _member_types_of_odd_objects(texts: pd.Series) -> pd.Series:
    """As ``_member_types``, for the few objects that repeat a name further down."""

    def json_type(value: object) -> str:
        if value is None:
            return "null"
        kinds = {bool: "boolean", str: "string", list: "array", tuple: "object"}
        return kinds.get(type(value), "number")

    def members(text: str | None) -> list[dict] | None:
        if text is None:
            return None
        return [{"field": k, "json_type": json_type(v)} for k, v in json.loads(text, object_pairs_hook=tuple, strict=False)]

    return texts.map(members)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Every field and JSON type that the messages carry, with the type the record gives it and how many carry it.

    A message that lacks a field of the record counts under the type ``missing``.
    Messages that are not one whole JSON object are left out. Messages of the same
    shape are counted together before their fields are told apart, so hardly more
    than one row for each shape is shuffled.

    Text that is not one whole object has no shape. It is left out at the end only:
    Spark would move a condition on the shapes, and the one that ``inline`` implies,
    in front of the count and parse every message again for it.
    """
    text = F.col("value").cast("string")
    whole = parse_whole_object("text", T.StructType([T.StructField("icao24", T.StringType())])).isNotNull()
    typed = messages.select("msg_offset", text.alias("text"), _member_types(text).alias("members"))
    odd = F.when(F.col("members").isNull() & whole, F.col("text"))
    members = F.coalesce("members", _member_types_of_odd_objects(odd))
    shapes = (
        typed.select("msg_offset", F.sort_array(members).alias("members"))
        .groupBy("members")
        .agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
    )

    expected = F.array(*[F.lit(name) for name in RECORD_SCHEMA.fieldNames()])
    absent = F.transform(
        F.array_except(expected, F.col("members.field")),
        lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")),
    )
    shape = F.concat(F.array_distinct("members"), absent)
    fields = shapes.select(F.inline_outer(shape), "messages", "first_offset", "last_offset").where("field is not null")
    counts = (F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    record_types = F.create_map(*[F.lit(x) for f in RECORD_SCHEMA.fields for x in (f.name, f.dataType.simpleString().upper())])
    return (
        fields.groupBy("field", "json_type")
        .agg(F.sum("messages").alias("messages"), *counts)
        .select("field", "json_type", record_types[F.col("field")].alias("record_type"), "messages", "first_offset", "last_offset")
    )
