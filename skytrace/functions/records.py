"""JSON encoding and decoding of state records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RECORD_COLUMNS, RECORD_SCHEMA
from ._util import ColumnOrName, to_col

_END = "_end"
_DOUBLE_FIELDS = [f.name for f in RECORD_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
# A double field whose value is quoted text that the JSON parser would take for a number.
_QUOTED_NUMBER = f'("(?:{"|".join(_DOUBLE_FIELDS)})"\\s*:\\s*)"(NaN|[+-]?INF|[+-]?Infinity)"'
_QUOTED_ENDS = ('NaN"', 'INF"', 'Infinity"')


def record_struct() -> Column:
    """The 22 record fields of the current row as one struct, in record order."""
    return F.struct(*[F.col(c) for c in RECORD_COLUMNS])


def record_json() -> Column:
    """The record as a JSON object with null fields written out, and NaN and infinities as bare words."""
    text = F.to_json(record_struct(), {"ignoreNullFields": "false"})
    return F.when(_may_quote_numbers(text), F.regexp_replace(text, _QUOTED_NUMBER, "$1$2")).otherwise(text)


def _may_quote_numbers(text: Column) -> Column:
    return reduce(Column.__or__, [text.contains(end) for end in _QUOTED_ENDS])


def quotes_number(text: ColumnOrName) -> Column:
    """Whether JSON text gives a double field as quoted ``NaN`` or infinity, which is text and not a number."""
    return _may_quote_numbers(to_col(text)) & to_col(text).rlike(_QUOTED_NUMBER)


def parse_record(text: ColumnOrName) -> Column:
    """JSON text to the record struct, null unless the text is one whole JSON object.

    A field of the wrong type becomes null on its own. Integers and the bare
    words ``NaN`` and ``Infinity`` are valid doubles; in quotes they are text.
    """
    return parse_whole_object(text, RECORD_SCHEMA)


def parse_whole_object(text: ColumnOrName, schema: T.StructType) -> Column:
    """JSON text to a struct, null unless the text is one object with nothing but white space around it.

    The parser stops after the first value of a text. So the text is read as the
    first of two elements of an array, whose second holds the text's own hash:
    only if both come out, and no more, was the text whole. No text can hold its
    own hash, so none can end the array early and pass.
    """
    text = to_col(text)
    mark = F.xxhash64(text)
    text = F.when(_may_quote_numbers(text), F.regexp_replace(text, _QUOTED_NUMBER, "$1null")).otherwise(text)
    closed = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.LongType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]")), closed)

    def whole(items: Column) -> Column:
        complete = (F.size(items) == 2) & F.get(items, 0).isNotNull() & F.get(items, 1)[_END].eqNullSafe(mark)
        return F.when(complete, F.struct(*[F.get(items, 0)[f.name].alias(f.name) for f in schema.fields]))

    return F.get(F.transform(F.array(parsed), whole), 0)


def whole_object_members(text: ColumnOrName) -> Column:
    """The members of a text that is one whole JSON object, as a map of names to variants; null for other text.

    Null, too, where an object further down repeats a name, which a variant cannot
    hold. A name that the object itself repeats has an entry for each time.
    """
    text = to_col(text)
    mark = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(closed, "array<map<string,variant>>")

    def whole(items: Column) -> Column:
        return F.when((F.size(items) == 2) & F.get(items, 1)[_END].try_cast("long").eqNullSafe(mark), F.get(items, 0))

    return F.get(F.transform(F.array(parsed), whole), 0)
