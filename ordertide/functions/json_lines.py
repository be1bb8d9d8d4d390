"""Strict parsing of JSON lines with built-in expressions.

``from_json`` on its own is too forgiving for files from other senders: it ignores whatever follows
the first value and reads any value into a string field, so ``5`` and ``"5"`` look alike. Two small
rewrites of the line close both gaps in a single parse:

* Every string literal, field names included, gets a leading ``$``. Parsed as text, a value then
  shows its JSON type in its first character.
* The line is put in an array in front of a closing object whose field name lacks the ``$``. No
  line can supply that object, so finding it in second place proves that the line was one value.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.times import from_instant

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "$"
_ENVELOPE_SCHEMA = "items array<map<string,string>>, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_INTEGER = r"\A-?[0-9]+\z"
_DATE_TO_MINUTE = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)"
_SECONDS = r"(:\d\d(\.\d+)?)"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_envelope(line: Column) -> Column:
    """Parse ``line`` once; :func:`object_fields` takes its fields from the result."""
    tagged = F.regexp_replace(line, _STRING_LITERAL, rf'"\{_STRING_TAG}$1"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":""}]}'))
    return F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_object_fields(envelope: Column) -> Column:
    """The line's tagged top-level ``names`` and ``values``, last field first.

    Null unless the line was exactly one JSON object.
    """
    items = envelope["items"]
    fields, closing = F.get(items, 0), F.get(items, 1)
    is_object = (
        envelope["error"].isNull()
        & fields.isNotNull()
        & F.map_contains_key(closing, "end")
    )
    return F.when(
        is_object,
        F.struct(
            F.reverse(F.map_keys(fields)).alias("names"),
            F.reverse(F.map_values(fields)).alias("values"),
        ),
    )


def tagged_name(name: str) -> Column:
    """A field name as it appears among the ``names`` of :func:`object_fields`."""
    return F.lit(_STRING_TAG + name)


def get_field_value(fields: Column, name: Column) -> Column:
    """The last tagged value given for a tagged name; null if it is null or missing."""
    return F.get(
        fields["values"], (F.array_position(fields["names"], name) - 1).cast("int")
    )


def json_type(value: Column) -> Column:
    """The JSON type of a tagged value: string, number, boolean, object, array or null."""
    types = F.create_map(*map(F.lit, chain(*_TYPE_BY_FIRST_CHARACTER.items())))
    known = F.try_element_at(types, F.substring(value, 1, 1))
    return F.when(value.isNull(), "null").otherwise(F.coalesce(known, F.lit("number")))


def as_text(value: Column) -> Column:
    """The text of a tagged string; null for any other value, as in all ``as_`` functions."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2)))


def as_identifier(value: Column) -> Column:
    """A string, or the digits of an integer of any size."""
    return F.coalesce(as_text(value), F.when(value.rlike(_INTEGER), value))


def as_integer(value: Column) -> Column:
    """An unquoted 32-bit integer without fraction or exponent."""
    return F.when(value.rlike(_INTEGER), value.try_cast("int"))


def as_number(value: Column) -> Column:
    """An unquoted number."""
    return value.try_cast("double")


def as_utc_time(value: Column) -> Column:
    """ISO-8601 date and time text as zone-less UTC; text without an offset is UTC already."""
    text = as_text(value)

    def in_utc(zoned: Column) -> Column:
        return from_instant(zoned.try_cast("timestamp"))

    return (
        F.when(text.rlike(rf"{_DATE_TO_MINUTE}{_SECONDS}{_OFFSET}\z"), in_utc(text))
        .when(
            text.rlike(rf"{_DATE_TO_MINUTE}{_SECONDS}?\z"),
            text.try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(rf"{_DATE_TO_MINUTE}{_OFFSET}\z"),
            in_utc(F.regexp_replace(text, _DATE_TO_MINUTE, "$1:00")),
        )
    )
