"""Parse CSV lines that are stored as rows of a table.

Spark's ``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Field counts vary between
files, and malformed lines must be reported, so lines are split with a regex: a field either contains no comma and no
double quote, or is fully enclosed in double quotes with inner quotes escaped by doubling.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from heartwood.functions.text import parse_boolean, parse_integer, parse_number

# Strings that pandas treats as missing values in a CSV file.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^,"]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# One line of a multiline record: it may start and end inside a quoted field that contains line breaks.
_RECORD_FRAGMENT = rf'\A(?:{_QUOTED_TEXT}"?+|(?:{_QUOTED_TEXT}",)?(?:{_FIELD},)*+(?:{_FIELD}|"{_QUOTED_TEXT}))\z'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'

# Bit flags for type inference. The bitwise OR over all fields of a column determines the column's type.
_INTEGER_BIT = 1
_NUMBER_BIT = 2
_BOOLEAN_BIT = 4
_TEXT_BIT = 8

_PARSERS = {"bigint": parse_integer, "double": parse_number, "boolean": parse_boolean}
COLUMN_TYPES = (*_PARSERS, "string")


def split_fields(line: Column) -> Column:
    """Split a line into fields, or return null if it is malformed. Read each field with ``field_text``.

    Enclosing quotes are removed but inner quotes stay escaped: unescaping a whole array needs a higher-order
    function, which Spark's codegen doesn't support. Lines without quotes use a plain split.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), fields
    )


def is_record_fragment(line: Column) -> Column:
    """Check whether a line could be part of a well-formed multiline record."""
    return line.rlike(_RECORD_FRAGMENT)


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def null_if_missing(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def field_text(field: Column) -> Column:
    """Unescape one element of ``split_fields``, or return null for a missing value."""
    return _unescape_quotes(null_if_missing(field))


def header_names(line: Column) -> Column:
    """Parse column names from a header, stripping any BOM. Return null if it is missing, empty or malformed."""
    content = regexp_replace(line, r"\A\uFEFF", "")
    return when(content != "", transform(split_fields(content), _unescape_quotes))


def column_names(header: Sequence[str | None]) -> list[str]:
    """Make header names unique as pandas does, but case-insensitively.

    A blank name becomes ``Unnamed: <position>``, and a duplicate gets the first unused suffix of ``.1``, ``.2``, ...
    """
    names = [name or f"Unnamed: {index}" for index, name in enumerate(header)]
    reserved = {name.lower() for name in names}
    seen = set()
    for index, name in enumerate(names):
        if name.lower() in seen:
            names[index] = next(
                f"{name}.{n}" for n in count(1) if f"{name}.{n}".lower() not in reserved
            )
            reserved.add(names[index].lower())
        seen.add(name.lower())
    return names


def field_type_mask(text: Column) -> Column:
    """Return the bit flag for a string's inferred type, or 0 for null. Aggregate it with ``bit_or``.

    Cheap checks on the first character and for a decimal point mean that most values need only one regex match.
    """
    starts_with_letter = text.between("A", "~")
    return (
        when(text.isNull(), 0)
        .when(
            starts_with_letter,
            when(parse_boolean(text).isNotNull(), _BOOLEAN_BIT).otherwise(_TEXT_BIT),
        )
        .when(~text.contains(".") & parse_integer(text).isNotNull(), _INTEGER_BIT)
        .when(parse_number(text).isNotNull(), _NUMBER_BIT)
        .otherwise(_TEXT_BIT)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type that covers every flag in the mask. A column without values defaults to double."""
    return (
        when(type_mask == _INTEGER_BIT, "bigint")
        .when(type_mask == _BOOLEAN_BIT, "boolean")
        .when(type_mask > _BOOLEAN_BIT, "string")
        .otherwise("double")
    )


def parse_as(field: Column, column_type: str) -> Column:
    """Parse the field as one of the ``COLUMN_TYPES``, returning null if parsing fails."""
    return field if column_type == "string" else _PARSERS[column_type](field)
