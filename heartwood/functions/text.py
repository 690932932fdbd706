"""Parse numbers and words from loosely typed text, and format numbers independently of locale."""

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rint,
    when,
)

from heartwood.functions.numeric import finite

# Quantifiers are possessive throughout, so that matching takes linear time on text of any length.
_SPACE = r"\p{IsWhite_Space}"
_INTEGER = r"[+-]?+[0-9]++"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{_SPACE}*+{pattern}{_SPACE}*+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def _trim_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches the pattern, else null."""
    return get(regexp_extract_all(text, lit(_anchor_pattern(f"({pattern})")), 1), 0)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding whitespace. Return null if invalid."""
    return _trim_if_matches(text, _INTEGER).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite double in ASCII decimal notation, ignoring surrounding whitespace. Return null if invalid.

    A plain cast would also accept ``30d``, ``inf`` and hexadecimal notation.
    """
    return finite(_trim_if_matches(text, _NUMBER).try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false``, ignoring ASCII case. Return null for anything else."""
    return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def is_one_of_words(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text is one of the words, ignoring ASCII case and surrounding whitespace."""
    pattern = "|".join(re.escape(word) for word in words)
    return text.rlike(_anchor_pattern(f"(?i:{pattern})"))


def canonical_word(text: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Map a synonym to its canonical form, or null if unknown, ignoring ASCII case and surrounding whitespace."""
    result = when(text.isin(*synonyms), text)
    for canonical, variants in synonyms.items():
        result = result.when(is_one_of_words(text, variants), canonical)
    return result


def format_fixed_point(value: Column, decimals: int, times: int = 1) -> Column:
    """Format ``value * times`` with fixed decimals, rounded half to even, without an exponent or signed zero."""
    unscaled_value = rint(value * float(times * 10**decimals)).try_cast("bigint")
    text = (unscaled_value * lit(Decimal(1).scaleb(-decimals))).cast("string")
    overflow_fallback = when(
        value.isNotNull(), format_string(f"%.{decimals}f", value * times)
    )
    return coalesce(text, overflow_fallback)


def percent_text(share: Column) -> Column:
    """Format a fraction as a percentage with two decimals, like ``7.50%``."""
    return concat(format_fixed_point(share, 2, times=100), lit("%"))


def align_right(text: Column, width: Column) -> Column:
    """Left-pad the text to ``width``. Longer text is not truncated."""
    return concat(repeat(lit(" "), width - length(text)), text)
