"""Helpers for naming and combining columns safely, and for building array and map literals."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
)


def quoted(name: str) -> str:
    """Quote a name so that Spark parses it as one identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it collides with no existing name, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def array_of(names: Iterable[str], element_type: str) -> Column:
    """Cast the named columns to ``element_type`` and combine them into one array."""
    elements = ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in names)
    return expr(f"CAST(array({elements}) AS array<{element_type}>)")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND.

    The optimizer splits a conjunction into separate constraints. A single multi-column predicate, such as ``dropna``
    generates, is instead propagated for every combination of aliases, which takes seconds for a dozen columns.
    """
    return reduce(and_, conditions)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one constant-folded JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(key: Column, mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Look up the key in a small map literal, returning null if absent. The lookup is a linear scan."""
    map_literal = map_from_arrays(
        literal_array(mapping, key_type), literal_array(mapping.values(), value_type)
    )
    return try_element_at(map_literal, key)
