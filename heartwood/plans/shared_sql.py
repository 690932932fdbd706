"""DuckDB SQL fragments shared by the ``_sql`` modules.

These modules define their own constants so that the tests compare two independent implementations of each rule.
"""

from collections.abc import Iterable

MEASUREMENTS = ("age", "height", "weight")
MARKERS = ("cholesterol", "glucose", "blood_sugar")
HABITS = ("smoking", "drinking", "yoga", "exercise", "gym")
CATEGORIES = ("gender", *MARKERS, *HABITS)
RAW_FEATURES = ("age", "gender", "height", "weight", *MARKERS, *HABITS)
MODEL_FEATURES = (*RAW_FEATURES, "bmi")

_WHITESPACE_PATTERN = r"[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'


def for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def union_for_each(template: str, names: Iterable[str]) -> str:
    """Render the query template for each name and combine the queries with ``UNION ALL``."""
    return for_each(f"({template})", names, " UNION ALL ")


def finite(value: str) -> str:
    """Return SQL that casts a finite value to a double and anything else to null."""
    return f"if(isfinite({value}), ({value})::DOUBLE, NULL)"


def rounded_bmi(height: str, weight: str) -> str:
    """Return SQL for BMI rounded to two decimal places."""
    return finite(
        f"round_even({weight} / nullif(({height} / 100) * ({height} / 100), 0) * 100, 0) / 100"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def risk_level(probability: str) -> str:
    """Return SQL that maps a probability to its risk level."""
    return f"""CASE WHEN {probability} < 0.30e0 THEN 'Low' WHEN {probability} < 0.50e0 THEN 'Moderate'
                    WHEN {probability} >= 0.50e0 THEN 'High' END"""


def format_decimal(scaled: str, decimals: int) -> str:
    """Return SQL that formats a value pre-scaled by ``10**decimals`` as a decimal string, rounding half to even."""
    rounded = f"round_even({scaled}, 0)::BIGINT"
    factor = 10**decimals
    return f"printf('%s%d.%0{decimals}d', if({rounded} < 0, '-', ''), abs({rounded}) // {factor}, abs({rounded}) % {factor})"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '\\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\\z', '', 'g')"


def number(text: str) -> str:
    """Return SQL that parses text as a finite double, yielding null on failure."""
    is_numeric = f"regexp_full_match({stripped(text)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_numeric}, {finite(f'try_cast({stripped(text)} AS DOUBLE)')}, NULL)"


def integer(text: str) -> str:
    """Return SQL that parses text as a 64-bit integer, yielding null on failure."""
    return f"if(regexp_full_match({stripped(text)}, '[+-]?[0-9]+'), try_cast({stripped(text)} AS BIGINT), NULL)"


def fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, yielding null if the line is malformed."""
    unquote_lambda = (
        """lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)"""
    )
    field_list = f"list_transform(regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1), {unquote_lambda})"
    return f"if(regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'), {field_list}, NULL)"


def header_names(line: str) -> str:
    """Return SQL that parses column names from a CSV header, ignoring a leading byte order mark."""
    return fields(f"nullif(regexp_replace({line}, '\\A\\x{{FEFF}}', ''), '')")


def null_if_missing(field: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    null_markers = """'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
    return f"if({field} IN ({null_markers}), NULL, {field})"


def rank_sum_auc(table: str, group_by: str) -> str:
    """Build a query for ``auc`` per group from ``actual`` and ``score``, using the rank sum of the positive class."""
    return f"""
        SELECT {group_by}, (sum(place * actual) - sum(actual) * (sum(actual) + 1) / 2)
                        / nullif(sum(actual) * sum(1 - actual), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS place
              FROM {table})
        GROUP BY {group_by}"""


def pairwise_correlations(table: str, columns: Iterable[str]) -> str:
    """Build a query for Pearson correlations as ``(column_a, column_b, n, r)``. The table must have a ``row_id``."""
    unpivot_sql = union_for_each(
        f"SELECT row_id, '$' AS name, $::DOUBLE AS x FROM {table} WHERE isfinite($)",
        columns,
    )
    return f"""
        WITH cells AS ({unpivot_sql}),
        names AS (SELECT unnest({list(columns)}) AS name),
        pairs AS (
            SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
                   if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
            FROM cells a JOIN cells b USING (row_id) GROUP BY ALL)
        SELECT column_a, column_b, coalesce(n, 0) AS n, r
        FROM (SELECT name AS column_a, unnest({list(columns)}) AS column_b FROM names)
        LEFT JOIN pairs USING (column_a, column_b)"""
