"""Document quality filters with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Typical word lengths and symbol ratios differ between languages and sites, so fixed thresholds reject either whole
sources or nothing. Instead, each group's quartiles are estimated from mergeable sketches, built map-side before the
shuffle, and a document fails if any of its signals lies far outside them. Unlike a fixed percentile cutoff, these
interquartile range (IQR) fences reject nothing in a group that contains only clean documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    count,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from heartwood.functions.columns import column, make_unique_name, let
from heartwood.llm.batches import with_struct_fields
from heartwood.llm.words import WORD, text_or_empty
from heartwood.operators.joins import lookup_join
from heartwood.operators.tables import require_columns
from heartwood.storage import stage_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Distance from a quartile to its outlier fence, in interquartile ranges.
FENCE_IQR_MULTIPLIER = 6
# Groups with fewer documents fall back to their parent group's limits.
MIN_GROUP_DOCS = 50
# Relative error of the quantile estimates.
SKETCH_ERROR = 0.005
# Signals are noisier for texts with fewer words than this, so their fences are widened.
MIN_STABLE_WORDS = 100


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``slack`` is the minimum quartile-to-fence distance, as clean texts may all score 0."""

    part: str
    whole: str
    slack: float
    has_lower_fence: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is 0."""
        return try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 1.5, has_lower_fence=True),
    "symbols": Signal("n_symbols", "n_words", 0.08),
    "non_letters": Signal("n_non_letters", "word_chars", 0.2),
    "capitals": Signal("n_capitals", "word_chars", 0.15),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.4),
    "doubled_words": Signal("n_doubled_words", "n_words", 0.1),
}


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts whose n-gram hashes are all unique."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            array_join(ngram_at(start), " ").alias("phrase"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                get(ngrams, i - 1)["phrase"], get(ngrams, i + 1)["phrase"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        new_words = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_words, lit(0), lambda acc, x: acc + x)

    n_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(ngram_at(start))))
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(n_hashes == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(
                    sort_array(transform(starts, to_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered,
            )
        )
    )


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_failed`` and the count columns used by the quality signals, computed over each row's full text.

    ``base_failed`` flags texts that are too short or too repetitive regardless of source. This includes null and empty
    texts, whose counts are 0. Existing columns with the same names are overwritten.
    """
    content = text_or_empty(text)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(content, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": size(lines),
            "n_non_letters": regexp_count(content, lit(r"[^\p{L}\s\p{M}]")),
            "n_capitals": regexp_count(content, lit(r"\p{Lu}")),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(content, lit(WORD), 0)
    all_lines = F.filter(split(content, "\n"), lambda line: line.rlike(WORD))
    counts_struct = let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    counts_df = with_struct_fields(require_columns(docs, [text]), counts_struct)
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _group_keys(groups: Sequence[str]) -> list[Column]:
    """Return a JSON array key per rollup level, from the most specific group to the global group ``[]``."""
    values = array(*(column(name).cast("string") for name in groups))
    return [to_json(F.slice(values, 1, depth)) for depth in range(len(groups), -1, -1)]


def sketch_signals(
    counts_df: DataFrame, groups: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Build a quantile sketch per group and signal, as rows of ``keys``, ``signal``, ``bucket`` and ``n``.

    Each bucket represents values within a relative error of ``SKETCH_ERROR`` (Masson et al., "DDSketch", 2019).
    Sketches merge by summing counts, so the union of two sketch tables is the sketch of both corpora, and quantiles
    don't depend on merge order. Documents that fail the base rules are excluded.
    """
    gamma = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)
    value = col("value")
    bucket = when(
        value > 0, F.pow(gamma, ceil(log(gamma, value))) * (1 - SKETCH_ERROR)
    ).otherwise(0.0)
    signal_map = create_map(
        *(
            expr
            for name, signal in SIGNALS.items()
            for expr in (lit(name), signal.value)
        )
    )
    valid_df = require_columns(counts_df, groups).filter(~col("base_failed"))
    keyed_df = valid_df.select(
        array(*_group_keys(groups)).alias("keys"), signal_map.alias("values")
    )
    exploded_df = keyed_df.select("keys", explode("values").alias("signal", "value"))
    return exploded_df.groupBy("keys", "signal", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def fit_limits(sketches: DataFrame) -> DataFrame:
    """Compute each signal's lower and upper quartiles per ``group``, at every rollup level, skipping small groups."""
    exploded_df = sketches.withColumn("group", explode("keys"))
    merged_df = exploded_df.groupBy("group", "signal", "bucket").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy("group", "signal")
    totals = {
        "through": F.sum("n").over(window.orderBy("bucket")),
        "total": F.sum("n").over(window),
    }
    cumulative_df = merged_df.withColumns(totals)

    def quantile(name: str, q: float) -> Column:
        return F.min(
            when(
                (col("signal") == name) & (col("through") >= q * col("total")),
                col("bucket"),
            )
        )

    quartiles = (
        array(quantile(name, 0.25), quantile(name, 0.75)).alias(name)
        for name in SIGNALS
    )
    return (
        cumulative_df.filter(col("total") >= MIN_GROUP_DOCS)
        .groupBy("group")
        .agg(*quartiles)
    )


def apply_limits(
    counts_df: DataFrame, limits: DataFrame, groups: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Add ``failed_signals`` and ``kept`` to each row, using the most specific group that has limits.

    If no group has limits, only the base rules apply.
    """
    keys, (group_col, limits_col) = _group_keys(groups), (
        make_unique_name(name, counts_df.columns) for name in ("_group", "_limits")
    )
    keys_df = counts_df.select(array(*keys).alias("keys")).distinct()
    candidates_df = keys_df.select(
        col("keys")[0].alias(group_col), posexplode("keys").alias("width", "group")
    )
    lookup_df = (
        candidates_df.join(limits, "group")
        .groupBy(group_col)
        .agg(min_by(struct(*SIGNALS), "width").alias(limits_col))
    )

    def is_outlier(name: str, signal: Signal) -> Column:
        q1 = col(limits_col)[name][0]
        q3 = col(limits_col)[name][1]
        short_text_factor = sqrt(
            greatest(try_divide(lit(MIN_STABLE_WORDS), "n_words"), lit(1.0))
        )
        margin = (
            greatest(FENCE_IQR_MULTIPLIER * (q3 - q1), lit(signal.slack))
            * short_text_factor
        )
        return (signal.value > q3 + margin) | (
            lit(signal.has_lower_fence) & (signal.value < q1 - margin)
        )

    failed = array_compact(
        array(
            *(when(is_outlier(name, signal), name) for name, signal in SIGNALS.items())
        )
    )
    joined_df = lookup_join(
        counts_df.withColumn(group_col, keys[0]), lookup_df, [group_col]
    )
    flagged_df = joined_df.withColumn("failed_signals", failed).drop(
        group_col, limits_col
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def evaluate_quality(
    docs: DataFrame,
    text: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    keep_text: bool = True,
) -> DataFrame:
    """Fit limits on all rows, then add the count columns, ``base_failed``, ``failed_signals`` and ``kept``.

    Null and empty texts fail the base rules, and long texts are not truncated. A null language or source forms its own
    group. Duplicate rows are each counted and get the same result, values exactly on a fence pass, and empty input
    gives empty output. Other columns pass through unless an added column overwrites them. The rows are staged once
    with their counts, which is much cheaper with ``keep_text=False``.
    """
    counts_df = with_counts(docs, text)
    counts_df = stage_table(
        counts_df if keep_text else counts_df.drop(text), "quality_counts"
    )
    return apply_limits(
        counts_df, fit_limits(sketch_signals(counts_df, groups)), groups
    )
