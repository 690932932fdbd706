"""URL filtering with allow/block rules and a logistic regression fallback, implemented entirely in Spark SQL.

The model uses hashed character n-grams of the host and path, so it can detect keywords in URLs that no rule covers.
Its weights are embedded as a bounded-size literal, so classifying a table is a single projection.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    exp,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from heartwood.functions.columns import column, let, literal_array
from heartwood.llm.batches import with_struct_fields
from heartwood.llm.words import text_or_empty
from heartwood.operators.tables import require_columns

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
# N-grams hash to feature indices below this value, which is itself the index of the intercept.
HASH_BUCKETS = 2**16
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A ``verdict`` for a ``pattern`` such as ``example.com/en/``: that host and its subdomains, under that path."""

    verdict: str
    pattern: str


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _hash_features(host: Column, path: Column) -> Column:
    """Return a URL's distinct feature indices. Runs of digits normalise to ``0`` and runs of separators to ``/``."""
    text = regexp_replace(
        lower(concat(lit("/"), host, path, lit("/"))), r"[^\p{L}\p{N}]+", "/"
    )
    text = regexp_replace(text, r"\p{N}+", "0")
    ngrams = concat(
        *(
            regexp_extract_all(text, lit(f"(?=(.{{{length}}}))"))
            for length in GRAM_LENGTHS
        )
    )
    indices = transform(ngrams, lambda ngram: pmod(F.hash(ngram), lit(HASH_BUCKETS)))
    return array_append(array_distinct(indices), HASH_BUCKETS)


def _sum_at(values: Column, indices: Column) -> Column:
    return aggregate(indices, lit(0.0), lambda acc, i: acc + values[i])


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _run_gradient_descent(dataset: Column, steps: int, l2: float) -> Column:
    """Return the feature weights after ``steps`` iterations of gradient descent with Nesterov momentum.

    In ``dataset``, ``examples`` holds each example's label and feature indices, and ``coordinates`` each feature's
    example indices. A feature's step size is the inverse of its curvature bound, so there is no learning rate to tune.
    """

    def step(state: Column, iteration: Column) -> Column:
        def compute_residual(example: Column) -> Column:
            logit = aggregate(
                example["numbers"], lit(0.0), lambda acc, i: acc + state[i]["ahead"]
            )
            return _sigmoid(logit) - example["label"]

        def update(residuals: Column, coordinate: Column, old: Column) -> Column:
            gradient = _sum_at(residuals, coordinate["examples"]) + l2 * old["ahead"]
            weight = old["ahead"] - gradient / (coordinate["curvature"] + l2)
            return let(
                weight,
                lambda new: make_state(
                    new, new + (new - old["weight"]) * iteration / (iteration + 3)
                ),
            )

        return let(
            transform(dataset["examples"], compute_residual),
            lambda residuals: zip_with(
                dataset["coordinates"], state, lambda c, old: update(residuals, c, old)
            ),
        )

    def make_state(weight: Column, lookahead: Column) -> Column:
        return struct(weight.alias("weight"), lookahead.alias("ahead"))

    initial_state = array_repeat(
        make_state(lit(0.0), lit(0.0)), size(dataset["coordinates"])
    )
    return aggregate(sequence(lit(0), lit(steps - 1)), initial_state, step)["weight"]


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for the features seen in training, keyed by feature index."""

    weights: dict[int, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        url: str = "url",
        label: str = "blocked",
        max_rows: int = 10_000,
        steps: int = 60,
        l2: float = 0.3,
    ) -> "UrlModel":
        """Train in a single task on a random sample of at most ``max_rows`` URLs labelled 1 (block) or 0 (allow).

        Rows with a null URL or any other label are dropped, as are duplicate rows. If there are no examples, every
        URL scores 0.5 and is allowed.
        """
        label_rows = require_columns(
            labelled, [url, label], "The labelled URLs"
        ).select(
            column(url).cast("string").alias("url"),
            column(label).try_cast("int").alias("label"),
        )
        valid_rows = label_rows.filter("url IS NOT NULL AND label IN (0, 1)").distinct()
        sample = (
            valid_rows.orderBy(xxhash64("url"), "url", "label")
            .limit(max_rows)
            .coalesce(1)
        )
        examples = sample.select(
            (row_number().over(Window.orderBy("url", "label")) - 1).alias("example"),
            "label",
            _hash_features(*_parse_host_and_path(col("url"))).alias("features"),
        )
        entries = examples.select(
            "example",
            "label",
            size("features").alias("n"),
            explode("features").alias("at"),
        )
        entries = entries.withColumn(
            "number", dense_rank().over(Window.orderBy("at")) - 1
        )
        by_example = entries.groupBy("example", "label").agg(
            sort_array(collect_list("number")).alias("numbers")
        )
        by_feature = entries.groupBy("at").agg(
            sort_array(collect_list("example")).alias("examples"),
            (F.sum("n") / 4).alias("curvature"),
        )
        all_rows = sort_array(collect_list(struct("*")))
        packed = by_example.agg(all_rows.alias("examples")).withColumn(
            "coordinates", by_feature.agg(all_rows).scalar()
        )

        def solve(dataset: Column) -> Column:
            return map_from_arrays(
                dataset["coordinates"]["at"], _run_gradient_descent(dataset, steps, l2)
            )

        return cls(packed.select(let(struct("*"), solve)).collect()[0][0])

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        dense = literal_array(
            (round(self.weights.get(i, 0), 6) for i in range(HASH_BUCKETS + 1)),
            "double",
        )
        return _sigmoid(_sum_at(dense, _hash_features(host, path)))


def _find_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    entries = []
    for verdict, pattern in sorted(
        rules,
        key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule for {pattern} must {ALLOW} or {BLOCK}, not {verdict}."
            )
        domain, slash, rest = pattern.partition("/")
        entries.append(
            {
                "verdict": verdict,
                "pattern": pattern,
                "domain": f".{domain.lower()}",
                "path": slash + rest,
            }
        )
    table = literal_array(
        entries,
        "struct<verdict: string, pattern: string, domain: string, path: string>",
    )
    dotted_host = concat(lit("."), host)
    return get(
        F.filter(
            table,
            lambda rule: dotted_host.endswith(rule["domain"])
            & path.startswith(rule["path"]),
        ),
        0,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = (), url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule``, the ``verdict`` and the model's ``score``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before any ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``, and neither is truncated. The longest matching rule takes precedence, with
    ties going to block rules. If no rule matches, a score above 0.5 blocks the URL. Rows are classified independently,
    so duplicates are preserved and empty input yields an empty result. Existing columns pass through unless an output
    column of the same name replaces them.
    """

    def classify(host: Column, path: Column) -> Column:
        def build_result(rule: Column, score: Column) -> Column:
            verdict = coalesce(
                rule["verdict"], when(score > 0.5, BLOCK).otherwise(ALLOW)
            )
            fields = {
                "host": host,
                "path": path,
                "rule": rule["pattern"],
                "verdict": verdict,
                "score": score,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        rule = _find_matching_rule(rules, host, path)
        return let(
            model.probability(host, path),
            lambda score: let(rule, lambda matched: build_result(matched, score)),
        )

    url_parts = array(*_parse_host_and_path(text_or_empty(url)))
    return with_struct_fields(
        require_columns(pages, [url]),
        let(url_parts, lambda parts: classify(parts[0], parts[1])),
    )
