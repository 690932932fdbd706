"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it,
and each distinct bigram is a dish. Every table contributes one customer to a parent restaurant shared by all contexts.
The parent has an open vocabulary, so it has one table per word. Its probability mass for new tables is distributed
uniformly over the known words and one unknown token.

Seating arrangements are drawn by blocked Gibbs sampling. Each sweep samples a gamma variable per restaurant and the
parent's word probabilities. Dishes are conditionally independent given those, so each shard resamples its own. The only
state carried between sweeps is two totals per word. Totals for the bounded set of common words are broadcast, and those
for rare words are joined to the shards that need them, so neither the vocabulary nor the bigrams are ever truncated or
collected on one node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from heartwood.functions.columns import column
from heartwood.llm.arrays import factorize, splitmix64, lookup_indices, scatter_sum
from heartwood.llm.bigrams import (
    COUNT_COLUMNS,
    VOCABULARY_SCHEMA,
    PairRouter,
    Pairs,
    total_words,
)
from heartwood.llm.parcels import (
    PAYLOAD_SCHEMA,
    PackedBroadcast,
    Records,
    unpack_by_kind,
)
from heartwood.llm.seating import TableSampler, sample_log_gamma
from heartwood.llm.words import text_or_empty
from heartwood.operators.tables import require_columns
from heartwood.storage import materialize, stage_table

_SEATING_COLUMNS = ("tables", "customers")
_SENTINEL_KEY = -(2**63)
# Log probabilities are summed as fixed-point integers in these units, so results don't depend on summation order.
_FIXED_POINT_UNITS = {"base_score": 2.0**-32, "score": 2.0**-20}
_SUM_COLUMNS = ("n_tokens", "n_unknown", *_FIXED_POINT_UNITS)


def _estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Compute Ney's discount estimate from the numbers of events seen once and twice, clipped away from 0 and 1."""
    return float(
        np.clip(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.95)
    )


@dataclass(frozen=True)
class _Model:
    """Hyperparameters and corpus totals, with the resampling and prediction steps that run on each shard."""

    strength: float
    sampler: TableSampler
    parent_discount: float
    n_tokens: int
    n_words: int
    seed: int

    def reseat(
        self, pairs: Pairs, totals: Records, sweep: int, n_tables: int
    ) -> np.ndarray:
        """Resample each bigram's table count, given the per-key totals and global table count before the sweep."""
        discount = self.sampler.discount
        repeated_idx = np.flatnonzero(pairs.count > 1)
        context_salt, word_salt = splitmix64(
            splitmix64(np.array([self.seed]))
            + np.array([2 * sweep, 2 * sweep + 1], np.uint64)
        )

        def draw_log_gammas(
            key_idx: np.ndarray, shapes: np.ndarray, salt: np.uint64
        ) -> tuple[np.ndarray, np.ndarray]:
            unique_idx, inverse = factorize(key_idx[repeated_idx])
            seeds = splitmix64(splitmix64(pairs.keys[unique_idx]) ^ salt)
            return sample_log_gamma(shapes[unique_idx], seeds)[inverse], seeds[inverse]

        context_shapes = self.strength / discount + totals[f"tables_{sweep}"]
        log_context_weight, context_seeds = draw_log_gammas(
            pairs.context, context_shapes, context_salt
        )
        log_word_weight, word_seeds = draw_log_gammas(
            pairs.word, totals[f"customers_{sweep}"] - self.parent_discount, word_salt
        )
        # Normalize the parent's weights by their expected sum, since a sum this large stays close to its mean.
        log_rates = (
            log_context_weight
            + log_word_weight
            + np.log(discount / (self.strength + n_tables))
        )
        tables = np.minimum(pairs.count, 1)
        tables[repeated_idx] = self.sampler.draw(
            pairs.count[repeated_idx], log_rates, splitmix64(context_seeds ^ word_seeds)
        )
        return tables

    def predict(
        self,
        pairs: Pairs,
        tables: np.ndarray,
        totals: Records,
        sweep: int,
        n_tables: int,
    ) -> np.ndarray:
        """Return P(word | context) for each bigram under one seating arrangement."""
        discount = self.sampler.discount
        base_mass = (self.strength + self.parent_discount * self.n_words) / (
            self.n_words + 1
        )
        parent_mass = (
            np.maximum(totals[f"customers_{sweep}"] - self.parent_discount, 0)
            + base_mass
        )
        new_table_mass = self.strength + discount * totals[f"tables_{sweep}"]
        backoff_mass = (
            new_table_mass[pairs.context]
            * parent_mass[pairs.word]
            / (self.strength + n_tables)
        )
        return (pairs.count - discount * tables + backoff_mass) / (
            self.strength + totals["count"][pairs.context]
        )


@dataclass(frozen=True)
class _SeatingStats:
    """Sampler state: common-word totals, rare-word counts beyond one table per dish, and the global table count."""

    common: Records
    rare_extras: DataFrame | None
    n_tables: int


def _get_key_totals(
    keys: np.ndarray, common_totals: Records, payloads: pa.Table
) -> Records:
    """Look up the totals for a shard's sorted keys: rare keys first, read from its payloads, then common keys."""
    n_rare = np.searchsorted(keys, 0)
    rare_totals = unpack_by_kind(payloads, "totals")
    totals = {name: values[keys[n_rare:]] for name, values in common_totals.items()}
    if n_rare:
        rare_idx = lookup_indices(keys[:n_rare], rare_totals["word"])
        totals = {
            name: np.append(rare_totals[name][rare_idx], values)
            for name, values in totals.items()
        }
    return totals


def _sum_by_doc(records: Records) -> Records:
    docs, doc_idx = factorize(records["doc"])
    return {
        "doc": docs,
        **{
            name: scatter_sum(doc_idx, records[name], len(docs))
            for name in _SUM_COLUMNS
        },
    }


class _MarkovChain:
    """Markov chain over the seating arrangements of a sharded corpus, initialized with one table per dish."""

    def __init__(
        self, tokens: DataFrame, router: PairRouter, strength: float, seed: int
    ):
        self._spark = tokens.sparkSession
        self._tokens = tokens
        self._router = router
        self._shards = router.shards
        shard_counts = tokens.groupBy("shard").applyInArrow(
            lambda shard: router.count_shard(shard), PAYLOAD_SCHEMA
        )
        shard_counts = materialize(shard_counts)
        by_word = self._shards.deliver(shard_counts.filter("kind = 'words'")).groupBy(
            "shard"
        )
        vocabulary = stage_table(
            by_word.applyInArrow(total_words, VOCABULARY_SCHEMA), "vocabulary"
        )
        self._rare = vocabulary.filter("word < 0")
        self.dishes = self._shards.deliver(shard_counts.filter("kind = 'dishes'"))

        counts = self._collect_common(
            vocabulary, COUNT_COLUMNS, router.n_common + len(router.heavy_pairs)
        )
        self._heavy_counts = counts["count"][router.n_common :]
        self._heavy = router.heavy_with(self._heavy_counts)
        self._common = {
            name: values[: router.n_common] for name, values in counts.items()
        }
        for name, values in self._heavy.tallies().items():
            self._common[name][self._heavy.keys] += values

        totals = self._corpus_totals()
        sampler = TableSampler(_estimate_discount(totals["once"], totals["twice"]))
        parent_discount = _estimate_discount(totals["after_one"], totals["after_two"])
        self.model = _Model(
            strength, sampler, parent_discount, totals["count"], totals["known"], seed
        )
        self._seatings = [_SeatingStats(self._common, None, totals["tables"])]

    @staticmethod
    def _collect_common(words: DataFrame, columns: Sequence[str], size: int) -> Records:
        rows = words.filter("word >= 0").select("word", *columns).toArrow()
        return {
            name: scatter_sum(rows["word"].to_numpy(), rows[name].to_numpy(), size)
            for name in columns
        }

    def _corpus_totals(self) -> dict[str, int]:
        def get_summands(words: Records | DataFrame) -> dict:
            indicators = {
                "known": words["count"] > 0,
                "after_one": words["customers"] == 1,
            }
            return (
                {name: words[name] for name in COUNT_COLUMNS}
                | indicators
                | {"after_two": words["customers"] == 2}
            )

        rare_df = self._rare.filter("first = 1")
        sums = rare_df.agg(
            *(
                F.sum(value.cast("bigint")).alias(name)
                for name, value in get_summands(rare_df).items()
            )
        ).first()
        return {
            name: int(values.sum()) + (sums[name] or 0)
            for name, values in get_summands(self._common).items()
        }

    def _distribute(
        self, rare_df: DataFrame, sweeps: range
    ) -> tuple[PackedBroadcast, DataFrame]:
        """Send word counts and totals after each of ``sweeps`` to shards: broadcast if common, shuffled if rare."""
        common_totals, columns = {"count": self._common["count"]}, {
            "count": col("count")
        }
        for sweep in sweeps:
            seating = self._seatings[sweep]
            aliases = {name: f"{name}_{sweep}" for name in _SEATING_COLUMNS}
            if seating.rare_extras is None:
                rare_df = rare_df.withColumns(dict.fromkeys(aliases.values(), lit(0)))
            else:
                rare_df = rare_df.join(
                    seating.rare_extras.withColumnsRenamed(aliases), "word", "left"
                )
            common_totals |= {
                alias: seating.common[name] for name, alias in aliases.items()
            }
            columns |= {
                alias: col(name) + coalesce(alias, lit(0))
                for name, alias in aliases.items()
            }
        rare_totals = rare_df.select(
            "shard", "word", *(value.alias(name) for name, value in columns.items())
        )
        return PackedBroadcast(self._spark, common_totals), self._shards.deliver_rows(
            "totals", rare_totals
        )

    def sweep(self) -> None:
        """Run one Gibbs sweep, resampling the table counts of all bigrams."""
        model = self.model
        sweep = len(self._seatings) - 1
        n_tables = self._seatings[-1].n_tables
        common_bc, rare_df = self._distribute(
            self._rare.filter("reseated = 1"), range(sweep, sweep + 1)
        )

        def sample_extra_tables(pairs: Pairs, totals: Records) -> Records:
            n_extra = model.reseat(pairs, totals, sweep, n_tables) - (pairs.count > 0)
            return {
                "word": pairs.keys,
                "tables": pairs.by_context(n_extra),
                "customers": pairs.by_word(n_extra),
            }

        def resample_shard(
            bigram_payloads: pa.Table, totals_payloads: pa.Table
        ) -> pa.Table:
            pairs, _ = Pairs.of(unpack_by_kind(bigram_payloads, "dishes"))
            extras = sample_extra_tables(
                pairs, _get_key_totals(pairs.keys, common_bc.records, totals_payloads)
            )
            return pa.table(extras).filter(extras["tables"] + extras["customers"] > 0)

        by_shard = self.dishes.groupBy("shard").cogroup(rare_df.groupBy("shard"))
        shard_extras = by_shard.applyInArrow(
            resample_shard, "word bigint, tables bigint, customers bigint"
        )
        word_extras = stage_table(
            shard_extras.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in _SEATING_COLUMNS)
            ),
            "seating",
        )

        prev_totals = {
            f"{name}_{sweep}": self._seatings[-1].common[name][self._heavy.keys]
            for name in _SEATING_COLUMNS
        }
        heavy_extras = sample_extra_tables(self._heavy, prev_totals)
        common_extras = self._collect_common(
            word_extras, _SEATING_COLUMNS, self._router.n_common
        )
        for name in _SEATING_COLUMNS:
            common_extras[name][heavy_extras["word"]] += heavy_extras[name]
        n_added = (word_extras.agg(F.sum("tables")).first()[0] or 0) + int(
            heavy_extras["tables"].sum()
        )
        totals = {
            name: self._common[name] + common_extras[name] for name in _SEATING_COLUMNS
        }
        self._seatings.append(
            _SeatingStats(
                totals,
                word_extras.filter("word < 0"),
                self._seatings[0].n_tables + n_added,
            )
        )

    def score(self, samples: int) -> DataFrame:
        """Return ``_SUM_COLUMNS`` per ``doc``, averaging probabilities over the last ``samples`` seating arrangements.

        Per-bigram table counts are not stored, so each shard replays its draws from the totals before each sweep.
        """
        model = self.model
        router = self._router
        heavy_counts = self._heavy_counts
        n_tables = [seating.n_tables for seating in self._seatings]
        sweeps = range(len(n_tables) - samples - 1, len(n_tables))
        common_bc, rare_df = self._distribute(self._rare, sweeps)

        def score_shard(
            token_payloads: pa.Table, totals_payloads: pa.Table
        ) -> pa.Table:
            tokens = unpack_by_kind(token_payloads, "tokens")
            pairs, pair_idx = Pairs.of(tokens)
            heavy_idx = router.heavy_places(pairs.records())
            pairs.count[heavy_idx >= 0] = heavy_counts[heavy_idx[heavy_idx >= 0]]
            totals = _get_key_totals(pairs.keys, common_bc.records, totals_payloads)
            mean_prob = 0
            for sweep in sweeps[1:]:
                tables = model.reseat(pairs, totals, sweep - 1, n_tables[sweep - 1])
                mean_prob += (
                    model.predict(pairs, tables, totals, sweep, n_tables[sweep])
                    / samples
                )
            counts = totals["count"][pairs.word]
            probs = {
                "base_score": (counts + 1) / (model.n_tokens + model.n_words + 1),
                "score": mean_prob,
            }
            neg_log_probs = {
                name: np.rint(-np.log10(prob) / _FIXED_POINT_UNITS[name])[pair_idx]
                for name, prob in probs.items()
            }
            token_counts = {
                "n_tokens": np.ones_like(pair_idx),
                "n_unknown": (counts == 0)[pair_idx],
            }
            sums = _sum_by_doc({"doc": tokens["doc"], **token_counts, **neg_log_probs})
            return router.shards.parcels("sums", router.shards.of(sums["doc"]), sums)

        by_shard = self._tokens.groupBy("shard").cogroup(rare_df.groupBy("shard"))
        by_doc = self._shards.deliver(
            by_shard.applyInArrow(score_shard, PAYLOAD_SCHEMA)
        ).groupBy("shard")
        schema = ", ".join(f"{name} bigint" for name in ("doc", *_SUM_COLUMNS))
        return by_doc.applyInArrow(
            lambda payloads: pa.table(_sum_by_doc(unpack_by_kind(payloads, "sums"))),
            schema,
        )


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    key: str = "doc_id",
    text: str = "text",
    burn_in: int = 3,
    samples: int = 3,
    strength: float = 10.0,
    seed: int = 42,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score all rows. Return one row per integer key.

    Texts are tokenized into words, with A-Z lowercased, plus one EOS token. The output columns are the key;
    ``n_tokens``; ``n_known``, the number of those seen in training; ``train_tokens``; ``base_score``, the text's log10
    probability under a unigram model with add-one smoothing; ``score``, the same under the bigram model, with each
    token's probability averaged over ``samples`` Gibbs samples after ``burn_in`` sweeps; and ``perplexity``. Discounts
    are estimated from the corpus. Rare words are identified by 63-bit hashes.

    A null or empty text is a single EOS token, and long texts are never truncated. A null ``learn_from`` is treated as
    false. With no training rows, every token is unknown and both scores are 0. Rows with the same key, including null,
    are aggregated into one document. Empty input gives empty output. Other columns are ignored.
    """
    if samples < 1 or burn_in < 0 or strength <= 0:
        raise ValueError(
            "The model needs at least one sample, no negative burn-in and a positive strength."
        )
    corpus = require_columns(docs, [key, text]).select(
        text_or_empty(text).alias("text"),
        coalesce(column(key).cast("bigint"), lit(_SENTINEL_KEY)).alias("doc"),
        when(learn_from, 1).otherwise(0).alias("count"),
    )
    router = PairRouter.plan(corpus)
    # Cache to reuse the shuffle: partitions that don't fit in memory are re-read from shuffle files, not reshuffled.
    cached_dfs = [
        router.shards.deliver(corpus.mapInArrow(router.send, PAYLOAD_SCHEMA)).persist(
            StorageLevel.MEMORY_ONLY
        )
    ]
    try:
        chain = _MarkovChain(cached_dfs[0], router.for_shards(), strength, seed)
        cached_dfs.append(chain.dishes.persist(StorageLevel.MEMORY_ONLY))
        for _ in range(burn_in + samples):
            chain.sweep()
        doc_totals = stage_table(chain.score(samples), "document_scores")
    finally:
        for df in cached_dfs:
            df.unpersist()
    scores = {name: -col(name) * unit for name, unit in _FIXED_POINT_UNITS.items()}
    return doc_totals.select(
        nullif("doc", lit(_SENTINEL_KEY)).alias(key),
        "n_tokens",
        (col("n_tokens") - col("n_unknown")).alias("n_known"),
        lit(chain.model.n_tokens).cast("bigint").alias("train_tokens"),
        *(value.alias(name) for name, value in scores.items()),
        F.pow(10.0, -scores["score"] / col("n_tokens")).alias("perplexity"),
    )
