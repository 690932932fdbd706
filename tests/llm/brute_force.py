"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import xxhash
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    is_low_quality = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_low_quality,
    )


def kept_words(
    texts: dict[int, str | None], ngram_size: int = 20
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = " ".join(words[start : start + ngram_size])
            duplicate_positions.update(
                range(start, start + ngram_size) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * votes.count("1") > len(votes))) for votes in zip(*bits))
        or "0",
        2,
    )


def smallest_reachable(nodes, edges) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def simhash_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    hashes = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    return sorted(
        (doc_id, hashes[doc_id], root)
        for doc_id, root in smallest_reachable(hashes, edges).items()
    )


def cosine_neighbours(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[int, float]]:
    matrix = np.array(list(vectors.values()), dtype=float)
    query_vector = np.array(vectors[query_id], dtype=float)
    scores = (
        (matrix * query_vector).sum(axis=1)
        / np.linalg.norm(matrix, axis=1)
        / np.linalg.norm(query_vector)
    )
    return sorted(
        ((key, score) for key, score in zip(vectors, scores) if key != query_id),
        key=lambda x: (-x[1], x[0]),
    )


def _bigrams(text: str | None) -> list[tuple]:
    words = split_words(text, lower=True)
    return list(zip([None, *words], [*words, None]))


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(word for text in train_texts for _, word in _bigrams(text))
    total, scores = counts.total(), []
    for text in texts:
        token_counts = [counts[word] for _, word in _bigrams(text)]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scores.append(
            (
                len(token_counts),
                sum(count > 0 for count in token_counts),
                total,
                log_prob,
            )
        )
    return scores


def pitman_yor_scores(
    train_texts: list[str], texts: list[str], strength: float, n_sweeps: int = 40
) -> list[float]:
    """Return each text's log10 probability under a Pitman-Yor bigram model.

    Gibbs sampling reseats one customer of the Chinese restaurant process at a time, tracking every table's size.
    Probabilities are averaged over the second half of the sweeps.
    """

    def estimate_discount(counts: Counter) -> float:
        count_of_counts = Counter(counts.values())
        return min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.95,
        )

    train_bigrams = [bigram for text in train_texts for bigram in _bigrams(text)]
    rng = random.Random(1)
    counts = Counter(train_bigrams)
    context_counts = Counter(context for context, _ in train_bigrams)
    table_sizes = defaultdict(
        list, {bigram: [count] for bigram, count in counts.items()}
    )
    context_tables = Counter(context for context, _ in counts)
    parent_counts = Counter(word for _, word in counts)
    discount = estimate_discount(counts)
    parent_discount = estimate_discount(parent_counts)
    n_tables = len(counts)
    mean_probs = Counter()
    base_mass = (strength + parent_discount * len(parent_counts)) / (
        len(parent_counts) + 1
    )
    for sweep in range(n_sweeps):
        for context, word in train_bigrams:
            sizes = table_sizes[context, word]
            if sizes == [1]:
                continue
            n_tables_before = len(sizes)
            sizes[rng.choices(range(n_tables_before), sizes)[0]] -= 1
            sizes[:] = filter(None, sizes)
            n_removed = n_tables_before - len(sizes)
            parent_prob = (parent_counts[word] - n_removed - parent_discount) / (
                strength + n_tables - n_removed
            )
            weights = [
                *(size - discount for size in sizes),
                (strength + discount * (context_tables[context] - n_removed))
                * parent_prob,
            ]
            sizes.append(0)
            sizes[rng.choices(range(len(sizes)), weights)[0]] += 1
            sizes[:] = filter(None, sizes)
            context_tables[context] += len(sizes) - n_tables_before
            parent_counts[word] += len(sizes) - n_tables_before
            n_tables += len(sizes) - n_tables_before
        for context, word in (
            {bigram for text in texts for bigram in _bigrams(text)}
            if sweep >= n_sweeps / 2
            else ()
        ):
            parent_prob = (
                max(parent_counts[word] - parent_discount, 0) + base_mass
            ) / (strength + n_tables)
            discounted_count = counts[context, word] - discount * len(
                table_sizes[context, word]
            )
            prob = (
                discounted_count
                + (strength + discount * context_tables[context]) * parent_prob
            ) / (strength + context_counts[context])
            mean_probs[context, word] += prob / (n_sweeps / 2)
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in _bigrams(text))
        for text in texts
    ]
