"""A minimal acyclic finite-state transducer (FST) from words to token ids, and memory-mapped arrays shared by tasks.

Words share the states of their common prefixes and suffixes (Daciuk et al., "Incremental Construction of Minimal
Acyclic Finite-State Automata", 2000). Each arc outputs the number of words from its source state that sort before those
using the arc, so a word's outputs sum to its index in the lexicon, which is used to look up its token ids.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from heartwood.llm.arrays import Ragged, lengths_to_offsets
from heartwood.storage import new_staging_path, write_bytes

Arrays = Mapping[str, np.ndarray]


def _build_minimal_states(words: Sequence[bytes]) -> list[tuple]:
    """Return states as ``(is_final, byte, target, byte, target, ...)``, with targets first and the start state last."""
    register, path, previous = {}, [[False]], b""

    def minimize_suffix(depth: int) -> None:
        """Deduplicate the states beyond ``depth``. This is safe because no later word passes through them."""
        while len(path) > depth + 1:
            state = register.setdefault(tuple(path.pop()), len(register))
            path[-1] += previous[len(path) - 1], state

    for word in words:
        prefix_length = len(commonprefix([previous, word]))
        minimize_suffix(prefix_length)
        path += ([False] for _ in word[prefix_length:])
        path[-1][0], previous = True, word
    minimize_suffix(0)
    return [*register, tuple(path[0])]


def compile_lexicon(words: Sequence[bytes], ids: Ragged) -> Arrays:
    """Compile words and their token ids into an FST stored as flat arrays. Words must be distinct and sorted ascending.

    Each state has four 64-bit masks marking the bytes it has arcs for, so an arc can be located with a popcount.
    """
    states = _build_minimal_states(words)
    word_counts = []
    slots = []
    targets = []
    outputs = []
    for state_id, (is_final, *arcs) in enumerate(states):
        n_words = int(is_final)
        for byte, target in zip(arcs[::2], arcs[1::2]):
            slots.append(256 * state_id + byte)
            targets.append(target)
            outputs.append(n_words)
            n_words += word_counts[target]
        word_counts.append(n_words)
    slots = np.array(slots, dtype=np.uint64)
    masks = np.zeros(4 * len(states), dtype=np.uint64)
    np.bitwise_or.at(masks, slots // 64, np.uint64(1) << slots % 64)
    return {
        "final": np.array([state[0] for state in states]),
        "masks": masks,
        "first_arcs": lengths_to_offsets(
            np.bitwise_count(masks).astype(np.int64)
        ).astype(np.int32),
        "targets": np.array(targets, dtype=np.int32),
        "outputs": np.array(outputs, dtype=np.int32),
        "id_offsets": lengths_to_offsets(ids.lengths).astype(np.int32),
        "ids": ids.values.astype(np.int32),
    }


def transduce(lexicon: Arrays, words: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the input indices and token ids of words found in the lexicon. Each step reads one byte of every word."""
    offsets = lengths_to_offsets(words.lengths)
    entry_indices = np.full(len(words.lengths), -1)
    active = np.arange(len(entry_indices))
    positions = offsets[:-1]
    state = np.full(len(entry_indices), len(lexicon["final"]) - 1)
    output = np.zeros(len(entry_indices), dtype=np.int32)
    while len(active):
        at_end = positions == offsets[active + 1]
        accepted = at_end & lexicon["final"][state]
        entry_indices[active[accepted]] = output[accepted]

        remaining = np.flatnonzero(~at_end)
        byte = words.values[positions[remaining]]
        slot = 4 * state[remaining] + (byte >> 6)
        bit = np.uint64(1) << (byte & 63)
        mask = lexicon["masks"][slot]
        has_arc = mask & bit != 0
        arc = (lexicon["first_arcs"][slot] + np.bitwise_count(mask & (bit - 1)))[
            has_arc
        ]
        remaining = remaining[has_arc]
        active = active[remaining]
        positions = positions[remaining] + 1
        state = lexicon["targets"][arc]
        output = output[remaining] + lexicon["outputs"][arc]
    matched = np.flatnonzero(entry_indices >= 0)
    starts, ends = (
        lexicon["id_offsets"][entry_indices[matched] + shift] for shift in (0, 1)
    )
    return matched, Ragged.cut(lexicon["ids"], starts, ends - starts)


@dataclass(frozen=True)
class MappedArrays:
    """Arrays in one file that Spark copies to current and future executors, where workers memory-map and share it."""

    file_name: str
    layout: dict[str, tuple[str, int, int]]

    @classmethod
    def publish(
        cls, spark: SparkSession, purpose: str, arrays: Arrays
    ) -> "MappedArrays":
        """Write the arrays to shared storage with 8-byte alignment and distribute the file to executors."""
        content, layout = bytearray(), {}
        for name, values in arrays.items():
            layout[name] = (values.dtype.str, len(values), len(content))
            content += values.tobytes() + bytes(-values.nbytes % 8)
        path = new_staging_path(spark, purpose) + ".bin"
        write_bytes(spark, path, bytes(content))
        spark.sparkContext.addFile(path)
        return cls(path.rpartition("/")[2], layout)

    def open(self) -> Arrays:
        """Memory-map the file and return read-only views of its arrays."""
        content = np.memmap(SparkFiles.get(self.file_name), mode="r")
        return {
            name: np.frombuffer(content, *spec) for name, spec in self.layout.items()
        }
