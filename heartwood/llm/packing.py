"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence capacity.

Only the segment count per length is collected to the driver, and only the plan is broadcast back; both are bounded by
the capacity. Segments are numbered within each length, with salting for skewed lengths, and that row number determines
each segment's slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from heartwood.functions.columns import column, make_unique_name, let, literal_array
from heartwood.llm.bpe import ID_BYTES, n_tokens
from heartwood.llm.packing_plan import PackingPattern, plan_sequences
from heartwood.operators.tables import literal_table, require_columns
from heartwood.session import shuffle_partitions
from heartwood.storage import stage_table

MAX_SEQUENCE_LENGTH = 4096
SALTS_PER_TASK = 8
_SLOT_SCHEMA = "length bigint, first bigint, last bigint, copies bigint, sequence_id bigint, offset bigint"


def split_into_segments(
    encoded_df: DataFrame,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    key: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Append ``eos_id`` to each document and split it into segments of ``capacity`` tokens; the last may be shorter.

    The output has the key, 0-based ``piece``, ``start`` within the document, ``length`` and ``ids``; other columns are
    dropped. Null or empty ids produce one segment containing only ``eos_id``. Every row is treated as a document, even
    if its key is null or duplicated.
    """
    ids_with_eos = concat(
        coalesce(column(ids_col), lit(b"")), lit(eos_id.to_bytes(ID_BYTES, "little"))
    )

    def split_document(token_ids: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            length = least(n_tokens(token_ids) - start, lit(capacity))
            ids = token_ids.substr(
                (ID_BYTES * start + 1).cast("int"), lit(ID_BYTES * capacity)
            )
            return struct(
                index.alias("piece"),
                start.alias("start"),
                length.alias("length"),
                ids.alias("ids"),
            )

        return transform(
            sequence(lit(0), n_tokens(token_ids) - 1, lit(capacity)), build_segment
        )

    return require_columns(encoded_df, [key, ids_col]).select(
        column(key), inline(let(ids_with_eos, split_document))
    )


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield a row per pattern and length with its range of segment row numbers and its starting sequence and offset."""
    assigned, sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, assigned[length], assigned[
                length
            ] + copies * repeats - 1, copies, sequence_id, offset
            assigned[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def _number_within_length(
    segments: DataFrame, counts: dict[int, int], key: str, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each segment length, salting frequent lengths to avoid skew.

    There are at most ``SALTS_PER_TASK`` salt buckets per task plus one per length, which bounds the offsets table.
    """
    salt_col, offset_col = (
        make_unique_name(name, segments.columns) for name in ("_lane", "_before")
    )
    per_salt = (
        sum(counts.values())
        // (SALTS_PER_TASK * shuffle_partitions(segments.sparkSession))
        + 1
    )
    n_salts = literal_array(
        (
            counts.get(length, 0) // per_salt + 1
            for length in range(max([0, *counts]) + 1)
        ),
        "int",
    )
    salted_df = segments.withColumn(
        salt_col, pmod(xxhash64(column(key), "piece"), n_salts[col("length")])
    )
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, salt_offset.alias(offset_col))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", salt_col).orderBy(column(key), "piece")
    )
    joined_df = salted_df.withColumn(output_col, local_rank).join(
        broadcast(offsets_df), ["length", salt_col]
    )
    return joined_df.select(
        *map(column, segments.columns),
        (col(offset_col) + col(output_col) - 1).alias(output_col)
    )


def assign_segments(
    segments: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, key: str = "doc_id"
) -> DataFrame:
    """Assign each segment a 0-based ``sequence_id`` and an ``offset``. Segments within a sequence are contiguous.

    Segments of equal length fill their slots in an order determined by the key and ``piece``; rows with null or
    duplicate keys each get their own slot. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other
    columns pass through. Empty input returns an empty DataFrame.
    """
    segments = stage_table(
        require_columns(segments, [key, "piece", "length"]), "pieces"
    )
    counts = dict(segments.groupBy("length").count().collect())
    rank_col, slot_col = (
        make_unique_name(name, segments.columns) for name in ("_rank", "_slot")
    )
    slots_df = literal_table(
        segments.sparkSession, _slots(plan_sequences(counts, capacity)), _SLOT_SCHEMA
    )

    numbered_df = _number_within_length(segments, counts, key, rank_col)
    slot = col(slot_col)
    join_condition = (col("length") == slot["length"]) & col(rank_col).between(
        slot["first"], slot["last"]
    )
    relative_rank = col(rank_col) - slot["first"]
    assignment_cols = {
        "sequence_id": slot["sequence_id"]
        + call_function("div", relative_rank, slot["copies"]),
        "offset": slot["offset"] + relative_rank % slot["copies"] * slot["length"],
    }
    joined_df = numbered_df.join(
        broadcast(slots_df.select(struct("*").alias(slot_col))), join_condition
    )
    return joined_df.withColumns(assignment_cols).drop(rank_col, slot_col)


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate assigned segments into one row per ``sequence_id``, with ``ids`` and segment start ``offsets``."""
    grouped_df = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )
