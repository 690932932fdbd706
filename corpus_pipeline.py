"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

    python corpus_pipeline.py run DATA_DIR --out-dir OUT_DIR

Each stage takes the session, the previous stage's output and the input directory. Its result is checkpointed to
Parquet, so losing an executor recomputes at most part of one stage. All stages except the last preserve their input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from heartwood.cli import main
from heartwood.llm.jobs import TOXICITY_THRESHOLD, fit_toxicity, build_token_segments
from heartwood.llm.packing import assign_segments
from heartwood.llm.quality import evaluate_quality
from heartwood.llm.simhash import drop_near_duplicates
from heartwood.llm.substrings import remove_duplicate_spans
from heartwood.sources.tables import OutputFolder, read_table


def _nest_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``text`` and ``input_cols``, and nest the row in a struct so that added columns can't overwrite it."""
    return docs.select(
        "text", *input_cols, struct("*").withField("text", lit("")).alias("row")
    )


def _unnest_row(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return _unnest_row(
        evaluate_quality(_nest_row(docs, "lang", "source")).filter("kept")
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fit on the labelled data in ``sf_dir``. Null text is treated as empty."""
    return _unnest_row(
        fit_toxicity(spark, sf_dir)
        .score(_nest_row(docs))
        .filter(col("score") < TOXICITY_THRESHOLD)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate earlier ones and update ``n_chars``. Rows are kept even if no text remains."""
    deduped_df = remove_duplicate_spans(_nest_row(docs, "doc_id"))
    row = col("row")
    if "n_chars" in docs.columns:
        updated_row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
        deduped_df = deduped_df.withColumn(
            "row", when(col("n_removed") > 0, updated_row).otherwise(row)
        )
    return _unnest_row(deduped_df)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ``ids`` and its position in a packed sequence.

    A document without text produces only an end token.
    """
    packed_df = assign_segments(build_token_segments(docs))
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, write each output under its stage name, and return the final one."""
    output = OutputFolder.of(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
