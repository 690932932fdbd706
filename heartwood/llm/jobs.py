"""Jobs that run the corpus operators on a data directory's documents, labels, pages, labelled URLs and embeddings.

Each job returns one report row per input row, with a digest where the operator outputs a full text or list of ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, lpad, sha2

from heartwood.llm.bpe import BytePairCodec, n_tokens
from heartwood.llm.extraction import extract_main_text
from heartwood.llm.language_model import score_documents
from heartwood.llm.neighbours import PermutationIndex
from heartwood.llm.packing import (
    MAX_SEQUENCE_LENGTH,
    split_into_segments,
    assign_segments,
)
from heartwood.llm.quality import evaluate_quality
from heartwood.llm.simhash import near_duplicate_groups
from heartwood.llm.substrings import WINDOW_WORDS, remove_duplicate_spans
from heartwood.llm.toxicity import ToxicityLearner, ToxicityModel
from heartwood.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from heartwood.llm.words import normalize_whitespace, text_or_empty
from heartwood.operators.tables import ensure_min_partitions
from heartwood.sources.tables import read_table

TOXICITY_THRESHOLD = 0.5
EOS_TOKEN_ID = 1
URL_RULES = (
    UrlRule(ALLOW, "com/"),
    UrlRule(BLOCK, "example.com/en/"),
    UrlRule(ALLOW, "www.example.com/en/"),
    UrlRule(BLOCK, "net/es/"),
    UrlRule(BLOCK, "net/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return ToxicityLearner().fit(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    scored = fit_toxicity(spark, data_dir).score(_read_documents(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def classify_pages(pages: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Classify each page's URL using ``URL_RULES`` and a model trained on the labelled URLs."""
    return classify_urls(
        pages.select("page_id", "url"), UrlModel.fit(labelled_df), URL_RULES
    ).drop("url")


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a character n-gram model.

    ``labelled_urls`` is the path to a Parquet table with ``url`` and ``blocked`` columns. It defaults to the table of
    that name in ``data_dir``.
    """
    labelled_df = (
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else read_table(spark, data_dir, "labelled_urls")
    )
    return classify_pages(read_table(spark, data_dir, "pages"), labelled_df)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, count: int = 5, query_every: int = 50
) -> DataFrame:
    """Find cosine nearest neighbours of each embedding whose id is a multiple of ``query_every``, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), count
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on six of seven folds."""
    scores = score_documents(
        _read_documents(spark, data_dir), learn_from=~_in_fold(2, 7)
    )
    return scores.select(
        "doc_id", _in_fold(2, 7).alias("held_out"), *scores.columns[1:]
    )


def build_token_segments(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, append EOS, split into segments that fit a sequence, and checksum each segment's ids."""
    segments = split_into_segments(
        BytePairCodec.compile(docs, tokenizer).encode(docs), EOS_TOKEN_ID, capacity
    )
    return segments.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all document segments into as few training sequences as possible."""
    return assign_segments(
        build_token_segments(
            _read_documents(spark, data_dir), tokenizer, capacity
        ).drop("ids"),
        capacity,
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    codec = BytePairCodec.compile(docs, tokenizer)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return codec.decode(codec.encode(docs)).select(
        "doc_id", n_tokens("ids").alias("n_tokens"), *digests
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, removing site template boilerplate."""
    pages = ensure_min_partitions(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and check them against the thresholds for its language and source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    evaluated = evaluate_quality(docs, keep_text=False)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("failed"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove spans that duplicate earlier ones. Report total and removed word counts and a digest of the rest."""
    digest = sha2(normalize_whitespace(text_or_empty("text")), 256)
    deduplicated = remove_duplicate_spans(_read_documents(spark, data_dir), width=width)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


JOBS = (
    main_texts,
    url_verdicts,
    quality_verdicts,
    toxicity_scores,
    language_model_scores,
    near_duplicates,
    repeated_passages,
    nearest_neighbours,
    token_round_trip,
    packed_sequences,
)
