"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Queries that can be expressed in SQL have a DuckDB reference query of the same name in this package.
"""

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    char_length,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    trim,
)

from shelfspark.llm import pieces
from shelfspark.llm.exact import exact_duplicates
from shelfspark.llm.extraction import extract_main_text, fit_token_weights
from shelfspark.llm.frames import text_or_empty
from shelfspark.llm.language import fit_language_model, identify_language
from shelfspark.llm.lattice import embedding_duplicates
from shelfspark.llm.license_templates import FAMILY_NAMES, TEMPLATES
from shelfspark.llm.licenses import index_templates, scan_licenses
from shelfspark.llm.lines import drop_repeated_lines
from shelfspark.llm.minhash import find_near_duplicates
from shelfspark.llm.mixing import Mixture, mix_sources
from shelfspark.llm.quality import fit_quality_model, score_quality
from shelfspark.llm.substrings import remove_repeated_passages


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigrams have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of 0.93 or more."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_duplicates(embeddings, threshold=0.93, within="label")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`standard_mix` takes from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans; return word counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(regexp_replace(text_or_empty(), whitespace_pattern, " "))
    return remove_repeated_passages(docs, window_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents; return line counts and a text hash."""
    docs = read_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs, min_chars=20, min_docs=3).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of case-insensitive exact duplicates."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
    return groups.withColumn("text_sha256", sha2("content", 256)).drop("content")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    return identify_language(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    forest = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    return score_quality(docs, forest).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece token ids using :func:`encode_and_verify`."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and the first and last mention of a base license family."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    all_matches = col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(family_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(docs, index_templates(docs)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def standard_mix(docs: DataFrame) -> Mixture:
    """Mix sources to 1.5x the corpus size in at most two epochs, cycling weights 3, 1, 2."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit([3, 1, 2])[source_index % 3])
    )
    return mix_sources(docs, weights, share=1.5, max_epochs=2)


def encode_and_verify(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Tokenize with 10% BPE dropout; return ``keys``, token ids and count, and a round-trip flag."""
    vocabulary = pieces.load_vocabulary()
    return pieces.encode(
        docs, vocabulary, dropout=0.1, keys=keys, with_decoded=True
    ).select(
        *keys,
        "ids",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
