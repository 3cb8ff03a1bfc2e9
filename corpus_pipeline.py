"""Convert raw documents to token ids: filter by language, deduplicate, mix and encode.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages but the last preserve their input columns, regardless of name. The mixing stage adds
``mix_position`` and ``mix_pass``, which the last stage passes through. Files do not preserve row
order, so sort the result by ``mix_position`` before training.

See the operators' docstrings for how nulls, empty and long texts, ties and duplicates are handled.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct

from shelfspark.llm.language import fit_language_model, identify_language
from shelfspark.llm.lines import drop_repeated_lines
from shelfspark.llm.minhash import drop_near_duplicates
from shelfspark.llm.mixing import PASS, POSITION
from shelfspark.llm.queries import encode_and_verify, read_table, standard_mix
from shelfspark.scratch import materialize_as_table
from shelfspark.session import ARROW_BATCH_SETTING, DEFAULT_SETTINGS


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters."""
    _set_default_arrow_batch_size(spark)
    classified_df = identify_language(
        _select_inputs_with_row_struct(docs), fit_language_model(docs)
    )
    return classified_df.where(~col("rejected")).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents, and drop documents with no lines left."""
    cleaned_df = drop_repeated_lines(_select_inputs_with_row_struct(docs)).where(
        col("n_dropped") < col("n_lines")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", char_length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times and assign its positions in the mix."""
    return standard_mix(docs).arrange(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as token ids and check that they decode. Each pass is segmented separately."""
    return encode_and_verify(
        docs, [name for name in ("doc_id", POSITION, PASS) if name in docs.columns]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("minhash_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use a small Arrow batch size for all stages, unless the session already configures one."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, DEFAULT_SETTINGS[ARROW_BATCH_SETTING])


def _select_inputs_with_row_struct(docs: DataFrame) -> DataFrame:
    """Select operator inputs, and nest all columns in ``row`` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
