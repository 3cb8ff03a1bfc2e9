"""A lightweight classifier, trained on manual reviews, of whether a hit matches its search term."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from shelfspark.functions.dates import utc_date
from shelfspark.functions.text import (
    normalize_text,
    split_categories,
    split_words,
    tokenize,
)
from shelfspark.models import fit_linear, is_held_out, prefix_values
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.ranking import top_per_key
from shelfspark.operators.reviews import CASE_KEY, normalize_case_keys
from shelfspark.operators.verdicts import FAIL, PASS
from shelfspark.scratch import materialize

NUM_FEATURES = 1 << 17


class MatchJudge:
    """Logistic regression on a hit's term, description and categories.

    Features are the description's coverage of the term, its other words and the categories. Words
    and categories are also crossed with the term's last word, so "marinade" can count against every
    kind of kefir.
    """

    def __init__(self, path: str) -> None:
        """Load the model saved at ``path``."""
        self._model = LogisticRegressionModel.load(str(path))

    @classmethod
    def train(
        cls, labels: DataFrame, path: str, num_features: int = NUM_FEATURES
    ) -> "MatchJudge":
        """Fit a model on all pass/fail reviews, and save it in the new directory ``path``.

        Repeated reviews of a case increase its sample weight.
        """
        binary_labels = normalize_case_keys(labels.where(col("label").isin(PASS, FAIL)))
        passed = (col("label") == PASS).cast("bigint").alias("passed")
        counts = binary_labels.groupBy(*CASE_KEY, passed).count()
        # One blank case per label keeps the fit defined even if the reviews lack that label.
        blank_case = [lit("") for _ in CASE_KEY]
        prior = labels.sparkSession.range(2, numPartitions=1).select(
            *blank_case, "id", lit(1)
        )
        estimator = LogisticRegression(
            labelCol="passed", weightCol="count", regParam=3e-4, standardization=False
        )
        train_df = _with_features(counts.union(prior), num_features)
        train_df = materialize(train_df.select("features", "passed", "count"))
        fit_linear(estimator, train_df).save(str(path))
        return cls(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pass_probability`` and ``predicted_label`` to hits, reviews or curated rows."""
        texts = df.select(
            "search_term", "description", "categories", struct("*").alias("row")
        )
        scored = self._model.transform(
            _with_features(normalize_case_keys(texts), self._model.numFeatures)
        )
        probability = vector_to_array(col("probability"))[1].alias("pass_probability")
        predicted = when(col("pass_probability") >= 0.5, PASS).otherwise(FAIL)
        return scored.select("row.*", probability).withColumn(
            "predicted_label", predicted
        )


def split_by_time(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pass/fail reviews into training and test sets, holding out the last week for testing."""
    label_date = utc_date("labelled_at")
    is_recent = is_held_out(
        label_date, lit(labels.select(F.max(label_date)).first()[0]).cast("date")
    )
    binary_labels = labels.where(col("label").isin(PASS, FAIL))
    return binary_labels.where(~is_recent), binary_labels.where(is_recent)


def area_under_curve(scored: DataFrame) -> float:
    """Return the area under the ROC curve for scored reviews."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="pass_probability", labelCol="passed"
    )
    return evaluator.evaluate(
        scored.withColumn("passed", (col("label") == PASS).cast("double"))
    )


def rank_suspect_matches(
    curated: DataFrame, labels: DataFrame, judge: MatchJudge, top: int = 10
) -> DataFrame:
    """Build a review queue of each term's lowest-scoring unreviewed curated products.

    ``curated_rows`` and ``stores`` show how much of the table an incorrect match would affect.
    """
    unreviewed = (
        normalize_case_keys(curated)
        .groupBy(*CASE_KEY)
        .agg(
            count("*").alias("curated_rows"),
            count_distinct("location_id").alias("stores"),
        )
        .join(
            normalize_case_keys(labels).select(*CASE_KEY).distinct(),
            list(CASE_KEY),
            "left_anti",
        )
    )
    scored = judge.score(unreviewed.withColumn("search_term", col("term")))
    order = ["pass_probability", desc("curated_rows"), "description", "categories"]
    return top_per_key(scored, ["term"], order, top).select(
        "term",
        "place",
        "description",
        "categories",
        "pass_probability",
        "predicted_label",
        "curated_rows",
        "stores",
    )


def _with_features(cases: DataFrame, num_features: int) -> DataFrame:
    text = col("text")
    head_noun = col("noun")
    coverage = col("cover")
    tokenized = with_column_evaluated_once(
        cases, "text", normalize_text("description")
    ).withColumns(
        {
            "tokens": tokenize("term"),
            "words": split_words(text),
            "shelves": split_categories("categories"),
        }
    )
    n_missing_substrings = size(F.filter("tokens", lambda token: ~text.contains(token)))
    n_missing_words = size(array_except("tokens", "words"))
    last_token = coalesce(try_element_at("tokens", lit(-1)), "term")
    enriched = tokenized.withColumns(
        {
            "noun": last_token,
            "cover": concat_ws(
                "|", n_missing_substrings, n_missing_words, text.contains(last_token)
            ),
            "others": array_except("words", "tokens"),
        }
    )
    feature_tokens = concat(
        prefix_values(array(lit(""), "term"), lit("cover"), coverage),
        prefix_values("others", lit("word")),
        prefix_values("others", lit("word"), head_noun),
        prefix_values("shelves", lit("shelf")),
        prefix_values("shelves", lit("shelf"), head_noun),
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        enriched.select(*cases.columns, feature_tokens.alias("clues"))
    )
