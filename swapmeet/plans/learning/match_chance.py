"""Predict the probability that a new offer is matched within a day.

The model is a logistic regression. Its features are the shapes of the offer's texts and how often
those exact texts appear as gives and takes in the stored offers.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    lit,
    log,
    min_by,
    struct,
)

from swapmeet.functions.text import apply_rewrites
from swapmeet.functions.times import DAY, timestamp_literal, add_duration
from swapmeet.operators.joins import join_summary
from swapmeet.operators.offers import to_store_columns
from swapmeet.operators.records import decode_rows
from swapmeet.plans.learning.quality import report_quality
from swapmeet.schemas import MATCH, OFFER, RECORD_ORDER, select_fields
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_folder
from swapmeet.workspace import (
    materialize,
    materialize_all,
    materialize_measured,
    resolve_output_folder,
)

_TEXT_COLUMNS = ["give", "take"]
_FEATURE_COLUMNS = [
    f"{text_col}_{feature}"
    for text_col in _TEXT_COLUMNS
    for feature in ("shape", "given", "wanted")
]
_NUM_HASHED_FEATURES = 4096
# A text's shape preserves its punctuation and capitalization: "(?i)Acme saw" has the shape "(?w)Aw w".
_SHAPE_REWRITES = [(r"[\p{L}\p{N}&&[^\p{Lu}]]+", "w"), (r"\p{Lu}+", "A")]
# The L2 penalty has the weight of this many examples, so its effect shrinks as the training set grows.
_REGULARIZATION_WEIGHT = 3
_MAX_ITERATIONS = 30


def predict_offer_match(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    train_until: str = "2024-03-22",
) -> DataFrame:
    """Predict which new offers are matched within a day, so users can be warned when a match is unlikely.

    Trains on offers first posted before ``train_until``. Returns each later GUID with its true
    ``label`` and predicted ``probability``. Saves the ``model`` for ``score_offers`` and writes its
    metrics on the held-out offers to ``quality``.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    offers, frequencies = materialize_all(
        _get_first_posts(data.offer_topic.read(spark)),
        _compute_text_frequencies(data.offers.scan(spark)),
    )
    features = _with_categorical_features(
        _with_label(offers, data.match_topic.read(spark)), frequencies
    ).drop(*_TEXT_COLUMNS)
    is_training = col("ts") < timestamp_literal(train_until)
    examples, training_size = materialize_measured(features, count_if(is_training))
    if not training_size:
        raise ValueError(f"there are no offers before {train_until} to learn from")

    replace_folder(
        spark,
        f"{output}/model",
        _train_model(examples.filter(is_training), training_size).save,
    )
    predictions = _score_examples(
        examples.filter(~is_training), f"{output}/model"
    ).select("offer_guid", "label", "probability")
    report_quality("match chance", _compute_quality_metrics(predictions), output)
    return predictions


def score_offers(
    offers: DataFrame, stored_offers: DataFrame, model_path: str
) -> DataFrame:
    """Use a saved model to add the match ``probability`` to new offers with ``give`` and ``take`` columns."""
    features = _with_categorical_features(
        offers, materialize(_compute_text_frequencies(stored_offers))
    )
    return _score_examples(features, model_path).select(*offers.columns, "probability")


def _get_first_posts(offer_rows: DataFrame) -> DataFrame:
    posts = to_store_columns(decode_rows(offer_rows, OFFER)).dropna(subset="offer_guid")
    first_post = min_by(struct("ts", *_TEXT_COLUMNS), struct(*RECORD_ORDER)).alias(
        "first"
    )
    return posts.groupBy("offer_guid").agg(first_post).select("offer_guid", "first.*")


def _with_label(offers: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the offer was the stream side of a match within a day, otherwise 0."""
    matches = decode_rows(match_rows, select_fields(MATCH, "streamOfferGuid")).select(
        col("streamOfferGuid").alias("offer_guid"), col("ts").alias("matched_at")
    )
    within_day = col("matched_at").between(col("ts"), add_duration("ts", DAY))
    matched_offers = join_summary(matches, offers, ["offer_guid"]).filter(within_day)
    labels = matched_offers.select("offer_guid", lit(1).alias("label")).distinct()
    return offers.join(labels, "offer_guid", "left").fillna(0, ["label"])


def _compute_text_frequencies(stored_offers: DataFrame) -> DataFrame:
    """Return ``text, given, wanted``: log-bucketed counts of the stored offers that give and take each text."""

    def frequency_bucket(role: str) -> Column:
        return ceil(log(4.0, count_if(col("role") == role) + 1)).cast("string")

    texts = stored_offers.unpivot([], _TEXT_COLUMNS, "role", "text")
    return texts.groupBy("text").agg(
        frequency_bucket("give").alias("given"),
        frequency_bucket("take").alias("wanted"),
    )


def _with_categorical_features(offers: DataFrame, frequencies: DataFrame) -> DataFrame:
    for text_col in _TEXT_COLUMNS:
        offers = offers.join(
            frequencies.toDF(text_col, f"{text_col}_given", f"{text_col}_wanted"),
            text_col,
            "left",
        )
        offers = offers.withColumn(
            f"{text_col}_shape", apply_rewrites(col(text_col), _SHAPE_REWRITES)
        )
    return offers.fillna("none", _FEATURE_COLUMNS)


def _with_hashed_features(examples: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(examples)


def _train_model(examples: DataFrame, example_count: int) -> LogisticRegressionModel:
    """Fit the model, merging examples with the same features and label into one weighted row to speed up iterations."""
    weighted = materialize(
        examples.groupBy(*_FEATURE_COLUMNS, "label").agg(count("*").alias("weight"))
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=_REGULARIZATION_WEIGHT / example_count,
        maxIter=_MAX_ITERATIONS,
    )
    return regression.fit(_with_hashed_features(weighted))


def _score_examples(examples: DataFrame, model_path: str) -> DataFrame:
    # Load the saved model: a newly trained one references its session, which cannot be serialized to the executors.
    model = LogisticRegressionModel.load(model_path)
    return model.transform(_with_hashed_features(examples)).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def _compute_quality_metrics(predictions: DataFrame) -> DataFrame:
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions
    )
    return predictions.agg(
        count("*").alias("offers"),
        avg("label").alias("matched_share"),
        avg(F.pow(col("probability") - col("label"), 2)).alias("brier_score"),
        lit(auc).alias("area_under_roc"),
    )
