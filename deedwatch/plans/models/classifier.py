"""Shared helpers to train, save, apply and evaluate binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.operators.running import sum_before, with_running_aggregates
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

# Feature hashing bounds the model size regardless of cardinality and avoids a pass to build a vocabulary.
HASHED_FEATURES = 4096


def train_and_score(
    store: Store,
    name: str,
    examples: DataFrame,
    features: Sequence[str],
    reg_param: float = 0.001,
) -> DataFrame:
    """Fit a logistic regression on the labelled `examples` that are not `held_out`, then score all examples.

    String features are categorical and numeric features are continuous. One commit publishes the saved model as
    `<name>_model`, its predicted probability (`chance`) for each example as `<name>_scores`, and its holdout
    metrics as `<name>_quality`. If the training set is empty, every probability is 0.5.
    """
    examples = materialise(examples)
    # Collapse identical examples into one weighted row, so training iterates over distinct examples only.
    labelled = examples.filter("label IS NOT NULL AND NOT held_out")
    training = materialise(
        labelled.groupBy(
            *features, F.col("label").cast("double").alias("target")
        ).count()
    )
    with store.transaction() as transaction:
        if training.isEmpty():
            scored = examples.withColumn("chance", F.lit(0.5))
        else:
            model_path = transaction.export(
                f"{name}_model", _build_pipeline(features, reg_param).fit(training).save
            ).result()
            scored = PipelineModel.load(model_path).transform(examples)
            scored = scored.withColumn(
                "chance", vector_to_array(F.col("probability"))[1]
            )
        scores = transaction.replace(
            f"{name}_scores", scored.select(*examples.drop(*features).columns, "chance")
        )
        transaction.replace(
            f"{name}_quality",
            quality(scores.result().filter("held_out AND label IS NOT NULL")),
        )
    return scores.result()


def _build_pipeline(features: Sequence[str], reg_param: float) -> Pipeline:
    # Without standardisation, regularisation is strongest on rare categories, which have the least training data.
    regression = LogisticRegression(
        labelCol="target",
        weightCol="count",
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=25,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, regression])


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the example count, fraction of positives, Brier score and exact ROC AUC."""
    counts_by_score = scores.groupBy("chance").agg(
        F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no")
    )
    n_pos = F.col("yes")
    n_neg = F.col("no")
    probability = F.col("chance")
    n_examples = F.sum(n_pos + n_neg)
    n_pairs = F.sum(n_pos).cast("double") * F.sum(n_neg)
    return with_running_aggregates(
        counts_by_score, order_by=["chance"], no_below=sum_before(n_neg)
    ).agg(
        F.zeroifnull(n_examples).alias("n_examples"),
        F.try_divide(F.sum(n_pos), n_examples).alias("positive_share"),
        F.try_divide(
            F.sum(n_pos * (1 - probability) ** 2 + n_neg * probability**2), n_examples
        ).alias("brier_score"),
        F.try_divide(F.sum(n_pos * (F.col("no_below") + n_neg / 2)), n_pairs).alias(
            "roc_area"
        ),
    )
