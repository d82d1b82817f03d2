"""Predict a protocol's category from its description."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, lower, regexp_extract_all, right

from rankdrift.operators.latest import latest_per_key
from rankdrift.plans.protocols import SNAPSHOT_TIME
from rankdrift.runtime import checkpoint
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS

# Words are hashed into this many features, so the model doesn't grow with the vocabulary.
WORD_FEATURES = 2**15
# Most features never occur, so the usual add-one smoothing would outweigh the observed counts.
SMOOTHING = 0.01
WORD_PATTERN = r"[\p{L}\p{N}]+"

HELD_OUT_ID_ENDINGS = ("0", "5")


def with_predicted_category(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` for each ``description``, or null if ``train_df`` is empty.

    Uses complement naive Bayes (Rennie et al., 2003) over each text's distinct words, which unlike
    standard naive Bayes is not biased towards large categories. Training only aggregates counts,
    so the result does not depend on partitioning.
    """
    if train_df.isEmpty():
        return df.withColumn("predicted_category", lit(None).cast("string"))
    words = regexp_extract_all(lower("description"), lit(WORD_PATTERN), 0)
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement", smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(
        indexer.transform(train_df).withColumn("words", words)
    )
    predictions = model.transform(df.withColumn("words", words))
    return predictions.select(*df.columns, "predicted_category")


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for unlabelled protocols, which category rankings otherwise exclude.

    A fifth of the labelled protocols is held out and also scored, so that the accuracy of the
    predictions can be evaluated.
    """
    raw = PROTOCOL_SNAPSHOTS.read(spark, data_dir).select(
        "id", SNAPSHOT_TIME, "category", "description"
    )
    latest = latest_per_key(raw, ["id"], [SNAPSHOT_TIME])
    protocols = checkpoint(latest.filter(isnotnull("description")))
    is_train = isnotnull("category") & ~right("id", lit(1)).isin(*HELD_OUT_ID_ENDINGS)
    predictions = with_predicted_category(
        protocols.filter(~is_train), protocols.filter(is_train)
    )
    return predictions.select("id", "category", "predicted_category")
