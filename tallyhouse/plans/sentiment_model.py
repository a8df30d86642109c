"""Comment sentiment: learn the rating-based label from comment text.

A Spark ML pipeline -- tokenise the normalised comment (lower case, outer
white space removed), hash unigrams and bigrams, weight by IDF, and fit a
multinomial logistic regression whose classes are weighted inversely to their
frequency so that the rarer neutral class is still recalled.  Training and
scoring are distributed; the fitted pipeline is saved for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalised_comment

LABELS = ["positivo", "neutro", "negativo"]


def _label(sentiment):
    return (F.when(sentiment == LABELS[0], 0.0).when(sentiment == LABELS[1], 1.0)
            .when(sentiment == LABELS[2], 2.0))


def build_pipeline(features: int = 1 << 18, reg: float = 0.001) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                            toLowercase=False)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    joined = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            family="multinomial", regParam=reg, maxIter=100)
    return Pipeline(stages=[tokens, bigrams, joined, tf, idf, lr])


def commented(reviews: DataFrame) -> DataFrame:
    text = normalised_comment(F.col("comment"))
    return reviews.withColumn("text", text).where(F.col("text").isNotNull() & (F.col("text") != ""))


def train(reviews: DataFrame) -> PipelineModel:
    """Fit on reviews with a non-empty comment and a rating; label = sentiment."""
    rows = commented(reviews).where(F.col("rating").isNotNull() & F.col("sentiment").isNotNull())
    rows = rows.withColumn("label", _label(F.col("sentiment")))
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = float(sum(counts.values())) or 1.0
    weight = F.lit(1.0)
    for label, n in counts.items():
        weight = F.when(F.col("label") == label, F.lit(total / (len(counts) * n))).otherwise(weight)
    return build_pipeline().fit(rows.withColumn("weight", weight))


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """review_id, predicted label and the probability of that label."""
    scored = model.transform(commented(reviews))
    probs = vector_to_array(F.col("probability"))
    index = F.col("prediction").cast("int")
    names = F.array(*[F.lit(x) for x in LABELS])
    return scored.select("review_id", F.element_at(names, index + 1).alias("predicted"),
                         F.element_at(probs, index + 1).cast("double").alias("confidence"))


def train_and_predict(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train, save the model to ``model_path`` and score every commented review."""
    model = train(reviews)
    model.write().overwrite().save(model_path)
    return predict(PipelineModel.load(model_path), reviews)
