"""Learned models over the warehouse: milestone labels and go-live delays.

Both are Spark ML pipelines trained and applied as distributed jobs; trained
models are stored as new versioned folders with their evaluation.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, OneHotEncoder,
                                RegexTokenizer, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions.parsing import iso_instant, utc_date
from onramp.functions.rules import OTHER
from onramp.sources.landing import mark_committed, new_version

HOLDOUT_MODULUS = 5
MIN_CONFIDENCE = 0.5


def holdout(task_id) -> F.Column:
    """Tasks whose id, read as a number, is divisible by 5 are held out of training."""
    n = F.col(task_id).try_cast("decimal(38,0)")
    return F.coalesce(n % F.lit(HOLDOUT_MODULUS) == 0, F.lit(False))


def title_pipeline(features: int = 1 << 14) -> Pipeline:
    """Word and character-trigram features of the lower-cased title, then logistic regression."""
    words = RegexTokenizer(inputCol="title_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                           toLowercase=True)
    chars = RegexTokenizer(inputCol="title_text", outputCol="chars", pattern="", toLowercase=True,
                           minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=features)
    tf_tri = HashingTF(inputCol="trigrams", outputCol="tf_tri", numFeatures=features)
    both = VectorAssembler(inputCols=["tf_words", "tf_tri"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    label = StringIndexer(inputCol="milestone_type", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(maxIter=30, regParam=1e-3, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[label, words, chars, trigrams, tf_words, tf_tri, both, idf, lr])


def _titled(df: DataFrame) -> DataFrame:
    return df.withColumn("title_text", F.coalesce(F.col("task_title"), F.lit("")))


def train_title_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on rule-labelled tasks (labels other than 'Other', not held out)."""
    train = labelled.where((F.col("milestone_type") != OTHER) & ~holdout("task_id")
                           & F.col("task_title").isNotNull())
    return title_pipeline().fit(_titled(train))


def predict_titles(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    """A label and confidence for every task; 'Other' below the confidence bar or without title."""
    labels = model.stages[0].labels
    scored = model.transform(_titled(tasks.select("task_id", "task_title").withColumn("milestone_type", F.lit(OTHER))))
    to_label = IndexToString(inputCol="prediction", outputCol="raw_label", labels=labels)
    scored = to_label.transform(scored)
    conf = F.array_max(vector_to_array("probability"))
    predicted = (F.when(F.col("task_title").isNull() | (conf < MIN_CONFIDENCE), F.lit(OTHER))
                  .otherwise(F.col("raw_label")))
    return scored.select("task_id", predicted.alias("predicted_type"),
                         F.when(F.col("task_title").isNull(), F.lit(0.0)).otherwise(conf).alias("confidence"))


def holdout_agreement(predictions: DataFrame, labelled: DataFrame) -> float:
    """Share of held-out, rule-labelled (not 'Other') tasks whose prediction equals the rule."""
    held = labelled.where(holdout("task_id") & (F.col("milestone_type") != OTHER)).select("task_id", "milestone_type")
    j = held.join(predictions, "task_id")
    row = j.agg(F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("predicted_type") == F.col("milestone_type"), 1)).alias("hit")).first()
    return (row["hit"] / row["n"]) if row["n"] else 1.0


def store_model(spark: SparkSession, model: PipelineModel, metrics: dict, folder: str) -> str:
    """Save a model and its metrics (one JSON text) into a new committed version folder."""
    version = f"{folder.rstrip('/')}/v={new_version()}"
    model.write().save(f"{version}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1) \
        .write.text(f"{version}/metrics")
    mark_committed(spark, version)
    return version


# --- go-live delay ---------------------------------------------------------

DELAY_FEATURES = ["log_routes", "log_amount", "log_cost", "cohort_vec"]
SAME_DAY = 0.5
# A hundred years: no go-live is in sight, as when none of the deals alike has gone live.
MOST_DAYS = 36_525.0


def _delay_frame(journey: DataFrame, as_of: str) -> DataFrame:
    """What is known of a deal at its close, with its wait and whether go-live ended it.

    ``open_days`` runs from the close to ``as_of``.  ``label`` is the time to go-live, or for
    deals still waiting the time so far (``censor`` is then 0).  Milestones belong to companies,
    so a customer can be live before a deal closes; such deals have no delay and no label.
    """
    open_days = (F.unix_micros(iso_instant(F.lit(as_of))) - F.unix_micros("close_date")) / 86_400_000_000
    live = F.col("days_close_to_golive")
    label = F.when(live.isNull(), F.when(F.col("open_days") > 0, F.col("open_days"))).when(
        live >= 0, F.greatest(live.cast("double"), F.lit(SAME_DAY)))

    def size(name: str) -> F.Column:
        return F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return journey.withColumn("open_days", F.greatest(open_days, F.lit(0.0))).select(
        "deal_id", "close_date", "customer_size_cohort", "days_close_to_golive", "open_days",
        size("daily_routes").alias("log_routes"), size("deal_amount").alias("log_amount"),
        size("implementation_cost").alias("log_cost"), label.alias("label"),
        live.isNotNull().cast("double").alias("censor"))


def delay_pipeline() -> Pipeline:
    """Weibull survival regression, which also learns from deals that are still waiting."""
    cohort = StringIndexer(inputCol="customer_size_cohort", outputCol="cohort_i", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["cohort_i"], outputCols=["cohort_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=DELAY_FEATURES, outputCol="features")
    return Pipeline(stages=[cohort, onehot, assemble, AFTSurvivalRegression(maxIter=100)])


def _with_hazard(model: PipelineModel, deals: DataFrame) -> tuple[DataFrame, F.Column]:
    """Deals with the hazard gathered by ``open_days``, and the power that turns a hazard into days."""
    power = F.lit(float(model.stages[-1].scale))
    return model.transform(deals).withColumn("hazard", F.pow(F.col("open_days") / F.col("prediction"), 1 / power)), power


def golive_delay_model(journey: DataFrame, as_of: str) -> tuple[PipelineModel, DataFrame, dict]:
    """Learn how long deals take from close to go-live; predict it for closed deals not yet live.

    The prediction is the median over deals alike that have waited as long, so it
    is never before ``as_of`` and grows with the wait, up to ``MOST_DAYS``.  Deals whose id is divisible by 5 are
    held out.  For those gone live, the mean absolute error is reported beside that of
    always saying the median delay.  At least one deal must have gone live after its
    close.  Returns (model, predictions, metrics).
    """
    frame = _delay_frame(journey, as_of)
    known = frame.where(F.col("label").isNotNull())
    train, live = known.where(~holdout("deal_id")), F.col("censor") == 1
    usual, trained = train.where(live).agg(F.median("label"), F.count("*")).first()
    if not trained:
        raise ValueError("no deal has gone live after its close, so there is no delay to learn")
    model = delay_pipeline().fit(train)
    # These are known to have gone live by as_of, so half of their chance to do so until then counts.
    held, power = _with_hazard(model, known.where(holdout("deal_id") & live))
    expected = F.col("prediction") * F.pow(-F.log((1 + F.exp(-F.col("hazard"))) / 2), power)
    error, usual_error, n = held.agg(F.avg(F.abs(expected - F.col("label"))), F.avg(F.abs(usual - F.col("label"))), F.count("*")).first()
    metrics = {"holdout_mae_days": error, "holdout_mae_days_of_median": usual_error, "holdout_deals": n,
               "trained_deals_live": trained, "trained_deals_waiting": train.where(~live).count()}
    waiting, power = _with_hazard(model, frame.where("days_close_to_golive is null and close_date is not null"))
    median = F.col("prediction") * F.pow(F.col("hazard") + F.log(F.lit(2.0)), power)
    days = F.ceil(F.greatest(F.least(median, F.lit(MOST_DAYS)), "open_days")).cast("long")
    out = waiting.select("deal_id", "close_date", "customer_size_cohort", days.alias("predicted_days"),
                         F.timestamp_micros(F.unix_micros("close_date") + days * F.lit(86_400_000_000))
                         .alias("predicted_golive_date"))
    return model, out, metrics
