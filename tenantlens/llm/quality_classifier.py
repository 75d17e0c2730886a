"""Score documents by the probability that a rater would label them high quality.

Word vectors are learned from the whole corpus without labels. A small neural network is then
trained on the pooled vectors of a bounded sample of labelled documents. A fifth of the sample is
held out to calibrate the predicted probabilities.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from tenantlens.llm.batches import to_list_array, limit_arrow_batch_size
from tenantlens.llm.corpus import sanitized_text, with_struct_fields
from tenantlens.llm.network import MLPClassifier, fit_temperature, train_network
from tenantlens.llm.random_indexing import WordVectors

_CALIBRATION_FOLDS = 5


class QualityModel(NamedTuple):
    """Word vectors and classifier used for scoring. Model size is independent of corpus size."""

    vectors: WordVectors
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int = 20_000,
    hidden_units: int = 32,
) -> QualityModel:
    """Train a classifier to predict `labels` (doc_id, quality) from `docs` (doc_id, text).

    At most `max_examples` labels are sampled by a hash of the id. Labels with a null id, no
    matching document or a quality other than 0 or 1 are ignored. Examples are deduplicated by text
    and label, and the same text never appears in both the training and calibration sets.
    """
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors.table)

    @arrow_udf("array<float>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        pooled = WordVectors(vectors_bc.value).pooled(texts)
        return to_list_array(pooled.ravel(), np.full(len(pooled), pooled.shape[1]))

    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .where("quality IN (0, 1)")
        .distinct()
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("text").alias("draw"),
            "quality",
            embed_texts("text").alias("features"),
        )
        .dropDuplicates(["draw", "quality"])
        .orderBy("draw", "quality")
        .limit(max_examples)
        .toArrow()
    )
    targets = examples["quality"].to_numpy()
    num_features = vectors.pooled(pa.array([""])).shape[1]
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    holdout_mask = examples["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    if len(set(targets[~holdout_mask])) < 2:
        holdout_mask[:] = False
    network = train_network(
        features[~holdout_mask], targets[~holdout_mask], hidden_units
    )
    temperature = fit_temperature(
        network.logits(features[holdout_mask]), targets[holdout_mask]
    )
    return QualityModel(vectors, network._replace(temperature=temperature))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (probability of high quality) and `predicted` (1 if score >= 0.5, else 0).

    Only `text` is read, and it is never truncated. Null and empty texts get the score of the zero
    vector. A model trained on a single class gives every text the same score; one trained on no
    examples always gives 0.5. Rows are processed independently, so duplicate rows get the same
    result and empty input gives empty output. Existing columns with the same names as the output
    columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(model.vectors.table)
    network = model.network

    @arrow_udf("score double, predicted int")
    def predict(texts: pa.Array) -> pa.Array:
        # Score row by row, since matrix multiplication may round differently across batches.
        pooled = WordVectors(vectors_bc.value).pooled(texts)
        scores = np.array([network.probabilities(row)[0] for row in pooled])
        predictions = (scores >= 0.5).astype(np.int32)
        return pa.StructArray.from_arrays([scores, predictions], ["score", "predicted"])

    return with_struct_fields(docs, predict(sanitized_text()))


def compute_calibration_curve(
    scored_docs: DataFrame, labels: DataFrame, bands: int = 10
) -> DataFrame:
    """Compute calibration metrics for labelled documents over `bands` equal-width score bins.

    Each bin has a lower bound (`min_score`), a count (`documents`), a `mean_score` and a positive
    rate (`good_share`). The last two are close for a well-calibrated model. `precision` and
    `recall` use `min_score` as the decision threshold; `recall` is null if there are no positives.
    Duplicate rows count once. Rows without a doc_id, a score or a label of 0 or 1 are ignored, and
    empty bins are omitted.
    """
    if bands < 1:
        raise ValueError("There must be at least one band.")
    valid_labels = labels.select("doc_id", col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    labelled_scores = (
        scored_docs.select("doc_id", "score")
        .dropna()
        .distinct()
        .join(valid_labels.distinct(), "doc_id")
    )
    cumulative_window = "OVER (ORDER BY min_score DESC)"
    return (
        labelled_scores.groupBy(
            expr(f"least(floor(score * {bands}), {bands - 1}) / {bands} AS min_score")
        )
        .agg(
            *map(
                expr,
                ["count(*) AS documents", "avg(score) AS mean", "sum(quality) AS good"],
            )
        )
        .selectExpr(
            "min_score",
            "documents",
            "mean AS mean_score",
            "good / documents AS good_share",
            f"sum(good) {cumulative_window} / sum(documents) {cumulative_window} AS precision",
            f"try_divide(sum(good) {cumulative_window}, sum(good) OVER ()) AS recall",
        )
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model to a new directory as Parquet, with one (name, shape, values) row per array."""
    arrays = {"vectors": model.vectors.table, **model.network._asdict()}
    values = [np.ravel(array).astype(np.float64) for array in arrays.values()]
    shapes = pa.array(map(np.shape, arrays.values()), pa.list_(pa.int64()))
    table = pa.table({"name": list(arrays), "shape": shapes, "values": values})
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a saved model. It reproduces the original model's scores exactly."""
    table = spark.read.parquet(path).select("name", "shape", "values").toArrow()
    arrays = {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(*table.columns, strict=True)
    }
    vectors = arrays.pop("vectors")
    temperature = float(arrays.pop("temperature"))
    # Features are float32, so they must be standardised at the same precision.
    arrays |= {name: arrays[name].astype(np.float32) for name in ("centre", "spread")}
    network = MLPClassifier(**arrays, temperature=temperature)
    return QualityModel(WordVectors(vectors.astype(np.float32)), network)
