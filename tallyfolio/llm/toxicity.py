"""Document toxicity scoring. The model is fitted on a bounded sample, and scoring requires no shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyfolio.llm.corpus import select_texts
from tallyfolio.llm.toxicity_model import (
    ToxicityScorer,
    ToxicityModel,
    TrainingConfig,
    fit_model,
)

REJECT_THRESHOLD = 0.7


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``; other labels are ignored.

    The texts may be single sentences or whole documents. Rows are deduplicated, and a text with both labels is
    treated as toxic. Rows with a null ``doc_id`` have no label but can still be scored. Unless both classes have
    training examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
    doc_labels = doc_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.rows_per_label)
        for label in (0, 1)
    )
    sample = select_texts(documents).join(broadcast(clean.union(toxic)), "doc_id")
    sample = sample.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("toxic").alias("toxic")
    )
    model = _fit_on_sample(sample, config)
    # Otherwise Arrow's pool would retain the memory freed during training for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score each full text from 0 to 1. Null or empty texts score like any other text with no toxic terms."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array, map(ToxicityScorer(model), batches))

    return score(text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``."""
    return documents.filter(toxicity_score("text", model) < threshold)


def _fit_on_sample(sample: DataFrame, config: TrainingConfig) -> ToxicityModel:
    table = sample.toArrow().sort_by("doc_id")
    return fit_model(
        table["text"].combine_chunks(), table["toxic"].to_numpy() == 1, config
    )
