"""Drawing the training sample from a corpus, and scoring all of the corpus."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, make_valid_utf8, xxhash64

from tallyloom.llm.batches import split_batches_by_size
from tallyloom.llm.documents import text_or_empty
from tallyloom.llm.tables import take_sample
from tallyloom.llm.toxicity.model import ToxicityModel
from tallyloom.llm.toxicity.training import fit


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 8 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to a random sample of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    The sample has at most `max_examples` whole texts and `max_bytes` in all. Toxic texts are rare, so a
    quarter of the places is set aside for them. Nothing but the texts is an input of the model.

    Null ids, texts and labels give no example, nor does a text of over an eighth of `max_bytes`. Equal texts
    count once, as toxic if any of their labels says so. Other columns are ignored. Without examples of both
    kinds the model gives every text the same score, which is under a half unless all examples are toxic.
    """
    places = {1: max_examples // 4, 0: max_examples - max_examples // 4}
    verdicts = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    shuffled = verdicts.orderBy(xxhash64(lit(seed), "doc_id"))
    toxic, clean = (
        shuffled.filter(col("toxic") == label).limit(count)
        for label, count in places.items()
    )

    texts = _cast_text_to_binary(docs.filter("text IS NOT NULL")).filter(
        length("text") <= max_bytes // 8
    )
    labelled = (
        texts.join(broadcast(toxic.union(clean)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    drawn = labelled.withColumns(
        {"lot": xxhash64(lit(seed), "text"), "size": length("text")}
    )
    examples = take_sample(drawn, max_examples, max_bytes)
    return fit(examples["text"].to_pylist(), examples["toxic"].to_numpy(), seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: `doc_id` and a `score` from 0 to 1, that of the worst among all overlapping windows of its text.

    A text that is null, empty or without a word scores 0. A very long text just has more windows. Every row is
    scored by itself, so null ids and repeated rows pass through, and no rows give no rows. Other columns
    are ignored.
    """
    # Every task gets the model. The bound on the training sample also bounds its size.
    return _cast_text_to_binary(docs).mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )


def _cast_text_to_binary(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", 2 << 20):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.scores(batch["text"].to_pylist()),
            }
        )
