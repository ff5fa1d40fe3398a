"""Shared classifier training utilities: bounded sampling of labelled texts and Adagrad steps."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from homeroom.llm.batches import select_id_and_text, release_memory

FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total UTF-8 text size of the in-memory training sample."""

    rows: int = 16_000
    text_bytes: int = 40 << 20


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% holdout set used to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample rows up to ``limits``, returning ``rank``, integer ``label`` and the full ``text``.

    Texts are selected in hash order, so the sample is deterministic, and are deduplicated per
    label. Null labels are dropped, as is any text that exceeds the byte limit on its own.
    """
    texts = select_id_and_text(docs).withColumn("rank", xxhash64("text"))
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    candidates = (
        texts.select("doc_id", "rank", octet_length("text").alias("size"))
        .join(valid_labels, "doc_id")
        .groupBy("rank", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        .filter(col("size") <= limits.text_bytes)
        .orderBy("rank", "label")
        .limit(limits.rows)
        .toArrow()
    )
    within_limit = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= limits.text_bytes
    )
    sample_keys = broadcast(docs.sparkSession.createDataFrame(within_limit))
    return (
        texts.join(sample_keys, ["doc_id", "rank"])
        .select("rank", "label", "text")
        .distinct()
    )


def fit_on_executor(
    sample: DataFrame, train_fn: Callable[[pa.Array, np.ndarray], object]
) -> dict:
    """Run ``train_fn`` on the output of ``sample_labelled_texts`` and return the model's fields.

    Training runs on an executor, so only the model is collected. Spark starts no Python task for
    an empty sample, so in that case the model is built on the driver.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        release_memory()
        serialized = pickle.dumps(
            vars(train_fn(table["text"].chunk(0), table["label"].to_numpy()))
        )
        release_memory()
        yield pa.record_batch({"fields": [zlib.compress(serialized, level=1)]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("rank", "label")
    model_rows = sorted_sample.mapInArrow(fit_partition, "fields binary").collect()
    if not model_rows:
        return vars(train_fn(pa.array([], pa.string()), np.zeros(0, np.int32)))
    return pickle.loads(zlib.decompress(model_rows[0].fields))


class Adagrad:
    """Per-parameter step sizes that decay with the accumulated squared gradients.

    ``damping`` keeps steps small for rare features to avoid overfitting to noise.
    """

    def __init__(self, num_params: int, learning_rate: float, damping: float):
        self._squares = np.zeros(num_params, np.float32)
        self._rate, self._damping = learning_rate, damping

    def sizes(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Accumulate squared gradients at ``indices`` (default all) and return their step sizes."""
        self._squares[indices] += gradient**2
        return self._rate / (np.sqrt(self._squares[indices]) + self._damping)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
