"""Text vectors for dictionary values, computed once per distinct text in Arrow batches.

The encoder is the all-MiniLM-L6-v2 sentence encoder exported to ONNX: a folder holding
``model.onnx`` and ``tokenizer.json``, shared by all executors and named by the Spark setting
``spark.skuforge.encoder.dir``. Each Python worker loads it once. Token vectors are averaged
under the attention mask and scaled to unit length, as the sentence encoder defines it.

Texts whose vector is already known (for example from an earlier run's dictionary, with the
right length) are not encoded again. When no encoder is configured, texts without a known
vector keep a null embedding; no other encoder is ever substituted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.config import EMBEDDING_DIM
from skuforge.functions.vectors import has_length, round_components

ENCODER_SETTING = "spark.skuforge.encoder.dir"
MAX_TOKENS = 256
BATCH = 64

log = logging.getLogger(__name__)

_LOADED: dict[str, object] = {}


class SentenceEncoder:
    """Mean-pooled, unit-length sentence vectors from an ONNX transformer and its tokenizer."""

    def __init__(self, folder: str, max_tokens: int = MAX_TOKENS):
        import onnxruntime
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
        self.tokenizer.enable_truncation(max_length=max_tokens)
        self.tokenizer.enable_padding()
        self.session = onnxruntime.InferenceSession(f"{folder}/model.onnx", providers=["CPUExecutionProvider"])
        self.inputs = {i.name for i in self.session.get_inputs()}

    def encode(self, texts: list[str]) -> np.ndarray:
        enc = self.tokenizer.encode_batch(texts)
        ids = np.array([e.ids for e in enc], dtype=np.int64)
        mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
        feed = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in self.inputs:
            feed["token_type_ids"] = np.zeros_like(ids)
        tokens = self.session.run(None, feed)[0]
        m = mask[:, :, None].astype(np.float32)
        pooled = (tokens * m).sum(axis=1) / np.clip(m.sum(axis=1), 1e-9, None)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        return pooled / np.clip(norms, 1e-12, None)


def _encoder(folder: str) -> SentenceEncoder:
    if folder not in _LOADED:
        _LOADED[folder] = SentenceEncoder(folder)
    return _LOADED[folder]


def encoder_folder(spark: SparkSession) -> str | None:
    return spark.conf.get(ENCODER_SETTING, None) or None


def _encode_batches(folder: str, text_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = _encoder(folder)
        for pdf in batches:
            texts = pdf[text_col].tolist()
            vectors = []
            for i in range(0, len(texts), BATCH):
                chunk = texts[i : i + BATCH]
                vectors.extend(list(enc.encode(chunk).astype(np.float64)))
            yield pd.DataFrame({text_col: texts, "embedding": vectors})

    return run


def encode_texts(texts: DataFrame, text_col: str, folder: str | None) -> DataFrame:
    """``text_col, embedding`` for distinct texts; null embeddings when ``folder`` is None."""
    if folder is None:
        return texts.select(text_col, F.lit(None).cast("array<float>").alias("embedding"))
    encoded = texts.select(text_col).mapInPandas(
        _encode_batches(folder, text_col), f"{text_col} string, embedding array<double>"
    )
    return encoded.select(text_col, round_components("embedding").alias("embedding"))


def known_vectors(dictionary: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``value, embedding``: one stored vector of the right length per distinct text."""
    return (
        dictionary.where(has_length("embedding", dim))
        .groupBy("value")
        .agg(F.min_by("embedding", F.struct("attribute", "value_id")).alias("embedding"))
    )


def embed_values(
    values: DataFrame,
    known: DataFrame | None = None,
    folder: str | None = None,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Attach a vector to each row of ``values`` (which has a ``value`` column).

    Each distinct text is encoded once; texts in ``known`` reuse the stored vector.
    """
    distinct = values.select("value").distinct()
    if known is not None:
        have = distinct.join(known, "value", "left")
        todo = have.where(F.col("embedding").isNull()).select("value")
        done = have.where(F.col("embedding").isNotNull())
    else:
        todo, done = distinct, None
    if folder is None:
        log.warning("no sentence encoder configured (%s); unknown texts keep null vectors", ENCODER_SETTING)
    fresh = encode_texts(todo, "value", folder)
    vectors = fresh if done is None else done.unionByName(fresh)
    return values.join(vectors, "value", "left")
