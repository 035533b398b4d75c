"""Language identification by code length: the language whose model packs a text best wins.

Each language has a tree of byte contexts. A context predicts the next symbol from what followed
it in that language; a symbol it never saw costs an escape to the next shorter context. After
learning, the statistics stay frozen, so the code length of a symbol depends only on the symbols
before it, and the lengths of all (context, symbol) pairs can be laid out in one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skuforge.llm.textblocks import TextBlock, text_blocks

MAX_TEXTS = 2_000
MAX_CONTEXTS = 8_192
ORDER = 3
UNKNOWN = "und"

_BITS = 7
SYMBOLS = 1 << _BITS


def symbol_table() -> np.ndarray:
    """Symbol of each byte: 0 for all that is no letter in ASCII, letters without their case.

    Bytes from 0x80 on belong to characters beyond ASCII. Capitals of the Latin-1 letters differ
    from small ones only in their second byte, 0x80 to 0x9E against 0xA0 to 0xBE.
    """
    table = np.zeros(256, np.uint8)
    letters = np.arange(26)
    table[ord("a") + letters] = table[ord("A") + letters] = letters + 1
    high = np.arange(0x80, 0x100)
    folded = np.where(high < 0x9F, high + 0x20, high)
    table[high] = 27 + np.unique(folded, return_inverse=True)[1]
    return table


_SYMBOL_OF = symbol_table()


def contexts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """For each byte its symbol and the ``ORDER`` symbols before it, packed into one number.

    Before the beginning of a text stand symbols 0, as if after a space.
    """
    symbols = _SYMBOL_OF[block.data].astype(np.int32)
    packed = np.zeros(len(symbols), np.int32)
    place = np.arange(len(symbols)) - np.repeat(block.offsets[:-1], np.diff(block.offsets))
    for back in range(ORDER, 0, -1):
        packed <<= _BITS
        packed[back:] |= np.where(place[back:] >= back, symbols[:-back], 0)
    return symbols, packed


@dataclass
class LanguageModel:
    """``state_of`` gives the longest known context of each packed context, ``bits`` the code
    length of each symbol after it, in one column per language."""

    languages: list[str]
    state_of: np.ndarray
    bits: np.ndarray

    def code_lengths(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Bits per language for each text, and how many of its symbols are not 0."""
        symbols, packed = contexts(block)
        # After anything but a letter, further such symbols say nothing about the language.
        telling = (symbols > 0) | (packed & (SYMBOLS - 1) > 0)
        rows = self.state_of[packed[telling]] * SYMBOLS + symbols[telling]
        total = np.zeros((len(rows) + 1, len(self.languages)))
        np.cumsum(self.bits[rows], axis=0, dtype=np.float64, out=total[1:])
        at = np.concatenate(([0], np.cumsum(telling)))[block.offsets]
        return total[at[1:]] - total[at[:-1]], block.sums(symbols > 0)


def build_model(counts: pd.DataFrame, max_contexts: int = MAX_CONTEXTS) -> LanguageModel:
    """Context trees from counts of ``(language, gram)``, a gram being a packed context and symbol.

    The tree keeps the ``max_contexts`` most frequent longest contexts and all shorter ones that
    they end in; other contexts fall back to their longest known ending.
    """
    languages = sorted(counts["language"].unique())
    column = counts["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)
    grams, seen = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float)
    width = len(languages)

    # Below every context stands the uniform code over all symbols.
    shorter = np.full((1, SYMBOLS, width), 1.0 / SYMBOLS)
    shorter_state = np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        keys = grams & ((1 << _BITS * (order + 1)) - 1)
        before, symbol = keys >> _BITS, keys & (SYMBOLS - 1)
        known, state = np.unique(before, return_inverse=True)
        if len(known) > max_contexts:
            often = np.argsort(-np.bincount(state, seen), kind="stable")[:max_contexts]
            known = known[np.sort(often)]
            kept = np.isin(before, known)
            state = np.searchsorted(known, before)
        else:
            kept = np.ones(len(before), bool)
        follow = np.zeros((len(known), SYMBOLS, width))
        np.add.at(follow, (state[kept], symbol[kept], column[kept]), seen[kept])
        total, kinds = follow.sum(1, keepdims=True), (follow > 0).sum(1, keepdims=True)
        # Escape with the weight of the distinct symbols seen so far.
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        parent = shorter_state[known & ((1 << _BITS * max(order - 1, 0)) - 1)]
        chance = follow / np.maximum(total + kinds, 1) + escape * shorter[parent]

        # Contexts of this order that are not known use the state of their ending.
        size = 1 << _BITS * order
        ending = shorter_state[np.arange(size) & ((1 << _BITS * max(order - 1, 0)) - 1)]
        shorter = np.concatenate([shorter, chance])
        shorter_state = ending.copy()
        shorter_state[known] = len(shorter) - len(known) + np.arange(len(known))
    bits = -np.log2(shorter).reshape(-1, width)
    return LanguageModel(languages, shorter_state.astype(np.int32), bits.astype(np.float32))


def learn_languages(docs: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel | None:
    """Learn one model per value of ``lang`` from about ``max_texts`` whole texts of each.

    The texts are drawn by a hash of their id, so a rerun draws the same ones. Rows without text
    or language teach nothing; None if no row is left.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return None
    share = F.lit(0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], int(1e6 * max_texts / row["count"]) + 1).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.asarray(batch.column(0).to_pylist(), object)
            for block in text_blocks(batch.column(1)):
                symbols, packed = contexts(block)
                grams = (packed.astype(np.int64) << _BITS) | symbols
                language = np.repeat(names[block.first : block.last], np.diff(block.offsets))
                for name in set(names[block.first : block.last]):
                    keys, n = np.unique(grams[language == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys)), pa.array(keys), pa.array(n)], ["language", "gram", "n"]
                    )

    # The sample bounds the number of grams, whatever the size of the corpus.
    counted = (
        drawn.select("lang", "text")
        .mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    table = counted.toPandas()
    return build_model(table) if len(table) else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_symbol``, read from ``text`` alone.

    ``score`` is the chance of the chosen language if all are equally likely beforehand. A null
    text, or one without any letter, gets ``und`` and score 0, as does every text when there is
    no model. Columns of these names in ``docs`` are replaced.
    """
    own = ["lang_pred", "score", "bits_per_symbol"]
    kept = docs.drop(*own)
    if model is None:
        nothing = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_symbol": F.lit(None).cast("double")}
        return kept.withColumns(nothing)
    columns = kept.columns
    place = columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                bits, letters = model.code_lengths(block)
                least = bits.min(1)
                chance = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                found = [
                    pa.array(names[bits.argmin(1)], pa.string()),
                    pa.array(chance),
                    pa.array(least / np.maximum(letters, 1)),
                ]
                part = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*columns, *own])

    added = StructType().add("lang_pred", "string").add("score", "double").add("bits_per_symbol", "double")
    found = kept.mapInArrow(identify, StructType([*kept.schema.fields, *added.fields]))
    # Symbols beyond ASCII include dashes, currency signs and emoji, which are in no language.
    has_letter = F.col("text").rlike(r"\p{L}")
    return found.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            "bits_per_symbol": F.when(has_letter, F.col("bits_per_symbol")),
        }
    )
