"""Counts that describe how a text is written: words, symbols, repeated lines and phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skuforge.llm.textblocks import (
    NOT_WHITE_SPACE,
    TextBlock,
    byte_table,
    inside_one_text,
    mix,
    per_text_count,
    text_blocks,
    window_hashes,
)

PHRASE_WORDS = 3
SYMBOLS = byte_table(*b"#*$%&|<>")
NOT_NEWLINE = ~byte_table(0x0A)
UPPER = byte_table(*range(ord("A"), ord("Z") + 1))
LOWER = byte_table(*range(ord("a"), ord("z") + 1))
DIGITS = byte_table(*range(ord("0"), ord("9") + 1))
SENTENCE_MARKS = byte_table(*b".,;:!?")
# Bytes 0x80 to 0xBF continue a character; every other byte begins one.
FIRST_BYTES = ~byte_table(*range(0x80, 0xC0))

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_upper", "n_lower", "n_digits", "n_marks", "n_distinct_words")


def _distinct_per_text(keys: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(keys + mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=texts)


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line of the text;
    ``n_repeat_words`` counts words inside three-word phrases that the text holds twice or more,
    the first occurrence included.
    """
    texts = len(block)
    words = block.words()
    hashes = block.hashes(words)
    text = words.text_of
    inside = NOT_WHITE_SPACE[block.data]
    out = {
        "n_words": words.per_text,
        "word_chars": block.sums(inside & FIRST_BYTES[block.data]),
        "n_distinct_words": _distinct_per_text(hashes, text, texts),
    }
    for name, table in (
        ("n_symbols", SYMBOLS),
        ("n_upper", UPPER),
        ("n_lower", LOWER),
        ("n_digits", DIGITS),
        ("n_marks", SENTENCE_MARKS),
    ):
        out[name] = block.sums(table[block.data])

    lines = block.words(NOT_NEWLINE)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = lines.text_of[with_word]
    distinct = _distinct_per_text(block.hashes(lines)[with_word], line_text, texts)
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = out["n_lines"] - distinct

    phrases = np.flatnonzero(inside_one_text(words, PHRASE_WORDS))
    keys = window_hashes(hashes, PHRASE_WORDS)[phrases] + mix(text[phrases].astype(np.uint64))
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = phrases[size[group] > 1] if len(phrases) else phrases
    covered = np.zeros(len(hashes), bool)
    for k in range(PHRASE_WORDS):
        covered[repeated + k] = True
    out["n_repeat_words"] = per_text_count(words, covered)
    return out


STATS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def document_stats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row with its id and the counts of its whole text; null text is empty.

    Repeated rows and ids stay as they are; all other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts = text_counts(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        *(pa.array(counts[name].astype(np.int64)) for name in COUNTS),
                    ],
                    [id_column, *COUNTS],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(count, f"`{id_column}` {kind}, {STATS_SCHEMA}")
