"""Encode and decode text with the byte-pair vocabulary of a SentencePiece model.

Merging pairs step by step takes long on long words. Instead, the encoder fills a table: for each
prefix of a word, the last token of that prefix's encoding, which is unique. An automaton over all
pieces names the pieces that end at a place; the right one is the piece that the last token of
the prefix before it leaves alone, that is, the two stand side by side when their joined text is
encoded. The table then gives the ids of the word from back to front.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
CACHED_WORDS = 300_000
# No piece has a space mark after another character, so merges never cross into the next word.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their merge priority, the ids of single bytes, and the dummy space."""

    pieces: list[str]
    priority: dict[str, float]
    byte_ids: list[int]
    adds_space: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read a model file of kind BPE that falls back to bytes and changes no characters."""
    with open(path, "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    kinds = model_format.ModelProto.SentencePiece
    rules = model.normalizer_spec
    if model.trainer_spec.model_type != model_format.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
        raise ValueError(f"{path}: only BPE models with byte fallback are supported")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError(f"{path}: models that rewrite characters are not supported")
    pieces = [p.piece for p in model.pieces]
    if any(p.type == kinds.USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in model.pieces):
        raise ValueError(f"{path}: pieces that span words are not supported")
    return Vocabulary(
        [p if model.pieces[i].type == kinds.NORMAL else "" for i, p in enumerate(pieces)],
        {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL},
        [pieces.index(f"<0x{value:02X}>") for value in range(256)],
        rules.add_dummy_prefix,
    )


class Codec:
    """Encodes texts to ids and decodes ids to text with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._byte_of = {token: value for value, token in enumerate(vocabulary.byte_ids)}
        # No text stands for a byte here: decoding notices bytes by that.
        self._texts = [None if i in self._byte_of else piece for i, piece in enumerate(vocabulary.pieces)]
        self._apart: dict[tuple[int, int], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._automaton = ahocorasick.Automaton()
        for i, piece in enumerate(vocabulary.pieces):
            # A piece that merging never reaches, not even from its own text, cannot be a token.
            if piece and self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()

    def _merged(self, text: str) -> list[str]:
        """The tokens of a short text by their definition: merge the best pair, leftmost first."""
        priority, never = self.vocabulary.priority, -1e30
        parts = list(text)
        while len(parts) > 1:
            scores = [priority.get(a + b, never) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == never:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their joined text."""
        pieces = [self.vocabulary.pieces[left], self.vocabulary.pieces[right]]
        if len(self._apart) > 4 * CACHED_WORDS:
            self._apart.clear()
        known = self._apart[left, right] = self._merged("".join(pieces)) == pieces
        return known

    def _encode_word(self, word: str) -> tuple[int, ...]:
        # The last token of each prefix, and its length. A character that no piece holds leaves
        # its place empty: it stands alone, as its bytes, and joins no neighbour.
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        apart = self._apart
        for place, token in self._automaton.iter(word):
            if last[place + 1] is None:
                before = last[place + 1 - token[1]]
                if before is not None:
                    known = apart.get((before[0], token[0]))
                    if not (self._stay_apart(before[0], token[0]) if known is None else known):
                        continue
                last[place + 1] = token
        ids: list[int] = []
        at = len(word)
        while at > 0:
            if last[at] is None:
                at -= 1
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(word[at].encode("utf-8", "replace")))
            else:
                ids.append(last[at][0])
                at -= last[at][1]
        ids.reverse()
        known_ids = tuple(ids)
        if len(word) <= 64:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            self._words[word] = known_ids
        return known_ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; an empty text has none."""
        if not text:
            return []
        marked = (SPACE if self.vocabulary.adds_space else "") + text.replace(" ", SPACE)
        known = self._words.get
        return list(chain.from_iterable([known(w) or self._encode_word(w) for w in _WORD.findall(marked)]))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD."""
        texts = self._texts
        try:
            text = "".join([texts[i] for i in ids])
        except TypeError:
            raw = [bytes([self._byte_of[i]]) if texts[i] is None else texts[i].encode() for i in ids]
            text = b"".join(raw).decode("utf-8", "replace")
        if self.vocabulary.adds_space:
            text = text.removeprefix(SPACE)
        return text.replace(SPACE, " ")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``token_ids`` of the whole ``text`` and ``decoded_text``, read back from them.

    A null text counts as empty. Columns of these two names in ``docs`` are replaced.
    """
    kept = docs.drop("token_ids", "decoded_text")
    columns = kept.columns
    place = columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            # A few texts at a time: their ids take more room than the texts.
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = [codec.encode(value.as_py() or "") for value in part.column(place)]
                texts = [codec.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())],
                    [*columns, "token_ids", "decoded_text"],
                )

    added = StructType.fromDDL("token_ids array<int>, decoded_text string")
    return kept.mapInArrow(encode, StructType([*kept.schema.fields, *added.fields]))
