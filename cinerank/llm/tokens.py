"""Token ids of texts, with the ids of words remembered.

The word tokenizer lower-cases, drops white space and never joins letters of
two words, so the ids of a text are those of its words in turn.  Each worker
remembers the ids of the words it has met, which saves most of the tokenizer's
work.  Texts that may hold special tokens are encoded as a whole.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinerank._shipping import ship_by_value
from cinerank.llm.text import chunks, texts

END_ID = 2
_TAILS = b".,!?;:*#$%&|"
_REMEMBERED = 1_200_000  # words, about 150 MB
_ENDS = re.compile(rb"([.,!?;:*#$%&|](?<=[a-z0-9].)[.,!?;:*#$%&|]*)(?=\s|\Z)")
# The model spells bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELT = dict(zip((code for code in range(256) if code not in _PRINTABLE), range(256, 512)))


class _Places(dict):
    """The place of each word, in order of first appearance."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `values` from `starts` on, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


class WordTokenizer:
    def __init__(self, content: str, remembered: int = _REMEMBERED):
        self._tokenizer = Tokenizer.from_str(content)
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._places = _Places()
        self._starts = np.zeros(1, np.int64)  # of each word's ids, by place
        self._ids = np.zeros(0, np.int32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids the tokenizer gives each text, without special tokens added."""
        if len(self._places) > self._remembered:
            self._forget()
        known = len(self._places)
        found = []
        for data in texts:
            # Punctuation after a word is a word of its own, so that either is learnt once.
            words = [] if b"<|" in data else _ENDS.sub(rb" \1", data.lower()).split()
            found.append(np.fromiter(map(self._places.__getitem__, words), np.int32, len(words)))
        if len(self._places) > known:
            self._learn(list(islice(self._places, known, None)))
        return [
            np.array(self._plain(data), np.int32) if b"<|" in data
            else _gather(self._ids, self._starts[places], self._starts[places + 1] - self._starts[places])
            for data, places in zip(texts, found)
        ]

    def _plain(self, data: bytes) -> list[int]:
        return self._tokenizer.encode(data.decode(), add_special_tokens=False).ids

    def _word(self, word: bytes) -> list[int]:
        """Ids of a lower-case word.  One of plain letters needs no clean-up and
        goes straight to the merges."""
        if not word.isalpha():
            text = word.decode()
            if not (text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)):
                return self._plain(word)
        return [token.id for token in self._tokenizer.model.tokenize(word.decode("latin-1").translate(_SPELT))]

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words.  Letters and the punctuation after them are
        encoded apart, so a word costs once whatever follows it."""
        pieces, parts = _Places({b"": 0}), []
        for word in words:
            core = word.rstrip(_TAILS)
            if not (core.isalpha() or core.decode()[-1:].isalpha()):
                core = b""
            parts += (pieces[core], pieces[word[len(core) :]])
        runs = [self._word(piece) if piece else [] for piece in pieces]
        sizes = np.array([len(run) for run in runs], np.int64)
        places = np.array(parts, np.int64)
        ids = np.array(list(chain.from_iterable(runs)), np.int32)
        self._ids = np.concatenate([self._ids, _gather(ids, (np.cumsum(sizes) - sizes)[places], sizes[places])])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes[places].reshape(-1, 2).sum(1))])


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids): each row's token ids and then `end_id`, as little-endian
    unsigned 32-bit integers; a null or empty text has the end id alone.  The
    tokenizer file is read once, on the driver."""
    with open(tokenizer_file, encoding="utf-8") as source:
        # A worker keeps a broadcast value from task to task, and so the words it has learnt.
        kept = docs.sparkSession.sparkContext.broadcast({"file": source.read()})
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in kept.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            kept.value["tokenizer"] = WordTokenizer(kept.value["file"])
        for chunk in chunks(texts(batches)):
            found = kept.value["tokenizer"].encode([data for _, data in chunk])
            yield pa.RecordBatch.from_arrays([
                pa.array([doc_id for doc_id, _ in chunk], pa.int64()),
                pa.array([np.append(ids, end_id).astype("<u4").tobytes() for ids in found], pa.binary()),
            ], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids binary")


ship_by_value(__name__)
