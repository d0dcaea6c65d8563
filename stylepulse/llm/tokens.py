"""Token ids of whole texts, from a byte-level BPE vocabulary of the tokenizers library.

In a byte-level BPE vocabulary the last white-space character before a visible
one always starts a new token, so a text can be cut there without changing its
ids.  Words repeat, so each worker process remembers the ids of the words it has
met, under their 64-bit hashes, and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from stylepulse.llm.hashing import SliceHasher

#: Slots of a worker's word memory; a word replaces an older one in its slot.
WORD_SLOTS = 1 << 22
#: Ids that the memory holds before it starts afresh.
REMEMBERED_IDS = 1 << 24
#: Texts are encoded together up to so many characters; a longer text goes to the library whole.
BATCH_CHARS = 1 << 20

#: One blank or line break, then no white space.
_PLAIN_WORD = re.compile(r"[ \n][^\s\x1c-\x1f\x85]+")
_STARTS_WORD = np.isin(np.arange(256), [0x20, 0x0A])
#: Bytes that are white space or may begin some outside ASCII.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts to arrays of unsigned 32-bit ids.

    A text that holds the string of a special token gets that token's id.  With
    ``plain_marks`` such strings are ordinary text, so that no document can smuggle
    in a control id.  A missing or empty text has no ids.
    """

    def __init__(self, vocabulary: str, plain_marks: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = plain_marks
        self._marks = [] if plain_marks else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._starts_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._starts_word[i] = token[0] in "ĠĊ"  # how the vocabulary writes a blank and a line break
        self._hasher = SliceHasher()
        self._key = np.zeros(WORD_SLOTS, np.uint64)
        self._place = np.zeros(WORD_SLOTS, np.int32)
        self._length = np.zeros(WORD_SLOTS, np.int32)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def _from_library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        batch: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            whole = len(text) > BATCH_CHARS or any(mark in text for mark in self._marks)
            if batch and (whole or size + len(text) > BATCH_CHARS):
                yield from self._encode_together(batch)
                batch, size = [], 0
            if whole:
                yield self._from_library([text])[0]
            else:
                batch.append(text)
                size += len(text)
        if batch:
            yield from self._encode_together(batch)

    def _encode_together(self, texts: list[str]) -> list[np.ndarray]:
        parts = [t.encode("utf-8", "replace") for t in texts]
        edges = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), np.uint8)
        if not len(data):
            return [self._ids[:0]] * len(texts)
        cut = _STARTS_WORD[data]
        cut[:-1] &= ~_MAY_BE_SPACE[data[1:]]
        cut[edges[1:][edges[1:] > 0] - 1] = False  # a blank that ends a text belongs to the word before
        cut[edges[:-1][edges[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = self._hasher.hash_slices(data, starts, ends)
        places, lengths = self._look_up(data, starts, ends, hashes)
        ids_before = np.append(0, np.cumsum(lengths))
        ids = self._ids[np.repeat(places - ids_before[:-1], lengths) + np.arange(ids_before[-1])]
        return np.split(ids, ids_before[np.searchsorted(starts, edges[1:-1])])

    def _look_up(self, data, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word lie in the memory, and how many they are."""
        if self._used > REMEMBERED_IDS:
            self._length[:] = 0
            self._used = 0
        slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
        places, lengths = self._place[slots].astype(np.int64), self._length[slots].astype(np.int64)
        missing = np.flatnonzero((self._key[slots] != hashes) | (lengths == 0))
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            text = data.tobytes()
            at = missing[first]
            words = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            place, length = self._remember(words)
            places[missing], lengths[missing] = place[back], length[back]
            slots = (new % np.uint64(WORD_SLOTS)).astype(np.int64)
            self._key[slots], self._place[slots], self._length[slots] = new, place, length
            # Of two new words for one slot, the entry must be whole: all three columns of the last.
        return places, lengths

    def _remember(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Adds the ids of new words to the memory; words with one leading blank are encoded as one text."""
        plain = np.array([_PLAIN_WORD.fullmatch(w) is not None for w in words])
        length = np.zeros(len(words), np.int64)
        place = np.zeros(len(words), np.int64)
        found = []
        if plain.any():
            ids = self._from_library(["".join(w for w, p in zip(words, plain, strict=True) if p)])[0]
            begins = np.flatnonzero(self._starts_word[ids])
            place[plain], length[plain] = begins, np.diff(np.append(begins, len(ids)))
            found.append(ids)
        others = np.flatnonzero(~plain)
        if len(others):
            each = self._from_library([words[i] for i in others])
            length[others] = [len(x) for x in each]
            place[others] = (len(found[0]) if found else 0) + np.cumsum(length[others]) - length[others]
            found += each
        ids = np.concatenate(found)
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(self._used + len(ids), np.uint32)])
        self._ids[self._used : self._used + len(ids)] = ids
        place += self._used
        self._used += len(ids)
        return place, length


@cache
def text_encoder(vocabulary: str, plain_marks: bool = False) -> TextEncoder:
    """One encoder for each vocabulary and worker process."""
    return TextEncoder(vocabulary, plain_marks)
