"""Token ids of whole texts, encoding each distinct word once.

For byte-level vocabularies that drop white space, lower-case and mark the ends of words, a
text's ids are those of its words one after the other. New words of letters
are encoded together in one call and told apart by their end marks; any other
word takes the tokenizer's full path. Ids are kept as little-endian unsigned
32-bit bytes, ready to be joined.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes that known words may take, roughly, before the memory of them starts anew.
REMEMBERED = 160_000_000

#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
_WRITTEN = {b: 256 + i for i, b in enumerate(_OTHERS) if b != 32}


def _letters(word: bytes) -> bool:
    """Is it a word of letters alone that normalizing and splitting leave as it is?"""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode()
    return text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text)


class WordEncoder:
    """``encode`` gives the ids of texts; ``description`` is the content of a tokenizer's JSON file."""

    def __init__(self, description: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        self.tokenizer = Tokenizer.from_str(description)
        bare = json.loads(description) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
        self.marks = [t["content"] for t in json.loads(description)["added_tokens"]]
        self.words = Tokenizer.from_str(json.dumps(bare))
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.words.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith(bare["model"]["end_of_word_suffix"])]] = True
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words."""
        plain, stopped, rest = set(), [], []
        for word in words:
            if _letters(word):
                plain.add(word)
            elif word[-1] in b".," and _letters(word[:-1]):
                stopped.append(word)
                if word[:-1] not in self.known:
                    plain.add(word[:-1])
            else:
                rest.append(word)
        if plain:
            order = sorted(plain, key=bytes.isascii)
            other = sum(not w.isascii() for w in order)  # ASCII letters are written as they are
            written = [b" ".join(order[:other]).decode("latin-1").translate(_WRITTEN), b" ".join(order[other:]).decode()]
            found = self.words.encode_batch_fast(written, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
            cuts = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(order, cuts, cuts[1:]))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, found))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in stopped)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the place where each text's begin (null: no ids)."""
        texts = texts.fill_null("")
        marked = [pc.match_substring(texts, m) for m in self.marks]
        lower = pc.ascii_lower(texts)
        for m in marked:
            lower = pc.if_else(m, texts, lower)
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if self.held > REMEMBERED or not self.known:
            self.known, self.held = {b"": b""}, 0
            self._learn([b".", b","])
        ids = list(map(self.known.get, distinct))
        new = [i for i, known in enumerate(ids) if known is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            ids[i] = self.known[distinct[i]]
            self.held += 120 + len(distinct[i]) + len(ids[i])
        ends = np.cumsum(np.array([0, *map(len, ids)], np.int64)) // 4
        word = words.indices.to_numpy(zero_copy_only=False)
        length = np.diff(ends)[word]
        after = np.concatenate(([0], np.cumsum(length)))
        place = np.repeat(ends[word] - after[:-1], length) + np.arange(after[-1])
        return np.frombuffer(b"".join(ids), "<u4")[place], after[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=1)
def word_encoder(description: str) -> WordEncoder:
    """The encoder of this Python worker, kept with the words it knows from one task to the next."""
    return WordEncoder(description)
