"""Token ids of a word-level BPE tokenizer file, through a cache of words.

Such a tokenizer drops white space and encodes what stands between on its own, so the
ids of a text are those of its words in a row. Words repeat; each is encoded once per
cache. The result is the same as encoding the whole text with the library, which is
also what happens to texts that cannot safely be split beforehand.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import regex
from tokenizers import Tokenizer

from tradeflux.llm.worker_state import keep

# Outside these, Python and the library may differ in what is white space or a lower-case letter.
UNCOMMON = re.compile(r"[^\x00-\x1b\x20-\u012f\u0131-\u02ff\u2000-\u206f]")
# What the tokenizer file does to a text before it looks for words.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

ID_TYPE = np.dtype("<u4")
_AT_ONCE = 50


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, as one bytes value per text."""

    def __init__(self, tokenizer_json: str, max_words: int = 150_000):
        self.file = tokenizer_json
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        spec = json.loads(tokenizer_json)
        self.special = [t["content"].lower() for t in spec["added_tokens"]]
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        ending = spec["model"].get("end_of_word_suffix")
        self.by_word = bool(
            [s["type"] for s in steps] == _NORMALIZERS and split.get("behavior") == "Removed" and split.get("invert") and ending
        )
        if self.by_word:
            # Words are cut into parts here, so the library need only part them at spaces.
            self.part = regex.compile(split["pattern"]["Regex"])
            by_space = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, spec["pre_tokenizer"]["pretokenizers"][1]]}
            self.parts_only = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": by_space}))
            vocabulary = spec["model"]["vocab"]
            self.ends_part = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_part[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True

    @cached_property
    def library(self) -> Tokenizer:
        """Takes some 30 MB, and many tasks have no text that needs it."""
        return Tokenizer.from_str(self.file)

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each part; many are encoded at once and told apart by the tokens that end a word."""
        texts = [" ".join(parts[i : i + _AT_ONCE]) for i in range(0, len(parts), _AT_ONCE)]
        for found in self.parts_only.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(found.ids, dtype=ID_TYPE)
            packed, ends = ids.tobytes(), ((np.flatnonzero(self.ends_part[ids]) + 1) * ID_TYPE.itemsize).tolist()
            yield from (packed[a:b] for a, b in zip([0, *ends], ends, strict=False))

    def _parts(self, word: str) -> list[str]:
        letters = word.rstrip(string.punctuation)
        # Most words that have parts are letters and one run of signs.
        return [letters, word[len(letters) :]] if letters.isalpha() else self.part.findall(word)

    def _learn(self, words: set[str]) -> None:
        """Put ``words`` and their parts into the cache."""
        known = self.words
        cut = {w: self._parts(w) for w in words if not w.isalpha()}
        parts = list(words.difference(cut).union(*cut.values()).difference(known))
        known.update(zip(parts, self._encode_parts(parts), strict=True))
        known.update([(w, b"".join([known[p] for p in inside])) for w, inside in cut.items()])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(t) for t in texts]
        used = set().union(*(w for w in split if w is not None))
        if len(self.words) > self.max_words:  # only words that return are worth keeping
            self.words = {w: self.words[w] for w in used.intersection(self.words)}
        self._learn(used.difference(self.words))
        get = self.words.__getitem__
        return [
            b"".join(map(get, words)) if words is not None else self._whole(text) for text, words in zip(texts, split, strict=True)
        ]

    def _split(self, text: str) -> list[str] | None:
        """The words of a text, or null if it must be encoded whole."""
        if not self.by_word or UNCOMMON.search(text):
            return None
        text = unicodedata.normalize("NFC", text).lower()
        # The library finds special tokens in the original spelling only.
        return None if any(s in text for s in self.special) else text.split()

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE).tobytes()


def encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder for a tokenizer file's content; its cache lasts from task to task.

    Spark runs a task per core, so the library's own threads would only get in each other's way.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return keep(("words", hash(tokenizer_json)), lambda: WordEncoder(tokenizer_json))


def slices(texts: Iterable[str], max_chars: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of ``texts`` of bounded total length, as (first index, texts); one text may exceed it alone."""
    first, size, some = 0, 0, []
    for i, text in enumerate(texts):
        if some and size + len(text) > max_chars:
            yield first, some
            first, size, some = i, 0, []
        some.append(text)
        size += len(text)
    if some:
        yield first, some
