"""Byte-level BPE encoding over all words of a partition at once, and decoding.

Instead of merging word by word, the new words of a batch are laid out in one array of
symbols. An index maps each pair of neighbouring symbols to all places where it stands.
The pair of lowest rank is merged everywhere, the lists of the pairs around it are
updated, and so on in ascending order of rank until no pair has one. Results are those
of the tokenizers library, which does the same within each word.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from tradeflux.llm.word_bpe import UNCOMMON, slices
from tradeflux.llm.worker_state import keep

# How byte-level vocabularies of this family split a text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

ID_TYPE = np.dtype("<i4")
_END = -1


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves, then from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library."""

    def __init__(self, tokenizer_json: str, max_words: int = 300_000):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.byte_ids = [vocab[letter] for _, letter in sorted(byte_letters().items())]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        token_bytes = {i: bytes(map(to_byte.__getitem__, token)) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.token_bytes = pa.array([token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)], pa.large_binary())
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.words: dict[str, bytes] = {}
        self.max_words = max_words

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of words, through one pair index over all of them."""
        symbols: list[int] = []
        starts = []
        for word in words:
            starts.append(len(symbols))
            symbols.extend(map(self.byte_ids.__getitem__, word.encode()))
            symbols.append(_END)
        n, merges = len(symbols), self.merges
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        places: dict[tuple[int, int], list[int]] = {}
        for i, pair in enumerate(pairwise(symbols)):
            if pair in merges:
                if pair in places:
                    places[pair].append(i)
                else:
                    places[pair] = [i]
        # Ranks that have places; a rank may return when a merge makes its pair anew.
        active = [(merges[pair][0], pair) for pair in places]
        heapq.heapify(active)
        gone = -2
        while active:
            rank, pair = heapq.heappop(active)
            found = places.pop(pair, None)
            if found is None:
                continue
            a, b = pair
            merged = merges[pair][1]
            found.sort()
            for k, i in enumerate(found):
                j = right[i]
                if symbols[i] != a or j >= n or symbols[j] != b:
                    continue  # another merge has taken one of the two
                symbols[i], symbols[j] = merged, gone
                after = right[i] = right[j]
                if after < n:
                    left[after] = i
                before, lower = left[i], False
                for at, new in ((before, (symbols[before], merged) if before >= 0 else None), (i, (merged, symbols[after]) if after < n else None)):
                    if new in merges:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heapq.heappush(active, (merges[new][0], new))
                        lower |= merges[new][0] < rank
                if lower and k + 1 < len(found):  # a lower rank goes first, the rest of this one later
                    places.setdefault(pair, []).extend(found[k + 1 :])
                    heapq.heappush(active, (rank, pair))
                    break
        ids = []
        for i in starts:
            word = []
            while symbols[i] != _END:
                word.append(symbols[i])
                i = right[i]
            ids.append(tuple(word))
        return ids

    def _split(self, text: str) -> list[str]:
        if not UNCOMMON.search(text):
            return WORDS.findall(text)
        # The library's own classes of letters and digits, which depend on its Unicode version.
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without added special tokens; those spelled out in a text get their own id."""
        return [np.frombuffer(ids, dtype=ID_TYPE).tolist() for ids in self.encode_packed(texts)]

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """As ``encode``, with the ids of a text as 32-bit integers in one bytes value."""
        split = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special else [text]
            split.append([part if part in self.special else self._split(part) for part in parts if part])
        used = set().union(*(part for parts in split for part in parts if isinstance(part, list)))
        new = [w for w in used if w not in self.words]
        if len(self.words) + len(new) > self.max_words:  # frequent words are mostly among those in use
            self.words = {w: self.words[w] for w in used.difference(new)}
        self.words.update(zip(new, (np.array(ids, dtype=ID_TYPE).tobytes() for ids in self.merge(new)), strict=True))
        get, special = self.words.__getitem__, {t: np.array([i], dtype=ID_TYPE).tobytes() for t, i in self.special.items()}
        return [
            b"".join(b"".join(map(get, part)) if isinstance(part, list) else special[part] for part in parts)
            for parts in split
        ]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; a null list gives an empty one."""
        tokens = self.token_bytes.take(ids.flatten())
        if not len(tokens):
            return [""] * len(ids)
        _, token_ends, data = tokens.buffers()  # the tokens' bytes in a row are the texts
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        ends = np.frombuffer(token_ends, dtype=np.int64)[ends].tolist()
        return [str(memoryview(data)[a:b], "utf-8", "replace") for a, b in pairwise(ends)]


def _tokenizer(tokenizer_json: str) -> ByteBpe:
    return keep(("bytes", hash(tokenizer_json)), lambda: ByteBpe(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, an array of integers; null and empty texts give an empty array."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _tokenizer(shared.value).encode_packed
        for texts in batches:
            found = [ids for _, some in slices([t or "" for t in texts.to_pylist()], 1_000_000) for ids in encode(some)]
            ends = np.cumsum([0, *(len(ids) // ID_TYPE.itemsize for ids in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=ID_TYPE)))

    return docs.withColumn("token_ids", encoded(F.col("text").cast("string")))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of ``token_ids`` including special tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _tokenizer(shared.value).decode
        for ids in batches:
            yield pa.array(decode(ids), pa.string())

    return encoded.withColumn("decoded", decoded("token_ids"))

