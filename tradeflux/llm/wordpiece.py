"""Word-piece token counts in one pass over each word, without building the pieces.

Greedy longest-match tokenizing usually backs up when a long match fails. The automaton
here never does: every node of the vocabulary's trie has a failure link to the node that
stands for what is left after the longest pieces are taken off, and the number of pieces
taken. Counting then needs one step per byte and one addition per failure.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradeflux.llm.worker_state import keep


class PieceCounter:
    """Counts greedy longest-match pieces of words.

    ``starts`` are the pieces that may begin a word, ``others`` those that may follow. A
    word that they cannot cover is one unknown token.
    """

    NONE = -1

    def __init__(self, starts: Iterable[bytes], others: Iterable[bytes], max_words: int = 500_000):
        # Nodes 0 and 1 are the roots for the two kinds of pieces.
        self.next: dict[int, int] = {}
        depth_first: list[tuple[int, int]] = [(0, 0), (0, 0)]  # parent and byte of each node
        final = [False, False]
        for root, pieces in enumerate((starts, others)):
            for piece in pieces:
                node = root
                for byte in piece:
                    key = node << 8 | byte
                    if key not in self.next:
                        self.next[key] = len(final)
                        depth_first.append((node, byte))
                        final.append(False)
                    node = self.next[key]
                final[node] = node > 1
        self.fail, self.popped = [self.NONE] * len(final), [0] * len(final)
        self._link(final)
        self.words: dict[bytes, int] = {}
        self.max_words = max_words

    def _link(self, final: list[bool]) -> None:
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.next.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        level = [0, 1]
        while level:  # breadth first: links lead to shorter remainders, which are done
            below = []
            for parent in level:
                for byte, node in children.get(parent, ()):
                    below.append(node)
                    if final[node]:
                        self.fail[node], self.popped[node] = 1, 1
                        continue
                    to, popped = self.fail[parent], self.popped[parent]
                    while to != self.NONE and to << 8 | byte not in self.next:
                        popped += self.popped[to]
                        to = self.fail[to]
                    if to != self.NONE:
                        self.fail[node], self.popped[node] = self.next[to << 8 | byte], popped
            level = below

    def count(self, word: bytes) -> int:
        if not word:
            return 0
        step, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (to := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = to
        while node != 1:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total

    def count_text(self, words: list[bytes]) -> int:
        """Tokens of a text's words; counts of words seen before are looked up."""
        known, total = self.words, 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= self.max_words:
                    known.clear()
                n = known[word] = self.count(word)
            total += n
        return total


def ranked_pieces(content: str) -> tuple[list[bytes], list[bytes]]:
    """The pieces of a rank file (base64 and rank on each line): those with a leading space begin words."""
    tokens = [base64.b64decode(line.split()[0]) for line in content.splitlines() if line.strip()]
    single = [t for t in tokens if len(t) == 1]
    starts = [t[1:] for t in tokens if t[:1] == b" " and len(t) > 1]
    return starts + single, [t for t in tokens if t[:1] != b" "]


def _counter(content: str) -> PieceCounter:
    return keep(("pieces", hash(content)), lambda: PieceCounter(*ranked_pieces(content)))


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document, by the vocabulary of a rank file.

    Words are what ASCII white space separates. Null and empty texts have no tokens.
    Repeated rows are counted each time; other columns are ignored. Nothing is shuffled.
    """
    with open(vocabulary_file, encoding="ascii") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for texts in batches:
            words = ((t.as_py() or b"").split() for t in texts)
            counts = [(len(w), counter.count_text(w)) for w in words]
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)]
            yield pa.StructArray.from_arrays(columns, names=["n_words", "n_tokens"])

    return docs.select("doc_id", counted(F.col("text").cast("binary")).alias("_n")).select("doc_id", "_n.*")
