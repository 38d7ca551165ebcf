"""SentencePiece encoding and decoding of whole texts by vectorised merge rounds.

The words of many texts lie in one flat array of symbols. Each round finds every
word's best-ranked adjacent pair, merges all its leftmost occurrences in all
words at once, and compacts the array, until no word has a pair left. Words
encoded once are kept, so a text costs a lookup per word.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import gather, read_table, scan_texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
SEGMENT = re.compile(r"\n[^ \n]*| +[^ \n]*")
KEPT_WORDS = 400_000
# A word this long takes too many rounds and is merged pair by pair.
LONG_WORD = 400


class Pieces:
    """A byte-pair model with byte fallback, its white space marked and not removed."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(names)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        normal = {p: i for i, p in enumerate(names) if i not in special}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces must not reach across words or lines")
        scores = -np.array([model.get_score(i) for i in range(len(names))])
        ranks = np.unique(scores, return_inverse=True)[1]
        # Characters that occur only inside longer pieces get numbers after the pieces.
        symbols = dict(normal)
        for c in sorted({c for p in normal for c in p} - normal.keys()):
            symbols[c] = len(names) + len(symbols) - len(normal)
        self.base = 1 << 20
        pairs = sorted((symbols[p[:i]] * self.base + symbols[p[i:]], n) for p, n in normal.items()
                       for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self.keys, self.into = np.array(pairs, np.int64).T
        self.ranks = ranks[self.into]
        # Characters outside all pieces are numbered from ``foreign`` on and never merge.
        self.foreign, self.n_pieces = 1 << 19, len(names)
        self.of_char = np.full(0x110000, -1, np.int64)
        for c, i in symbols.items():
            if len(c) == 1:
                self.of_char[ord(c)] = i
        self.first_byte = names.index("<0x00>")
        surfaces = [bytes([i - self.first_byte]) if model.is_byte(i) else b"" if i in special
                    else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_sizes = np.array([len(s) for s in surfaces], np.int64)
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.starts, self.sizes = (np.zeros(0, t) for t in (np.int32, np.int64, np.int64))

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of what each two neighbours merge into."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NO_RANK), self.into[at]

    def merge_one_word(self, symbols: list[int]) -> list[int]:
        """Merges best pairs one after another, the leftmost first among equals."""
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))

        def offers(at: list[int]) -> list[tuple]:
            left, right = (np.array([symbols[i] for i in x], np.int64) for x in (at, [after[i] for i in at]))
            return [(r, i, a, b, m) for r, i, a, b, m in zip(
                *(x.tolist() for x in (*self.pair(left, right)[:1], np.array(at, np.int64), left, right,
                                       self.pair(left, right)[1])), strict=True) if r != NO_RANK]

        heap = offers(list(range(len(symbols) - 1)))
        heapify(heap)
        while heap:
            _, i, left, right, merged = heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for offer in offers([x for x in (before[i], i) if x >= 0 and after[x] >= 0]):
                heappush(heap, offer)
        return [s for s in symbols if s >= 0]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat piece numbers of all words, and how many each word has."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.of_char[chars]
        symbols = np.where(symbols < 0, self.foreign + chars % self.foreign, symbols)
        foreign = np.where(self.of_char[chars] < 0, chars, -1)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        place = np.arange(len(owner))
        first = symbols.copy()
        one_by_one = {i for i, w in enumerate(words) if len(w) > LONG_WORD}
        done = []

        def ranked(left: np.ndarray) -> None:
            """Ranks the pairs that begin at these places; none crosses a word."""
            right = np.minimum(left + 1, len(symbols) - 1)
            r, m = self.pair(symbols[left], symbols[right])
            rank[left] = np.where((owner[left] == owner[right]) & (left != right), r, NO_RANK)
            into[left] = m

        if one_by_one:
            keep = ~np.isin(owner, list(one_by_one))
            symbols, owner, place = symbols[keep], owner[keep], place[keep]
        rank, into = np.empty(len(symbols), np.int64), np.empty(len(symbols), np.int64)
        if len(symbols):
            ranked(np.arange(len(symbols)))
        while len(symbols):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(begins, append=len(owner))
            best = np.minimum.reduceat(rank, begins)
            live = np.repeat(best != NO_RANK, sizes)
            if not live.all():
                done.append((owner[~live], place[~live], symbols[~live]))
                symbols, owner, place, rank, into = (x[live] for x in (symbols, owner, place, rank, into))
                sizes, best = sizes[best != NO_RANK], best[best != NO_RANK]
                if not len(symbols):
                    break
            best = np.repeat(best, sizes)
            found = np.flatnonzero(rank == best)
            run = np.diff(found, prepend=-2) != 1
            found = found[(found - np.repeat(found[run], np.diff(np.flatnonzero(run), append=len(found)))) % 2 == 0]
            symbols[found] = into[found]
            several = np.flatnonzero(np.bincount(owner[found]) > 1)
            keep = np.ones(len(symbols), bool)
            keep[found + 1] = False
            at = (np.cumsum(keep) - 1)[found]
            symbols, owner, place, rank, into, best = (x[keep] for x in (symbols, owner, place, rank, into, best))
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            ranked(changed)
            # A new pair that outranks the merged one would have come before its later occurrences.
            if len(several):
                early = owner[changed[rank[changed] <= best[changed]]]
                if len(early := early[np.isin(early, several)]):
                    one_by_one |= set(early.tolist())
                    keep = ~np.isin(owner, early)
                    symbols, owner, place, rank, into = (x[keep] for x in (symbols, owner, place, rank, into))
        if one_by_one:
            begins = np.cumsum([0, *map(len, words)])
            for i in one_by_one:
                merged = np.array(self.merge_one_word(first[begins[i]:begins[i + 1]].tolist()), np.int64)
                widths = np.array([len(self.text(int(s))) for s in merged])
                done.append((np.full(len(merged), i), begins[i] + np.cumsum(widths) - widths, merged))
        owner, place, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place, kind="stable")
        owner, place, symbols = owner[order], place[order], symbols[order]
        raw = np.flatnonzero(symbols >= self.n_pieces)
        sizes = np.ones(len(symbols), np.int64)
        spelled = [chr(c).encode() for c in chars[place[raw]].tolist()]
        sizes[raw] = [len(s) for s in spelled]
        ids = np.repeat(symbols, sizes)
        ids[gather((np.cumsum(sizes) - sizes)[raw], sizes[raw])] = (
            np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + self.first_byte)
        return ids.astype(np.int32), np.bincount(owner, sizes, len(words)).astype(np.int64)

    def text(self, symbol: int) -> str:
        """What a symbol covers, or one character for a symbol outside the pieces."""
        if symbol >= self.n_pieces:
            return "?"
        a = self.surface_starts[symbol]
        return self.surface[a:a + self.surface_sizes[symbol]].tobytes().decode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and the number of ids of each."""
        if len(self.words) > KEPT_WORDS:
            self.forget()
        words, counts = [], []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                segments = []
            elif text[0] == " " or "  " in text:
                segments = [s[1:] if s[0] == " " else s for s in SEGMENT.findall(" " + text)]
            elif text[0] == "\n":
                segments = ["", *text[1:].replace("\n", " \n").split(" ")]
                segments[1] = "\n" + segments[1]
            else:
                segments = text.replace("\n", " \n").split(" ")
            words += segments
            counts.append(len(segments))
        if fresh := list(dict.fromkeys(w for w in words if w not in self.words)):
            ids, sizes = self.merge_words([w if w[:1] == "\n" else SPACE + w.replace(" ", SPACE) for w in fresh])
            self.words |= {w: i for i, w in enumerate(fresh, len(self.words))}
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *counts])]
        return self.ids[gather(self.starts[numbers], sizes)], np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; the space put before a text goes, bad bytes become U+FFFD."""
        sizes = self.surface_sizes[ids]
        text = self.surface[gather(self.surface_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *counts])].tolist()
        return [text[a:b].removeprefix(b" ").decode("utf-8", "replace")
                for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_pieces(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """Adds ``ids``, the piece ids of each whole text, and with ``decode`` the text they spell.

    ``model`` is a path that all workers can read. Null and empty texts have no
    ids. The text column itself is not returned.
    """
    def scan(texts: list[bytes | None]) -> list:
        pieces = load_pieces(model)
        ids, counts = pieces.encode([(t or b"").decode() for t in texts])
        found = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))]
        return [*found, pieces.decode(ids, counts)] if decode else found

    return scan_texts(docs, scan, "ids array<int>" + ", decoded string" * decode)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of ids, and digests of the ids and of the text decoded from them."""
    coded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), default_model(), decode=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
