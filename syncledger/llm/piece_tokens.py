"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

The distinct words of a batch are laid end to end as one numpy array of symbols. In each round the
best-ranked pair of neighbours is found in every word by a segmented minimum, all its occurrences
in the word are merged at once from the left, and the array is compacted, until no pair is left.

Merging all occurrences at once gives what merging them one after the other gives as long as the new symbol
cannot take part in a merge that ranks as high as its own. Pieces for which it can are known from
the vocabulary; of these a round merges only the leftmost. Words are also cut between characters that no
piece joins. What is still long after that, such as a run of thousands of blanks, is merged pair by pair
from a heap.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from syncledger.llm.columns import packed
from syncledger.llm.text_arrays import slices

BLANK = "▁"
NONE = np.iinfo(np.int64).max
LONG = 400  # symbols of a stretch that rounds merge; longer ones go through the heap
CACHED_CHARACTERS = 3_000_000  # of distinct words that a Python worker remembers


class PieceVocabulary:
    """The pieces of a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin, self.end = model.bos_id(), model.eos_id()
        size = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        probe = "ﬁ Ａ  b "  # a model that normalises texts gives something else back
        if not all(model.is_byte(int(i)) for i in self.byte_ids) or model.decode(model.encode(probe)) != probe:
            raise ValueError("the model must have byte fallback and leave texts as they are")
        pieces = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.size = size
        self.bytes_of = [b""] * size
        for piece, i in pieces.items():
            self.bytes_of[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        order = {s: rank for rank, s in enumerate(sorted({model.get_score(i) for i in pieces.values()}, reverse=True))}
        rank = {i: order[model.get_score(i)] for i in pieces.values()}
        shared = np.bincount(list(rank.values())) > 1
        merges, joined = [], set()
        for piece, i in pieces.items():
            joined.update((ord(a) << 21) | ord(b) for a, b in zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    merges.append((left * size + right, i))
        merges.sort()
        self.pair_keys = np.array([k for k, _ in merges], np.int64)
        self.pair_piece = np.array([i for _, i in merges], np.int64)
        self.pair_rank = np.array([rank[i] for _, i in merges], np.int64)
        self.joined = np.array(sorted(joined), np.int64)
        self.one_at_a_time = np.zeros(len(order), bool)  # by rank
        self.one_at_a_time[:len(shared)] |= shared
        for (key, i) in merges:
            for part in divmod(key, size):
                if part in rank and rank[i] <= rank[part]:
                    self.one_at_a_time[rank[part]] = True

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting piece of pairs of symbols; NONE where they do not merge."""
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_rank[at], NONE), self.pair_piece[at]

    def merge_rounds(self, symbols: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair remains; ``stretch`` numbers the stretch of each symbol in ascending order."""
        done = []
        while len(symbols):
            together = np.append(stretch[1:] == stretch[:-1], False)
            following = np.append(symbols[1:], -1)
            rank, piece = self.lookup(np.where(together & (symbols >= 0) & (following >= 0), symbols * self.size + following, -1))
            starts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(rank, starts)
            finished = np.repeat(best == NONE, lengths)
            done.append((symbols[finished], stretch[finished]))
            chosen = (rank == np.repeat(best, lengths)) & ~finished
            at = np.flatnonzero(chosen)
            # Of occurrences that overlap, every second one merges, counted from the left.
            run_start = np.append(True, np.diff(at) != 1) if len(at) else np.zeros(0, bool)
            place = np.arange(len(at))
            merge = (place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0
            leftmost = np.append(True, stretch[at][1:] != stretch[at][:-1]) if len(at) else merge
            merge &= leftmost | ~self.one_at_a_time[rank[at]]
            at = at[merge]
            symbols = symbols.copy()
            symbols[at] = piece[at]
            stay = ~finished
            stay[at + 1] = False
            symbols, stretch = symbols[stay], stretch[stay]
        symbols, stretch = (np.concatenate(x) for x in zip(*done)) if done else (symbols, stretch)
        order = np.argsort(stretch, kind="stable")
        return symbols[order], stretch[order]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long stretch pair by pair, the best rank first and then the leftmost."""
        pieces = symbols.tolist()
        after = list(range(1, len(pieces))) + [-1]
        before = list(range(-1, len(pieces) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            pairs = [(i, after[i]) for i in lefts if i >= 0 and after[i] >= 0]
            if pairs:
                rank, piece = self.lookup(np.array([pieces[i] * self.size + pieces[j] for i, j in pairs]))
                for (i, j), r, p in zip(pairs, rank.tolist(), piece.tolist()):
                    if r != NONE:
                        heapq.heappush(heap, (r, i, pieces[i], pieces[j], p))

        offer(list(range(len(pieces))))
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if pieces[i] != left or j < 0 or pieces[j] != right:
                continue
            pieces[i], pieces[j], after[i] = piece, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer([before[i], i])
        return np.array([p for p in pieces if p >= 0], np.int64)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The piece ids of each word; blanks are written as U+2581."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pairs = (points[:-1] << 21) | points[1:]
        at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
        cut = (self.joined[at] != pairs) | (word[1:] != word[:-1])
        stretch = np.append(0, np.cumsum(cut))[:len(points)]
        symbols = self.symbol_of[points].astype(np.int64)
        # Characters outside the vocabulary stand alone; below zero they keep their code point.
        symbols = np.where(symbols < 0, -2 - points, symbols)
        word_of = word[np.flatnonzero(np.append(True, cut))] if len(points) else word
        lengths = np.bincount(stretch)
        long = lengths[stretch] > LONG if len(points) else np.zeros(0, bool)
        merged, of = self.merge_rounds(symbols[~long], stretch[~long])
        if long.any():
            more = [(self.merge_long(symbols[stretch == s]), s) for s in np.unique(stretch[long])]
            merged = np.concatenate([merged, *(m for m, _ in more)])
            of = np.concatenate([of, *(np.full(len(m), s) for m, s in more)])
            order = np.argsort(of, kind="stable")
            merged, of = merged[order], of[order]
        unknown = np.flatnonzero(merged < 0)
        if len(unknown):
            spelled = [self.byte_ids[list(chr(-2 - p).encode())] for p in merged[unknown].tolist()]
            extra = np.ones(len(merged), np.int64)
            extra[unknown] = [len(s) for s in spelled]
            first = np.cumsum(extra) - extra
            merged, of = np.repeat(merged, extra), np.repeat(of, extra)
            for i, s in zip(first[unknown].tolist(), spelled):
                merged[i:i + len(s)] = s
        return np.split(merged, np.searchsorted(word_of[of], np.arange(1, len(words)))) if words else []


class PieceCodec:
    """Encodes and decodes texts, remembering the words it has met."""

    WORD = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")

    def __init__(self, model_file: str):
        self.vocabulary = PieceVocabulary(model_file)
        self.ids: dict[str, bytes] = {}
        self.characters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids with begin and end as little-endian unsigned 32-bit integers."""
        # A text starts with one blank more than it has, and no piece holds a blank after another character.
        split = [self.WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = list(set().union(*split) - self.ids.keys())
        for word, ids in zip(new, self.vocabulary.encode_words(new)):
            self.ids[word] = ids.astype("<u4").tobytes()
            self.characters += len(word)
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.vocabulary.begin, self.vocabulary.end))
        out = [b"".join([begin, *map(self.ids.__getitem__, words), end]) for words in split]
        if self.characters > CACHED_CHARACTERS:
            self.ids, self.characters = {}, 0
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids; the blank that encoding put in front is taken off."""
        text = b"".join(map(self.vocabulary.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and ids of every text, with begin and end: binary, little-endian unsigned 32-bit integers.

    That is the layout of token files, four bytes a token. NULL counts as the empty text, which has only the begin and
    end ids. Repeated rows are encoded alike; an empty table gives no rows. ``model_file`` must
    be readable on every executor; by default it is piece_bpe_32k.model in TOKENIZER_DIR.
    """
    path = model_file or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = codec(path).encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = packed(docs).select("row.doc_id", "row.text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of the ids as a further column ``text``."""
    path = model_file or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [codec(path).decode(i) for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
