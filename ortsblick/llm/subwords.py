"""SentencePiece encoding with seeded merge-dropout, and decoding.

The merges that are possible in a word form its agenda, of which the best is always
taken next.  With dropout a merge is skipped when a keyed hash of seed, word, place and
merged piece says so, which gives another segmentation for every seed.  All of them
decode to the same text.  New words of many texts are segmented side by side, one row of
a NumPy matrix each.  Very long words, such as paragraphs of scripts without spaces, keep
their agenda in a heap instead, so their time grows little faster than their length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from copy import copy
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.llm.shared import other_columns, table

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Documents are dealt to so many variants, which segment the same word differently.
VARIANTS = 4
#: Segmentations a worker remembers at a time, per variant.
REMEMBERED = 60_000
#: Characters of text segmented at a time, and cells of the largest matrix of words.
SLICE_CHARACTERS, MATRIX_CELLS = 2_000_000, 1_000_000
#: Words with more characters are segmented singly, with a heap.
LONG_WORD = 2_000

# No piece has a space after another character or holds a line break, so no merge crosses these borders.
_SEGMENT = re.compile(r" *[^ \n]+| +|\n")
_NEVER = np.int32(2**31 - 1)


class Subwords:
    """A byte-fallback BPE model whose segmentations depend on a seed."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.dropped, self.seed = int(dropout * (2**32 - 1)), seed
        self.byte_ids = np.zeros(256, np.int32)
        self.texts = [b""] * size
        ids = {}
        for k in range(size):
            piece = pieces.id_to_piece(k)
            if pieces.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.texts[k] = bytes([int(piece[3:5], 16)])
            elif not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_unused(k)):
                piece = piece.replace("▁", " ")
                ids[piece] = k
                self.texts[k] = piece.encode()
        # Best score first; equal scores keep the order of the ids.
        self.order = np.zeros(size + 1, np.int32)
        self.order[sorted(range(size), key=lambda k: (-pieces.get_score(k), k))] = np.arange(size, dtype=np.int32)
        # Every way to put a piece together from two others, sorted for lookups.
        self.size = size + 1
        pairs = sorted((ids[piece[:cut]] * self.size + ids[piece[cut:]], k) for piece, k in ids.items()
                       for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids)
        self.pairs = np.array([p for p, _ in pairs] + [2**62], np.int64)
        self.merged = np.array([k for _, k in pairs] + [size], np.int32)
        self.single = np.full(0x110000, size, np.int32)  # size stands for a character without a piece
        for piece, k in ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = k
        self.known: dict[str, bytes] = {}
        self.pair_merges: dict[int, int] = {}  # the pairs as a dictionary, filled at the first long word

    def with_seed(self, seed: int) -> Subwords:
        """The same model with another seed; both share its tables."""
        other = copy(self)
        other.seed, other.known = seed, {}
        return other

    def _kept(self, key, place, merged):
        """Whether dropout leaves a merge on the agenda; for numbers and for arrays of 64-bit integers."""
        drawn = key ^ (place * 0x9E3779B1 & 0xFFFFFFFF) ^ (merged * 0x85EBCA6B & 0xFFFFFFFF)
        drawn = (drawn ^ (drawn >> 16)) * 0xC2B2AE35 & 0xFFFFFFFF
        return ((drawn ^ (drawn >> 15)) * 0x27D4EB2F & 0xFFFFFFFF) >= self.dropped

    def _merges(self, left, right, place, key):
        """Merged piece and agenda position of symbol pairs; positions of impossible and skipped ones are last."""
        wanted = left.astype(np.int64) * self.size + right
        found = np.searchsorted(self.pairs, wanted)
        merged = self.merged[found]
        possible = self.pairs[found] == wanted
        if self.dropped:
            possible &= self._kept(key.astype(np.uint64), place.astype(np.uint64), merged.astype(np.uint64))
        return merged, np.where(possible, self.order[merged], _NEVER)

    def _segment_rows(self, words: list[str]) -> list[bytes]:
        """Piece ids of words of similar length, as 32-bit integers laid end to end."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        n, width = len(words), int(lengths.max())
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        inside = np.arange(width + 1) < lengths[:, None]
        letters = np.zeros((n, width + 1), np.uint32)
        letters[inside] = points
        symbols = np.full((n, width + 1), -1, np.int32)  # -1: no symbol starts here; the last column is a border
        symbols[inside] = self.single[points]
        key = np.fromiter((zlib.crc32(w.encode(), self.seed) for w in words), np.uint32, n) if self.dropped else np.zeros(n, np.uint32)
        after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), lengths[:, None])
        before = np.tile(np.arange(-1, width), (n, 1))
        pieces, agenda = np.zeros((n, width), np.int32), np.full((n, width), _NEVER)
        row, place = np.nonzero(inside[:, 1:])
        pieces[row, place], agenda[row, place] = self._merges(symbols[row, place], symbols[row, place + 1], place, key[row])
        row = np.arange(n)
        while len(row):
            waiting = agenda[row]
            left = waiting.argmin(axis=1)
            open_ = waiting[np.arange(len(row)), left] != _NEVER
            row, left = row[open_], left[open_]
            right = after[row, left]
            symbols[row, left], symbols[row, right] = pieces[row, left], -1
            further = after[row, right]
            after[row, left], before[row, further] = further, left
            agenda[row, left] = _NEVER
            agenda[row, np.minimum(right, width - 1)] = _NEVER
            for first in (left, before[row, left]):
                second = after[row, first]
                some = (first >= 0) & (second < lengths[row])
                r, a, b = row[some], first[some], second[some]
                pieces[r, a], agenda[r, a] = self._merges(symbols[r, a], symbols[r, b], a, key[r])
        unknown = symbols == self.size - 1
        if not unknown.any():
            counts, ids = (symbols >= 0).sum(axis=1), symbols[symbols >= 0].tobytes()
            ends = (4 * np.cumsum(counts)).tolist()
            return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        return [b"".join(self.byte_ids[list(chr(letter).encode())].tobytes() if missing else symbol.tobytes()
                         for letter, symbol, missing in zip(*(x[k, symbols[k] >= 0] for x in (letters, symbols, unknown)), strict=True))
                if unknown[k].any() else symbols[k, symbols[k] >= 0].tobytes() for k in range(n)]

    def _segment_long(self, word: str) -> bytes:
        """Piece ids of one word; the same merges in the same order as in a matrix."""
        if not self.pair_merges:
            self.pair_merges.update(zip(self.pairs[:-1].tolist(), self.merged[:-1].tolist(), strict=True))
        n, size, find, order = len(word), self.size, self.pair_merges.get, self.order.tolist()
        points = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        first = self.single[points]
        key = zlib.crc32(word.encode(), self.seed)
        pieces, ranks = self._merges(first[:-1], first[1:], np.arange(n - 1), np.full(n - 1, key, np.uint32))
        waiting = np.flatnonzero(ranks != _NEVER)
        agenda = (ranks[waiting].astype(np.int64) * n + waiting).tolist()  # best merge first, then the leftmost
        heapify(agenda)
        symbols, pieces = array("i", first.tobytes()), array("i", np.append(np.where(ranks == _NEVER, -1, pieces), -1).astype(np.int32).tobytes())
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        while agenda:
            rank, left = divmod(heappop(agenda), n)
            piece = pieces[left]
            if piece < 0 or order[piece] != rank:  # one of its symbols has changed since
                continue
            right = after[left]
            further = after[right]
            symbols[left], symbols[right], pieces[right], after[left] = piece, -1, -1, further
            if further < n:
                before[further] = left
            for a in (left, before[left]):
                if a < 0:
                    continue
                b = after[a]
                merged = find(symbols[a] * size + symbols[b], -1) if b < n else -1
                if merged >= 0 and self.dropped and not self._kept(key, a, merged):
                    merged = -1
                pieces[a] = merged
                if merged >= 0:
                    heappush(agenda, order[merged] * n + a)
        missing = size - 1
        if missing not in symbols:
            ids = np.frombuffer(symbols, np.int32)
            return ids[ids >= 0].tobytes()
        return b"".join(self.byte_ids[list(letter.encode())].tobytes() if symbol == missing else symbol.to_bytes(4, "little")
                        for letter, symbol in zip(word, symbols, strict=True) if symbol >= 0)

    def segment(self, words: list[str]) -> list[bytes]:
        """Piece ids of every word."""
        out = np.empty(len(words), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Words of similar length share a matrix.
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            shortest = int(lengths[order[at]])
            if shortest > LONG_WORD:
                for k in order[at:].tolist():
                    out[k] = self._segment_long(words[k])
                break
            to = int(np.searchsorted(lengths[order], shortest + shortest // 4, "right"))
            to = min(to, at + max(1, MATRIX_CELLS // (shortest + shortest // 4)))
            out[order[at:to]] = self._segment_rows([words[k] for k in order[at:to].tolist()])
            at = to
        return out.tolist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of texts as 32-bit integers laid end to end; none for an empty text."""
        cut = [_SEGMENT.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({word for words in cut for word in words if word not in known})
        known.update(zip(new, self.segment(new), strict=True))
        return [b"".join([known[word] for word in words]) for words in cut]

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")[1:]


def read_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``token_ids``, the piece ids of every text, replacing a column of that name.

    Null texts get null, empty ones an empty array.  The variant of a row depends on its
    id, so repeated rows and reruns with the same seed agree; with a dropout of 0 the
    ids are those of the model's plain encoding.
    """
    kept = documents.select(*other_columns(documents, "token_ids", "variant__"),
                            F.pmod(F.xxhash64(id_column), F.lit(VARIANTS)).cast("int").alias("variant__"))
    place = next(k for k, c in enumerate(kept.columns) if c.lower() == text_column.lower())

    subwords = Subwords(model, dropout)  # its tables are made once and sent to the tasks

    def encode(batches):
        variants = [subwords.with_seed(seed * VARIANTS + k) for k in range(VARIANTS)]
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_CHARACTERS)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
                yield encode_rows(batch.slice(start, stop - start), variants)

    def encode_rows(rows: pa.RecordBatch, variants: list[Subwords]) -> pa.RecordBatch:
        texts, drawn = rows.column(place), rows.column(rows.num_columns - 1).to_numpy()
        words, out = texts.to_pylist(), [b""] * len(texts)
        for k, variant in enumerate(variants):
            own = np.flatnonzero(drawn == k)
            encoded = variant.encode([words[row] or "" for row in own])
            for row, ids in zip(own, encoded, strict=True):
                out[row] = ids
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in out])])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)),
                                       mask=texts.is_null())
        return pa.RecordBatch.from_arrays([*rows.columns[:-1], ids], [*rows.schema.names[:-1], "token_ids"])

    return kept.mapInArrow(encode, T.StructType(kept.drop("variant__").schema.fields).add("token_ids", T.ArrayType(T.IntegerType())))


def decode_texts(encoded: DataFrame, model: bytes, into: str = "decoded") -> DataFrame:
    """Add the text of ``token_ids`` as column ``into``; null stays null."""

    subwords = Subwords(model)

    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda x: None if x is None else subwords.decode(x.tolist()))

    return encoded.withColumn(into, decode("token_ids"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of the ``documents`` table, and whether they decode to its text."""
    model = read_model()
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), model)
    return decode_texts(encoded, model).select(
        "doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"), "token_ids")
