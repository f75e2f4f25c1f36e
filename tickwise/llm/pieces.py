"""SentencePiece encoding and decoding with forward scores shared between words.

Text is cut into words marked by their leading spaces.  The distinct words of a
block are sorted, which puts them in the order of a depth-first walk over their
prefix tree, and the forward table of a prefix is kept for all words that start
with it.  For a vocabulary of ranked merges the best way to reach a position is
the only piece that merging would leave next to the piece before it, so each
forward cell holds one piece and the result equals that of merging step by step.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text that a task encodes at once.
BLOCK_BYTES = 500_000
#: Piece pairs and encoded words that a task keeps for its next texts; about 60 and 90 MB.
KNOWN_PAIRS = 250_000
KNOWN_WORDS = 500_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """The vocabulary of a SentencePiece model with ranked merges and byte fallback."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], count: int):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.ids = {piece: [i] for piece, (i, _) in pieces.items()}
        surface = [b""] * count
        for piece, (i, _) in pieces.items():
            surface[i] = piece.encode()
        for value, i in enumerate(byte_ids):
            surface[i] = bytes([value])
        self.surface = pa.array(surface, pa.large_binary())
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain},
                   [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], len(ids))

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging neighbours, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.pieces[both][1], i) for i, both in enumerate(map("".join, zip(parts, parts[1:]))) if both in self.pieces]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole after ``before``."""
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        known = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def _bytes(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each of the distinct ``words``, given in sorted order."""
        last, previous, out = [""], "", []  # last[i]: the piece that ends at position i of the current word
        pieces, pairs, follows = self.pieces, self.pairs, self._follows
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Only one piece fits, mostly a short one; a single character that is no piece fits as bytes.
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece in pieces or end - start == 1:
                        before = last[start]
                        fits = pairs.get((before, piece))
                        if follows(before, piece) if fits is None else fits:
                            last.append(piece)
                            break
            path, at = [], len(word)
            while at:
                path.append(last[at])
                at -= len(last[at])
            out.append([i for piece in reversed(path) for i in (self.ids.get(piece) or self._bytes(piece))])
            previous = word
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of each text's ids."""
        words = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        distinct = list(set(chain.from_iterable(words)))
        new = sorted(w for w in distinct if w not in self.words)
        self.words.update(zip(new, (array("i", ids).tobytes() for ids in self.encode_words(new))))
        ids = list(map(self.words.__getitem__, distinct))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        starts, place = np.cumsum(sizes) - sizes, {w: i for i, w in enumerate(distinct)}
        used = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64)
        lengths = sizes[used]
        before = np.r_[0, np.cumsum(lengths)]
        bounds = before[np.r_[0, np.cumsum([len(w) for w in words])].astype(np.int64)]
        return flat[np.repeat(starts[used] - before[:-1], lengths) + np.arange(before[-1])], np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of sequences of ids that follow each other, ``counts[i]`` ids each."""
        pieces = self.surface.take(pa.array(ids, pa.int32()))
        _, starts, data = pieces.buffers()
        bounds = np.frombuffer(starts, np.int64, len(ids) + 1)[np.r_[0, np.cumsum(counts)].astype(np.int64)].tolist() if len(ids) else [0] * (len(counts) + 1)
        return [str(data[a:b], "utf-8", "replace").replace(SPACE, " ")[1:] if b > a else "" for a, b in zip(bounds, bounds[1:])]


def encode_documents(docs: DataFrame, model_path: str | None = None, keep: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, ids, n_ids, restored``.

    ``ids`` are the pieces of the whole text, and ``restored`` tells whether
    decoding them gives the text back; that fails only for texts that hold the
    space mark itself.  Null and empty texts have no ids and count as restored.
    Rows that repeat a ``doc_id`` are each encoded; other columns are not read.
    ``keep`` names a BIGINT column that the result carries on as it is.
    ``model_path`` defaults to the model in the folder ``TOKENIZER_DIR``; only
    the session's own process reads it.
    """
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, at = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), 0
            while at < len(batch):
                end = max(at + 1, at + int(np.searchsorted(np.cumsum(sizes[at:]), BLOCK_BYTES)))
                texts = batch.column(1).slice(at, end - at).to_pylist()
                ids, counts = model.encode(texts)
                bounds = np.r_[0, np.cumsum(counts)]
                restored = [decoded == (t or "") for t, decoded in zip(texts, model.decode(ids, counts))]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                carried = [c.slice(at, end - at) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at), lists, pa.array(counts, pa.int64()), pa.array(restored), *carried],
                                                 ["doc_id", "ids", "n_ids", "restored", *batch.schema.names[2:]])
                at = end

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(f"`{keep}`")] * bool(keep))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_ids long, restored boolean" + f", `{keep}` long" * bool(keep))
