"""Language identification with a byte-level recurrent network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickwise.llm.byte_gru import PAD, ByteGru
from tickwise.llm.selection import whole_rows

UNDETERMINED = "und"
#: Bytes that the network reads in one go; longer texts are read in several windows.
WINDOW = 64
#: Windows that a task holds at once.
BLOCK = 4_096
#: Training documents per language, on average, and characters taken from each.
TRAIN_DOCUMENTS = 400
TRAIN_CHARACTERS = 600
TRAIN_STEPS = 300


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (positions, count), and the number of windows of each text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    out = np.full((int(counts.sum()), WINDOW), PAD, np.uint16)
    at = 0
    for text, n in zip(texts, counts):
        out[at:at + n].reshape(-1)[:len(text)] = np.frombuffer(text, np.uint8)
        at += n
    return out.T, counts


class LanguageModel:
    """A trained network with the languages that it tells apart."""

    def __init__(self, languages: list[str], network: ByteGru):
        self.languages, self.network = languages, network

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text: the mean over all its bytes.

        A text that is null or has no letter is ``und`` with score 0.
        """
        read = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages or not read:
            return found, scores
        windows, counts = _windows([texts[i].encode("utf-8", "replace") for i in read])
        blocks = [self.network.probabilities(np.ascontiguousarray(windows[:, a:a + BLOCK]))
                  for a in range(0, windows.shape[1], BLOCK)]
        pooled = np.add.reduceat(np.concatenate(blocks, axis=1), np.r_[0, np.cumsum(counts)[:-1]], axis=1)
        pooled /= pooled.sum(axis=0)
        for i, best, score in zip(read, pooled.argmax(axis=0), pooled.max(axis=0)):
            found[i], scores[i] = self.languages[best], min(1.0, float(score))
        return found, scores


def train_language_model(docs: DataFrame, documents: int = TRAIN_DOCUMENTS, steps: int = TRAIN_STEPS, seed: int = 5) -> LanguageModel:
    """Fit the network on a sample of ``text`` and ``lang`` of documents that are not held out.

    The sample is bounded: about ``documents`` per language, chosen by a hash
    of ``doc_id``, and ``TRAIN_CHARACTERS`` of each from a place chosen the same way.
    Languages count alike however rare they are.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chance = F.coalesce(*[F.when(F.col("lang") == k, documents / n) for k, n in sizes.items()], F.lit(0.0))
    start = 1 + F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.greatest(F.lit(1), F.length("text") - TRAIN_CHARACTERS))
    rows = labelled.where(draw < chance).select("lang", F.col("text").substr(start.cast("int"), F.lit(TRAIN_CHARACTERS)).alias("piece"))
    rows = sorted(r for r in rows.collect() if any(map(str.isalpha, r["piece"])))
    languages = sorted({r["lang"] for r in rows})
    network = ByteGru(len(languages) or 1)
    if len(languages) > 1:
        windows, counts = _windows([r["piece"].encode("utf-8", "replace") for r in rows])
        classes = np.repeat([languages.index(r["lang"]) for r in rows], counts)
        per = np.bincount(classes, minlength=len(languages))
        rng = np.random.default_rng(seed)
        even = np.concatenate([rng.choice(np.flatnonzero(classes == c), per.max()) for c in range(len(languages))])
        network.fit(windows[:, even], classes[even], steps)
    return LanguageModel(languages, network)


def label_languages(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text, and its probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(batch.schema.get_field_index("text")), 0
            lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            while at < len(batch):  # parts of about 4 MB, so that a batch of long texts needs little memory
                end, size = at, 0
                while end < len(batch) and size < 4_000_000:
                    size, end = size + int(lengths[end]), end + 1
                found, scores = model.predict(texts.slice(at, end - at).to_pylist())
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, language, score])
                at = end

    schema = StructType([*docs.schema.fields, StructField(language, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(run, schema)


def document_languages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``.

    The network learns from the documents' own labels, held-out ones excepted.
    Null texts and texts without a letter are ``und``; with no labelled document all are.
    A null ``doc_id`` is not held out.  Rows that repeat an id are each labelled.
    """
    model = train_language_model(docs.select("doc_id", "text", "lang"))
    rows = docs.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("text"))
    return label_languages(rows, model).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language is undetermined."""
    model = train_language_model(docs.select("doc_id", "text", "lang"))
    marked = docs.select("text", whole_rows(docs).alias("document"))
    return label_languages(marked, model).where(F.col("lang_pred") != UNDETERMINED).select("document.*")
