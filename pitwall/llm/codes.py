"""Short codes for embedding vectors: product quantisation in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
that part's codebook. All work is done on whole numbers, so the codes don't depend on how Spark
deals out the rows. The inner products in the distances come from floating-point matrix products,
which are exact below 2**53: numbers too large for that are broken into limbs first, and the
limbs' products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.vectors import embeddings_of, is_usable
from pitwall.session import materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 1 << 29  # keeps squared distances within 64 bits
BATCH = 1 << 16


def limbs(numbers: np.ndarray, width: int) -> list[np.ndarray]:
    """Doubles that give ``numbers`` again when the i-th is shifted left by ``i * width`` bits."""
    parts = []
    while np.abs(numbers).max(initial=0) >= 1 << width:
        parts.append((numbers & ((1 << width) - 1)).astype(np.float64))
        numbers = numbers >> width
    return [*parts, numbers.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for integer matrices, exact as long as the result fits 64 bits."""
    width = (53 - max(1, left.shape[1]).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, width)):
        for j, b in enumerate(limbs(right, width)):
            total += (a @ b.T).astype(np.int64) << (i + j) * width
    return total


def nearest_entries(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part, the first nearest entry and its squared distance.

    ``codebooks`` has the shape (parts, entries, components of a part).
    """
    parts, _, width = codebooks.shape
    codes, distances = np.empty((2, len(rows), parts), np.int64)
    for part, book in enumerate(codebooks):
        piece = rows[:, part * width:(part + 1) * width]
        squares = (book * book).sum(axis=1) - 2 * exact_products(piece, book)
        codes[:, part] = squares.argmin(axis=1)
        distances[:, part] = squares.min(axis=1) + (piece * piece).sum(axis=1)
    return codes, distances


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Usable vectors of ``size`` components as rows of floor(4096 * x)."""
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    rows = np.floor(SCALE * flat.reshape(-1, size))
    if np.abs(rows).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} can't be coded exactly")
    return rows.astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            some = batch.slice(start, BATCH)
            yield some, whole_numbers(some.column("embedding"), size)


def part_sums(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part and entry: the number of parts nearest to the entry, then their componentwise sums.

    A task gives back one row per number, so what reaches the driver has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, 1 + width), np.int64)
        for _, rows in _slices(batches, parts * width):
            codes, _ = nearest_entries(rows, codebooks)
            for part in range(parts):
                for entry in range(entries):
                    piece = rows[codes[:, part] == entry, part * width:(part + 1) * width]
                    sums[part, entry, 0] += len(piece)
                    sums[part, entry, 1:] += piece.sum(axis=0)
        flat = sums.ravel()
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(flat))), "total": pa.array(flat)})

    totals = np.zeros((parts, entries, 1 + width), object)
    added = vectors.select("embedding").mapInArrow(add_up, "place long, total long")
    for place, total in added.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals.flat[place] = int(total)
    return totals


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks learnt from all usable ``vectors(vec_id, embedding)``, which have one number of components.

    They start as the parts of the vectors with the smallest ids. Each round moves every entry to
    the mean, rounded down, of the parts nearest to it; an entry that nothing is nearest to stays.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    size = len(first[0]) if len(first) else parts
    codebooks = whole_numbers(first, size).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        totals = part_sums(vectors, codebooks)
        used = totals[:, :, 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = (totals[used][:, 1:] // totals[used][:, :1]).astype(np.int64)
    return codebooks


def code_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits a part, and the squared distances summed up."""
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, rows in _slices(batches, parts * width):
            codes, distances = nearest_entries(rows, codebooks)
            yield pa.RecordBatch.from_pydict({
                "vec_id": some.column("vec_id"), "label": some.column("label"),
                "code": pa.array([code.tobytes().hex() for code in codes.astype(np.uint8)], pa.string()),
                "error": pa.array(distances.sum(axis=1))})

    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, "vec_id long, label int, code string, error long")


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Vectors that can be coded, without those that are null or hold null or non-finite components.

    A vector whose number of components isn't that of the vector with the smallest id, or can't be
    cut into equal parts, is left out too.
    """
    usable = vectors.where(is_usable(F.col("embedding")) & (F.size("embedding") > 0))
    size = usable.agg(F.min_by(F.size("embedding"), F.struct("vec_id", "embedding"))).first()[0]
    return usable.where((F.size("embedding") == (size or 0)) & (F.size("embedding") % parts == 0))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 over all components by part, entry and place, as decimal numbers parted by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, with its error and that of all vectors of its label.

    Rows that repeat a ``vec_id`` are coded one by one; vectors without a label count as one label.
    """
    vectors = usable_vectors(embeddings_of(spark, folder))
    codebooks = fit_codebooks(vectors)
    coded = materialize(code_vectors(vectors, codebooks))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, coded["label"].eqNullSafe(labels["label"]))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
