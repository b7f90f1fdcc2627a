"""Groups rare spellings with the frequent word that they are one edit away from.

Near words are found with chunks. One edit damages only one half of a word, so the other half, a
chunk, stands in the near word too, at the same place or one further. The damaged half is halved
again in the same way, which leaves few pairs to compare even for common beginnings and endings.
Of each pair the shorter word gives its chunks, the other one its runs of letters at the places
that a chunk can have moved to. Every pair found is then checked letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import documents_of
from pitwall.session import materialize

LEAST_LENGTH = 7
LEAST_COUNT = 2
TIMES_AS_FREQUENT = 10
SLIP_EVERY = 31
HELD_WORDS = 1 << 20

RUNS = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")


def words_of(doc_id: int | None, text: str | None) -> Iterator[tuple[str, int]]:
    """The long runs of Latin letters in a text, ``A-Z`` lower-cased, with their counts.

    To make spellings to be grouped, one letter is taken out of every 31st run or so, chosen by
    the CRC-32 of the document's id and the run.
    """
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    start = zlib.crc32(f"{doc_id}:".encode())
    for run, count in Counter(RUNS.findall(lowered)).items():
        number = zlib.crc32(run.encode(), start)
        if number % SLIP_EVERY == 0:
            at = number % len(run)
            run = run[:at] + run[at + 1:]
        if len(run) >= LEAST_LENGTH:
            yield run, count


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all whole texts of ``docs(doc_id, text)``, without words that occur once."""
    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                           "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for word, n in words_of(doc_id, text):
                    counts[word] += n
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def chunk_keys(length: Column, longer: int) -> Column:
    """What stands outside each quarter of a word of ``length`` letters, as one key per quarter.

    A half that an edit leaves whole is a chunk, and so is the whole quarter of the damaged half.
    With ``longer`` = 1 the keys are those of a word that has one letter more than ``length``, in
    which the damaged quarter is longer and the chunks behind it have moved.
    """
    half = F.floor(length / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    keys = []
    for quarter, (start, end) in enumerate(zip(bounds, bounds[1:])):
        before = F.substring("word", F.lit(1), start.cast("int"))
        after = F.substring("word", (end + 1 + longer).cast("int"), F.length("word"))
        keys.append(F.xxhash64(F.lit(quarter), length, before, after))
    return F.array(*keys)


def near_pairs(words: DataFrame) -> DataFrame:
    """Both directions ``(word, n, near, near_n)`` of all pairs of words exactly one edit apart."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(chunk_keys(length, 0)).alias("key"))
    runs = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(
        F.concat(chunk_keys(length, 0), chunk_keys(length - 1, 1))).alias("key"))
    one_way = (F.length("near") > length) | (F.col("near") > F.col("word"))
    pairs = (chunks.join(runs, "key").where(one_way & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of the chain of ``forms(word, form)`` that starts at each word.

    A form is several times as frequent as its word, so chains end soon; each round doubles the
    length that is followed.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        steps = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(reached.join(steps, "root", "left").select("word", "root", "further"))
        reached = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further IS NOT NULL").isEmpty():
            return reached


def group_spellings(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs(doc_id, text)``.

    ``form`` is the most frequent word exactly one edit away, the smallest of equals, if it occurs
    at least ten times as often as the word. ``root`` is where the chain of forms ends. Null and
    empty texts hold no words; repeated rows count each time; other columns play no part.
    """
    words = materialize(count_words(docs))
    best = near_pairs(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= TIMES_AS_FREQUENT * F.col("n")
    best = materialize(best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                                   F.when(frequent, -F.col("best.rank")).alias("form_n")))
    ends = roots(best.where("form IS NOT NULL"))
    return words.join(best, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the more frequent spelling that it stands for."""
    return group_spellings(documents_of(spark, folder))
