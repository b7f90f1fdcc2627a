"""Repeated and nearly repeated lines, found by MinHash with built-in functions alone.

A line is the set of its character shingles: all runs of ``SHINGLE_CHARS`` characters, blanks included.
Their hashes, sorted, are one permutation of the set. A band reads the ``BAND_VALUES`` hashes
that follow a fixed mark in it, beginning anew after the last. Two lines with similarity s share one
of the bands with probability 1 - (1 - s^5)^16 or more, which is 0.998 at 0.8; at 0.1, as unlike
lines of one language have, it is 0.0002. Lines of few shingles have a band at every hash, so they lose no
link. The exact Jaccard similarity of the shingle sets then decides.

Long lines of one language share common shingles, so many unlike ones share a band, and ever more
do as the lines grow in number. A sketch of 16 bytes goes with each line and tells nearly all of them
apart inside the join, so that only pairs that look similar are moved and compared as texts.

Versions of one text, each changed in its own places, share bands in large crowds, though most pairs
of them are not similar enough. Lines that are still apart after the first round therefore get a bitmap,
in which every shingle flips one bit. Two bitmaps never differ in more bits than the lines do in
shingles. So the join can drop a pair whose bitmaps differ in too many, and loses no link by that.

Equal lines are one line throughout. Any two lines that share a band are compared, unless other
links have joined them before. So the lines are compared in rounds: in each, a few lines of a band
lead and meet all others that they are not joined to yet. The first leader is the most frequent
line, which the others usually derive from, so most bands are done after one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import connected_components, documents_of
from pitwall.session import store

SHINGLE_CHARS = 5
BANDS = 16
BAND_VALUES = 5
SIMILARITY = 0.8
GROWTH = 64
SKETCH_SHINGLES = 100  # sets of fewer are told apart by their texts alone
SKETCH_EQUAL = 12
BITMAP_WORDS = 16  # of 64 bits
MAX_BROADCAST_ROWS = 1_000_000


def lines_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, hash, line)`` for every line that is not blank; numbers start at 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").select("doc_id", "line_no", F.xxhash64("line").alias("hash"), "line")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often an inner function reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles_of(line: str) -> Column:
    """The hashes of a line's shingles, repeats included. A line shorter than a shingle is one by itself.

    In UTF-32 every character has four bytes, so a shingle is cut out without a search for its start.
    """
    width = 4 * SHINGLE_CHARS

    def hashes(code: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(code) - (width - 1)), F.lit(4))
        return F.transform(starts, lambda start: F.xxhash64(F.substring(code, start, F.lit(width))))

    return with_value(F.encode(line, "UTF-32"), hashes)


def with_bands(lines: DataFrame) -> DataFrame:
    """``lines`` with ``bands``, ``sketch`` and ``size``, the number of ``shingles``, in place of these.

    ``bands`` are distinct hashes. ``sketch`` holds four bits of each of the two hashes that follow every mark. ``shingles`` are sorted and distinct. A line with no more shingles than ``BANDS`` has a band at each of them.
    Sets of four and five hashes can be similar enough too, so those of five also have bands of four.
    """
    marks = [-2 ** 63 + i * (2 ** 64 // BANDS) for i in range(BANDS)]
    placed = lines.withColumns({
        "size": F.size("shingles"),
        "marked": F.sort_array(F.concat("shingles", F.array(*map(F.lit, marks)))),
        "ring": F.concat("shingles", F.slice("shingles", 1, BAND_VALUES))})

    def band(start: Column, values: int) -> Column:
        return F.xxhash64(F.sort_array(F.slice("ring", start, F.least("size", F.lit(values)))))

    def at_each(values: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size")), lambda start: band(start, values))

    placed = placed.withColumns({
        "starts": F.array(*((F.array_position("marked", F.lit(mark)) - i).cast("int") for i, mark in enumerate(marks))),
        "few": F.when(F.col("size") == BAND_VALUES, F.concat(at_each(BAND_VALUES), at_each(BAND_VALUES - 1))).when(
            F.col("size") <= BANDS, at_each(BAND_VALUES))})
    at_marks = F.array(*(band(F.get("starts", F.lit(i)), BAND_VALUES) for i in range(BANDS)))

    def packed(offset: int) -> Column:
        return F.aggregate("starts", F.lit(0).cast("long"), lambda bits, start: F.shiftleft(bits, 4).bitwiseOR(
            F.get("ring", start + (offset - 1)).bitwiseAND(F.lit(15))))

    return placed.withColumns({
        "bands": F.array_distinct(F.coalesce("few", at_marks)),
        "sketch": F.when(F.col("size") >= SKETCH_SHINGLES, F.struct(packed(0).alias("next"), packed(1).alias("second")))
    }).drop("shingles", "marked", "ring", "starts", "few")


def look_alike(one: str, other: str) -> Column:
    """Whether two sketches agree in enough places; true if a line has none.

    At similarity 0.8 they agree in about 24 of 32 places, at 0.1 in about 5.
    """
    def equal(part: str) -> Column:
        x = F.col(f"{one}.{part}").bitwiseXOR(F.col(f"{other}.{part}"))
        folded = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2))
        return 16 - F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))

    return F.coalesce(equal("next") + equal("second") >= SKETCH_EQUAL, F.lit(True))


def bitmaps_of(texts: DataFrame) -> DataFrame:
    """``(hash, bits)`` of ``texts(hash, line)``: each distinct shingle flips one bit of the line's bitmap."""
    shingles = texts.select("hash", F.explode(F.array_distinct(shingles_of("line"))).alias("shingle")).select(
        "hash", F.expr("shiftleft(1L, cast(shingle & 63 as int))").alias("bit"),
        F.shiftrightunsigned("shingle", 6).bitwiseAND(F.lit(BITMAP_WORDS - 1)).alias("word"))
    words = [F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0))) for i in range(BITMAP_WORDS)]
    return shingles.groupBy("hash").agg(F.array(*words).alias("bits"))


def may_be_alike(one: str, other: str, both: Column) -> Column:
    """Whether lines with these bitmaps, and ``both`` shingles in sum, can be similar enough."""
    apart = sum((F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(BITMAP_WORDS)), F.lit(0))
    return both - apart >= SIMILARITY * (both + apart)


def if_small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcasting only if its rows are few; else the join shuffles."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the stored ``pairs(a, b, both)`` whose exact Jaccard similarity is high enough.

    ``both`` is the sum of their numbers of shingles, and ``texts`` has the lines. These are joined as
    texts, which are much smaller than their shingles, and only those of the pairs are moved.
    """
    left = texts.select(F.col("hash").alias("a"), F.col("line").alias("_a")).join(if_small(pairs.select("a")), "a", "left_semi")
    right = texts.select(F.col("hash").alias("b"), F.col("line").alias("_b")).join(if_small(pairs.select("b")), "b", "left_semi")
    shared = F.size(F.array_intersect(shingles_of("_a"), shingles_of("_b")))
    sizes = pairs.join(left, "a").join(right, "b").select("a", "b", "both", shared.alias("shared"))
    return sizes.where(F.col("shared") >= SIMILARITY * (F.col("both") - F.col("shared"))).select("a", "b")


def leaders_of(members: DataFrame, number: int) -> DataFrame:
    """``(band, hash)`` of about ``number`` lines a band, none of them in the band's largest group."""
    if number == 1:
        return members.groupBy("band").agg(F.max(F.struct("copies", "hash")).getField("hash").alias("hash"))
    groups = members.groupBy("band", "component").agg(F.count("*").alias("lines"))
    largest = groups.groupBy("band").agg(
        F.max(F.struct("lines", "component")).getField("component").alias("largest"), F.sum("lines").alias("lines"))
    outside = members.join(largest, "band").where("component != largest")
    drawn = F.pmod(F.xxhash64("hash", F.lit(number)), F.greatest(F.lit(1), F.floor(F.col("lines") / number))) == 0
    return outside.where(drawn).select("band", "hash")


def link_members(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``(node, component)`` of all lines that are joined by links between ``members`` of one band.

    ``members`` has ``band``, ``hash``, ``copies``, ``sketch`` and ``size``, the number of shingles. A leader has met
    all others of its band after its round and leaves it. A band is done once the lines left in it
    are all joined.
    """
    members = members.withColumn("component", F.col("hash"))
    groups, bitmaps, number = None, None, 1
    while True:
        leaders = store(leaders_of(members, number), "leaders")
        # Sets whose sizes differ too much cannot be similar enough.
        close = (F.least("size", "_size") >= SIMILARITY * F.greatest("size", "_size")) & look_alike("sketch", "_sketch")
        others = members
        if bitmaps is not None:
            others = members.join(bitmaps, "hash")
            close &= may_be_alike("bits", "_bits", F.col("size") + F.col("_size"))
        one = others.join(leaders, ["band", "hash"]).select(
            "band", F.col("hash").alias("one"), *(F.col(c).alias(f"_{c}") for c in others.columns if c not in ("band", "hash")))
        pairs = store(others.join(one, "band").where((F.col("component") != F.col("_component")) & close).select(
            F.least("one", "hash").alias("a"), F.greatest("one", "hash").alias("b"),
            (F.col("size") + F.col("_size")).alias("both")).distinct(), "pairs")
        links = store(alike(pairs, texts), "links")
        if groups is None:
            groups = connected_components(links)
        elif not links.isEmpty():
            groups = connected_components(links.union(groups.select("node", "component")))
        left = members.drop("component").join(leaders, ["band", "hash"], "left_anti").join(
            groups.withColumnRenamed("node", "hash"), "hash", "left").withColumn("component", F.coalesce("component", "hash"))
        open_bands = left.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where(
            "least != most").select("band")
        members = store(left.join(open_bands, "band"), "members")
        if members.isEmpty():
            return groups
        if bitmaps is None:
            bitmaps = store(bitmaps_of(texts.join(members.select("hash"), "hash", "left_semi")), "bitmaps")
        number *= GROWTH


def line_groups(docs: DataFrame) -> DataFrame:
    """``(hash, first_doc, first_line)`` for every line that has a copy or a near copy.

    ``first_doc`` and ``first_line`` say where the first line of its group stands.
    """
    signed = with_bands(lines_of(docs).withColumn("shingles", F.sort_array(F.array_distinct(shingles_of("line")))).drop("line"))
    distinct = store(signed.groupBy("hash").agg(
        F.min(F.struct("doc_id", "line_no", "bands", "size", "sketch")).alias("first"), F.count("*").alias("copies")), "signatures")
    keys = distinct.select("hash", "copies", "first.size", "first.sketch", F.explode("first.bands").alias("band"))
    # A line has each of its bands once, so those counted twice are shared.
    shared = store(keys.groupBy("band").count().where("count > 1").select("band"), "bands")
    members = store(keys.join(if_small(shared), "band"), "members")

    wanted = store(members.select("hash").distinct().join(distinct, "hash").select(
        F.col("hash").alias("_hash"), F.col("first.doc_id").alias("_doc"), F.col("first.line_no").alias("_line")), "wanted")
    at_first = (F.col("hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc")) & (
        F.col("line_no") == F.col("_line"))
    texts = lines_of(docs).join(if_small(wanted), at_first).select("hash", "line")
    texts = store(texts.dropDuplicates(["hash"]), "lines")
    groups = link_members(members, texts).withColumnRenamed("node", "hash")
    named = distinct.join(groups, "hash", "left").where("component is not null or copies > 1").select(
        "hash", F.coalesce("component", "hash").alias("component"),
        F.struct("first.doc_id", "first.line_no").alias("first"))
    first = named.groupBy("component").agg(F.min("first").alias("first"))
    return named.select("hash", "component").join(first, "component").select(
        "hash", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"))


def judge_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, first_doc, first_line, kept)`` for every line of ``docs(doc_id, text)``.

    One line of each group of equal or similar lines is kept: the first, by ``doc_id`` and then
    by position. Blank lines are left out of the result and are never removed. A null text has
    no lines. Rows without ``doc_id`` come first; rows that repeat one count as the same document,
    so both keep the line.
    """
    groups = store(line_groups(docs), "groups")
    own = F.struct("doc_id", "line_no")
    judged = lines_of(docs).drop("line").join(if_small(groups), "hash", "left")
    first = F.when(F.col("first_line").isNull(), own).otherwise(
        F.struct(F.col("first_doc").alias("doc_id"), F.col("first_line").alias("line_no")))
    return judged.select("doc_id", "line_no", first.alias("first")).select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"),
        F.col("first").eqNullSafe(own).alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``judge_lines`` doesn't keep.

    A document that has no text left after that goes too: all it said stands elsewhere. Those
    that lose no line, also blank and null texts, stay as they are.
    """
    dropped = judge_lines(docs.select("doc_id", "text")).where("not kept").groupBy("doc_id").agg(
        F.collect_set("line_no").alias("dropped"))
    given = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("given"))  # its columns may have any name
    joined = given.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")), "left")

    def without_dropped(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    rest = F.when(F.col("dropped").isNull(), F.col("given.text")).otherwise(
        with_value(F.split("given.text", "\n"), without_dropped))
    cut = joined.withColumn("rest", rest).where(
        F.col("dropped").isNull() | (F.trim(F.translate("rest", "\n", " ")) != ""))
    return cut.select(*(F.col("rest").alias("text") if c == "text" else F.col(f"given.`{c}`") for c in docs.columns))


def documents_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document: where the first line like it stands, and whether it is kept."""
    return judge_lines(documents_of(spark, folder))
