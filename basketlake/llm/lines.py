"""Remove lines that repeat an earlier line, also with one word changed.

Two lines are near when they are equal, or when one word was replaced, added or removed and
four fifths of the longer line's words stay, as in any line of five words or more.
Every line stands for the variants that arise by deleting one word; near lines have an
equal variant. Keys also hold the place of the deleted word, and a line that lacks a word
is matched as a whole with the variants of the longer one, so no pair needs to be listed:
the earliest line of each key is enough. The words of both lines then confirm the match.

Near lines agree in their first or in their last half. Variants are made only for lines
that share such a half with another line, and only once for all copies of a line. To read the
words of these lines, the texts are scanned again through a bit filter of fixed size,
which lets all of them and few others pass, so whole texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.storage import settled

#: Fewest words of a line in which one changed word leaves four fifths.
MIN_WORDS = 5
#: The bit filter has this many words of 64 bits at most.
FILTER_WORDS_LOG2 = 20
NAME = ["name", "name_b"]
#: Kinds of variants: the line itself, without one word, and that with the word's place.
WHOLE, SHORTER, REPLACED = range(3)
SPACES = r"[\x20\x09-\x0D]+"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, SPACES), "")


def _names(words: Column) -> list[Column]:
    """Two hashes that together stand for the words of a line."""
    return [F.xxhash64(words, F.size(words)).alias("name"), F.xxhash64(F.lit(1), words).alias("name_b")]


def _lines(texts: DataFrame) -> DataFrame:
    """Lines that have a word: ``place`` (doc_id, line number), their name and ``halves``.

    Lines too short to match with a changed word have no halves.
    """
    return (
        texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(F.struct("doc_id", "line_no").alias("place"), _words(F.col("line")).alias("words"))
        .where(F.size("words") > 0)
        .select(
            "place",
            *_names(F.col("words")),
            F.when(F.size("words") >= MIN_WORDS, _halves(F.col("words"))).alias("halves"),
        )
    )


def _with_bit(places: DataFrame) -> DataFrame:
    """Add the ``slot`` and ``bit`` of the filter that stand for each place."""
    place = F.xxhash64("place.doc_id", "place.line_no")
    return places.withColumns(
        {
            "slot": F.shiftrightunsigned(place, 64 - FILTER_WORDS_LOG2),
            "bit": place.bitwiseAND(F.lit(63)).cast("int"),
        }
    )


def _candidate_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates with their ``words``, read from the texts again."""
    bits = (
        _with_bit(candidates.select("place"))
        .groupBy("slot")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    maybe = (
        _with_bit(lines.select(F.struct("doc_id", "line_no").alias("place"), "line"))
        .join(F.broadcast(bits), "slot")
        .where(F.expr("shiftright(bits, bit) & 1L = 1L"))
        .select("place", _words(F.col("line")).alias("words"))
    )
    return maybe.select("place", "words", *_names(F.col("words"))).join(candidates, ["place", *NAME])


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by one that was replaced, added or removed."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def rest(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.size(words) + 1)

    return (
        (differs > 0)
        & F.when(F.size(a) == F.size(b), rest(a, differs + 1) == rest(b, differs + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, differs + 1) == rest(b, differs))
        .when(F.size(a) + 1 == F.size(b), rest(a, differs) == rest(b, differs + 1))
        .otherwise(False)
    )


def _halves(words: Column) -> Column:
    """Keys of the first and last half, for partners as long or longer and for shorter ones."""
    size = F.size(words)

    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [
            F.xxhash64(F.lit("first"), shorter, F.slice(words, F.lit(1), half)),
            F.xxhash64(F.lit("last"), shorter, F.slice(words, size - half + 1, half)),
        ]

    return F.array(*keys(size), *keys(size - 1))


def _variants(words: Column) -> Column:
    """Keys of a line: itself, and each one-word deletion with and without its place."""
    deleted = F.transform(
        F.sequence(F.lit(1), F.size(words)),
        lambda i: F.struct(
            i.alias("at"),
            F.xxhash64(
                F.concat(F.slice(words, F.lit(1), i - 1), F.slice(words, i + 1, F.size(words)))
            ).alias("rest"),
        ),
    )

    def entry(kind: int, key: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

    return F.concat(
        F.array(entry(WHOLE, F.xxhash64(words))),
        F.flatten(
            F.transform(
                deleted,
                lambda d: F.array(
                    entry(SHORTER, d["rest"]), entry(REPLACED, F.xxhash64(d["rest"], d["at"]))
                ),
            )
        ),
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to remove: ``doc_id, line_no, first_doc_id, first_line_no``.

    A line goes if an earlier one, by doc_id and line number (from 0), is equal or differs
    in one word; the earliest such line is named. Lines are compared by their words, so
    white space does not count. Lines with fewer than 5 words go only if an earlier one is
    equal, and lines without words stay.

    Only ``doc_id`` and ``text`` are read. Missing texts have no lines, and rows without a
    doc_id are left out. In rows that repeat a doc_id, lines with equal numbers and words
    count as one. An empty table gives an empty result.
    """
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    lines = settled(_lines(texts))
    distinct = lines.groupBy(*NAME).agg(
        F.min("place").alias("place"), F.first("halves").alias("halves")
    )
    together = Window.partitionBy("half")
    candidates = settled(
        distinct.select(*NAME, "place", F.explode("halves").alias("half"))
        .withColumn("members", F.count(F.lit(1)).over(together))
        .where("members > 1")
        .select(*NAME, "place")
        .distinct()
    )
    written = settled(_candidate_words(texts, candidates).distinct())
    keyed = written.select("place", F.explode(_variants(F.col("words"))).alias("variant")).select(
        "place", "variant.kind", "variant.key"
    )
    same_key = Window.partitionBy("key")

    def earliest(kind: int) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("place"))).over(same_key)

    near = (
        keyed.withColumn(
            "first",
            F.when(F.col("kind") == WHOLE, earliest(SHORTER))
            .when(F.col("kind") == SHORTER, earliest(WHOLE))
            .otherwise(earliest(REPLACED)),
        )
        .where("first < place")
        .groupBy("place")
        .agg(F.min("first").alias("first"))
    )
    earlier = written.select(F.col("place").alias("first"), F.col("words").alias("first_words"))
    near = (
        near.join(written, "place")
        .join(earlier, "first")
        .where(_one_word_apart(F.col("words"), F.col("first_words")))
        .select(*NAME, "first")
    )
    firsts = lines.groupBy(*NAME).agg(F.min("place").alias("place"))
    origins = firsts.join(near, NAME, "left")
    origins = origins.select(*NAME, F.coalesce("first", "place").alias("first"))
    return (
        lines.select(*NAME, "place")
        .join(origins, NAME)
        .where("first < place")
        .select(
            "place.doc_id",
            "place.line_no",
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.line_no").alias("first_line_no"),
        )
        .distinct()
    )


def without_lines(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """``documents`` with the lines in ``repeats`` cut from ``text``; other columns stay."""
    cut = repeats.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_cut"))
    text = F.array_join(
        F.filter(
            F.split("text", "\n"), lambda line, i: ~F.coalesce(F.array_contains("_cut", i), F.lit(False))
        ),
        "\n",
    )
    joined = documents.join(cut, documents["doc_id"] == cut["_doc"], "left")
    return joined.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(text)).drop(
        "_doc", "_cut"
    )
