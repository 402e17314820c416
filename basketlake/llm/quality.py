"""Quality rules whose limits adapt to each language and source.

Basic statistics come from built-in functions over the whole text. For every measure a
mergeable quantile sketch is kept for each language and source; the merged sketches of
languages and of all documents steady the limits of small groups. A document is rejected when a
measure lies far outside the usual range of its group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.storage import settled

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Measures with the least width that their usual range is taken to have.
MEASURES = {
    "symbol_share": 0.01,
    "capital_share": 0.05,
    "exclamation_share": 0.01,
    "duplicate_line_share": 0.25,
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more in ``words``."""
    windows = F.slice(
        F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        ),
        F.lit(1),
        F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(found: Column) -> Column:
        ordered = F.array_sort(
            F.transform(found, lambda name, i: F.struct(name.alias("name"), i.alias("at")))
        )
        places = _bound(
            ordered,
            lambda all_: F.transform(
                F.filter(
                    all_,
                    lambda x, i: (F.get(all_, i - 1)["name"].eqNullSafe(x["name"]))
                    | (F.get(all_, i + 1)["name"].eqNullSafe(x["name"])),
                ),
                lambda x: x["at"],
            ),
        )
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(
            F.sort_array(places),
            start,
            lambda seen, at: F.struct(
                at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")
            ),
            lambda seen: seen["n"],
        )

    return _bound(
        windows,
        lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("bigint")
        ).otherwise(covered(found)),
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with counts of words, characters, symbols and repeats."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", "lang", "source", text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", SPACES), "")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("bigint")
        .alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        _count_of(F.col("text"), CAPITALS).alias("n_capitals"),
        _count_of(F.col("text"), "!").alias("n_exclamations"),
        F.size(lines).cast("bigint").alias("n_lines"),
    )


def _measures(rows: DataFrame) -> DataFrame:
    chars, lines = F.nullif("word_chars", F.lit(0)), F.nullif("n_lines", F.lit(0))
    return rows.withColumns(
        {
            "symbol_share": F.col("n_symbols") / chars,
            "capital_share": F.col("n_capitals") / chars,
            "exclamation_share": F.col("n_exclamations") / chars,
            "duplicate_line_share": F.col("n_dup_lines") / lines,
        }
    )


def adaptive_limits(rows: DataFrame, *, parent_weight: int = 20, reach: float = 3.0) -> DataFrame:
    """Upper limit of each measure for each ``lang`` and ``source``.

    The limit lies ``reach`` times the range between the first and third quartile above
    the third quartile. The limit of all documents counts in that of a language like
    ``parent_weight`` more documents, and the language's likewise in that of its sources,
    so that small groups follow the larger ones and limits change smoothly with size.
    """
    leaves = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    languages = leaves.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    everything = leaves.agg(*merged)
    leaf, language, whole = leaves.alias("leaf"), languages.alias("language"), everything.alias("whole")
    joined = leaf.join(language, F.col("leaf.lang").eqNullSafe(F.col("language.lang"))).join(
        F.broadcast(whole)
    )

    def limit(measure: str, least: float) -> Column:
        def own(level: str) -> Column:
            sketch = F.col(f"{level}.{measure}")
            filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
            low, high = (F.kll_sketch_get_quantile_double(filled, F.lit(q)) for q in (0.25, 0.75))
            return high + reach * F.greatest(high - low, F.lit(least))

        def blended(level: str, parent: Column) -> Column:
            n = F.col(f"{level}.n")
            return F.coalesce((n * own(level) + parent_weight * parent) / (n + parent_weight), parent)

        return blended("leaf", blended("language", own("whole"))).alias(f"{measure}_limit")

    return joined.select("leaf.lang", "leaf.source", *[limit(m, w) for m, w in MEASURES.items()])


def quality_report(documents: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``documents``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``. ``base_failed`` holds for texts with fewer than 50 words or with
    more than half of their words in repeated 3-word windows; ``kept`` is false for these
    and for documents outside the limits of their language and source.

    Only ``doc_id``, ``text``, ``lang`` and ``source`` are read. A missing text counts as
    empty and fails; a missing language or source forms a group of its own. Repeated rows
    come back repeated, and an empty table gives an empty result. Texts of any length are
    read whole. Sketches are random samples: the limits are fixed once per call, and those
    of another call can differ slightly.
    """
    rows = _measures(settled(text_statistics(documents)))
    limits = settled(adaptive_limits(rows)).alias("limits")
    joined = rows.alias("rows").join(
        limits,
        F.col("rows.lang").eqNullSafe(F.col("limits.lang"))
        & F.col("rows.source").eqNullSafe(F.col("limits.source")),
        "left",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for measure in MEASURES:
        usual = usual & F.coalesce(F.col(measure) <= F.col(f"{measure}_limit"), F.lit(True))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & usual).alias("kept"),
    )
