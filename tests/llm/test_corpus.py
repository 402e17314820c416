"""Corpus operators on small made-up texts, compared with plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlake.llm import (
    components,
    decontamination,
    jobs,
    language_model,
    lines,
    mixing,
    quality,
    repeats,
    similarity,
    token_counts,
    token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The extra columns have names that operators use for their own columns.
SCHEMA = "doc_id bigint, text string, lang string, source string, name string, uses int, words string"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages and odd texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeinorstlé", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    base = [prose(rng.choice([8, 60, 150])) + "\n" + prose(12) for _ in range(40)]
    passage, out = prose(30), list(base)
    for text in base[:12]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        out += [text, " ".join(words), prose(20) + "\n" + passage + " " + prose(10)]
    odd = [None, "", " \n\t ", "one", "one", "Two WORDS", "a  b\n  c ", "x<|endoftext|>y", "é" * 60, "% " * 80]
    return [*out, *odd, prose(30_000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "n", 1, "w") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(texts, width):
    low = {c: c + 32 for c in range(65, 91)}
    out = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(low))
        grams = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
        out[i] = set(grams or ([tuple(words)] if words else []))
    return out


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("tile_rows", [4096, 3])
def test_similar_documents(documents, nothing, texts, words, percent, tile_rows, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", tile_rows)
    sets = _sets(texts, words)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = similarity.similar_documents(documents, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), root(i)) for i, s in sets.items()
    }
    assert similarity.similar_documents(nothing).collect() == []


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 80), (80, 80)], "a int, b int")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 80: 80, 90: 80}


def test_quality_statistics(documents, nothing, texts):
    rows = {r.doc_id: r for r in quality.quality_report(documents).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text or "")
        counts = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {
            k + d
            for k, gram in enumerate(zip(words, words[1:], words[2:], strict=False))
            if counts[gram] > 1
            for d in range(3)
        }
        filled = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = rows[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(filled) - len(set(filled))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.quality_report(nothing).collect() == []


def test_quality_limits_follow_each_source(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}" + "#" * (i % 3 == 0) for i in range(80))
    rows = [(i, plain, "en", "plain") for i in range(250)] + [(999, marked, "en", "plain")]
    rows += [(1000 + i, marked, "en", "marked") for i in range(250)]
    found = quality.quality_report(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    assert [r.doc_id for r in found.where("not kept").collect()] == [999]


def test_repeated_strings(documents, nothing, texts):
    earlier: set[bytes] = set()
    rows = {r.doc_id: r for r in repeats.without_repeats(documents).collect()}
    assert rows.keys() == texts.keys()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in earlier:
                gone[k : k + 50] = b"\1" * 50
        earlier.update(strings)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        row = rows[i]
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(data), sum(gone), kept)
        assert row.n_spans == len(re.findall(rb"\x01+", bytes(gone)))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.without_repeats(nothing).collect() == []


def test_tokens_match_the_library(spark, documents, nothing, texts, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counts = {r.doc_id: r for r in token_counts.token_counts(documents).collect()}
    assert {i: r.n_tokens for i, r in counts.items()} == {i: len(x) for i, x in ids.items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counts.values())
    twice = token_counts.token_counts(documents.unionByName(documents)).groupBy("doc_id", "n_tokens").count()
    assert {(r.doc_id, r.n_tokens, r[2]) for r in twice.collect()} == {(i, len(x), 2) for i, x in ids.items()}
    assert token_counts.token_counts(nothing).collect() == []

    token_files.write_tokens(documents, str(tmp_path / "ids"))
    start = 0
    for row in token_files.token_report(spark, str(tmp_path / "ids")).orderBy("start").collect():
        own = np.array([*ids[row.doc_id], token_files.END_ID], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert start == sum(map(len, ids.values())) + len(ids)
    token_files.write_tokens(nothing, str(tmp_path / "none"))
    assert token_files.token_report(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
def test_shards_round_trip(count):
    ids = np.random.default_rng(count).integers(0, 50_000, count).astype(np.uint32)
    ids[::9] = 2**32 - 1
    back, lengths = token_files.unpack_shard(token_files.pack_shard(ids, np.array([count])))
    assert back.tolist() == ids.tolist() and lengths.tolist() == [count]


def test_benchmark_overlaps(spark, nothing):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi"
    changed = item.replace("delta", "x").replace("kappa", "y")
    rows = [
        (1, f"start of text {item} end"),
        (2, f"other words {changed.upper()}"),
        (3, item.replace("gamma", "x").replace("zeta", "y").replace("iota", "z").replace("mu", "v")),
        (4, "short but whole item of words here"),
        (5, "short but changed item of words here"),
        (6, None),
        (7, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame(
        [(10, item), (11, "short but whole item"), (12, "but whole item of words"), (13, None)],
        "item_id int, text string",
    )
    for block_words in (1, 1000):
        found = decontamination.benchmark_overlaps(documents, benchmark, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id, r.doc_word, r.n_words, r.n_equal) for r in found) == [
            (1, 10, 3, 16, 16),
            (2, 10, 2, 16, 14),
            (4, 12, 1, 5, 5),
        ]
    assert decontamination.benchmark_overlaps(nothing, benchmark).collect() == []
    assert decontamination.benchmark_overlaps(documents, benchmark.limit(0)).collect() == []


def test_shortest_items_match_whole_lines(spark):
    documents = spark.createDataFrame(
        [
            (1, "Intro\n\n  Forty  two \nend"),
            (2, "the answer is forty two\nforty two times"),
            (3, "forty two"),
            (4, "forty\ntwo"),
            (5, "so\nForty"),
            (6, None),
            (7, "\n"),
        ],
        "doc_id int, text string",
    )
    benchmark = spark.createDataFrame([(1, "forty two"), (2, "forty"), (3, " ")], "item_id int, text string")
    found = decontamination.benchmark_overlaps(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_word, r.n_words) for r in found) == [
        (1, 1, 1, 2),
        (3, 1, 0, 2),
        (4, 2, 0, 1),
        (5, 2, 1, 1),
    ]


def test_limits_change_smoothly_with_the_size_of_a_source(spark):
    """A source of one more document moves its limit by little, at any size."""

    def limit(n: int) -> float:
        share = F.when(F.col("id") < n, 0.5).otherwise(0.0)
        rows = spark.range(n + 1000).select(
            F.lit("en").alias("lang"),
            F.when(F.col("id") < n, "small").otherwise("large").alias("source"),
            *[share.alias(m) for m in quality.MEASURES],
        )
        return quality.adaptive_limits(rows).where("source = 'small'").first().symbol_share_limit

    limits = [limit(n) for n in (1, 199, 200, 201, 900)]
    assert limits == sorted(limits) and limits[0] < 0.06 and limits[-1] > 0.4
    assert limits[3] - limits[1] < 0.01


def test_separate_passages_are_not_joined():
    equal = np.array([1] * 13 + [0] * 74 + [1] * 14 + [0] * 5)
    assert decontamination.overlap(equal, 13, 2) == (85, 103)
    assert decontamination.overlap(equal[:13], 13, 2) == (0, 13)
    assert decontamination.overlap(equal[13:80], 13, 2) is None


def test_benchmark_overlaps_match_comparing_every_window(spark):
    rng = random.Random(21)
    vocabulary = [f"w{k}" for k in range(60)]
    items = {i: rng.choices(vocabulary, k=rng.randrange(13, 40)) for i in range(12)}
    texts = {}
    for doc in range(80):
        words = rng.choices(vocabulary, k=rng.randrange(0, 80))
        item = items[rng.randrange(12)]
        at = rng.randrange(len(item))
        passage = item[at : at + rng.randrange(5, 30)]
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = "changed"
        texts[doc] = words[:40] + passage + words[40:]

    def near(a, b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 2

    expected = {
        (d, i)
        for d, text in texts.items()
        for i, item in items.items()
        if any(near(text[a : a + 13], item[b : b + 13]) for a in range(len(text) - 12) for b in range(len(item) - 12))
    }
    tables = [
        spark.createDataFrame([(k, " ".join(v), "extra") for k, v in rows.items()], f"{name} int, text string, n_words string")
        for name, rows in (("doc_id", texts), ("item_id", items))
    ]
    found = decontamination.benchmark_overlaps(*tables).collect()
    assert expected and sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)


def test_equal_keys_alone_remove_no_line(documents, texts, monkeypatch):
    """With keys that often collide, every removed line still has a near or equal original."""
    variants = lines._variants

    def weak(words):
        return F.transform(
            variants(words), lambda v: F.struct(v["kind"].alias("kind"), F.pmod(v["key"], F.lit(5)).alias("key"))
        )

    monkeypatch.setattr(lines, "_variants", weak)

    def words(doc, line):
        return tuple(WORD.findall(texts[doc].split("\n")[line]))

    found = [(words(*r[:2]), words(*r[2:])) for r in lines.repeated_lines(documents).collect()]
    assert found and all(a == b or _near(a, b) for a, b in found)


def test_repeated_lines(documents, nothing, texts):
    seen: list[tuple[tuple[int, int], tuple[str, ...]]] = []
    expected = {}
    for i, text in sorted(texts.items()):
        for n, line in enumerate((text or "").split("\n")):
            words = tuple(WORD.findall(line))
            if not words:
                continue
            first = next((at for at, other in seen if words == other or _near(words, other)), None)
            if first:
                expected[i, n] = first
            seen.append(((i, n), words))
    found = lines.repeated_lines(documents)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == expected
    kept = {r.doc_id: r.text for r in lines.without_lines(documents, found).collect()}
    for i, text in texts.items():
        rest = [x for n, x in enumerate(text.split("\n")) if (i, n) not in expected] if text else None
        assert kept[i] == ("\n".join(rest) if text else text)
    assert lines.repeated_lines(nothing).collect() == []


def _near(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    return min(len(a), len(b)) >= 5 and _one_edit(a, b)


def _one_edit(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a[same + 1 :] == b[same + (len(a) == len(b)) :]


def test_mixture_shares(spark, nothing):
    rows = [(i, "abcd" * 100, "en", "big") for i in range(900)]
    rows += [(2000 + i, "abcd" * 100, "en", "small") for i in range(50)]
    rows += [(3000 + i, "abcd" * 100, None, "other") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    levels = {"language": F.col("lang"), "origin": F.col("source")}
    mixed = mixing.mixed_documents(documents, levels, weights={"language": {"en": 3, "": 1}}, max_epochs=2)
    used = {r.origin: r.n for r in mixed.groupBy("origin").agg(F.sum("uses").alias("n")).collect()}
    # 1,000 documents' worth: 250 for the unnamed language, which can give 100; of the other
    # 900, half would go to the small source, which can give 100.
    assert used == {"other": 100, "small": 100, "big": 800}
    assert {r.uses for r in mixed.where("origin = 'big'").collect()} == {0, 1}
    assert mixing.mixed_documents(nothing, levels).collect() == []


def test_unlisted_languages_share_one_weight(spark):
    rows = [(i, "abcd" * 100, "en" if i % 2 else f"x{i % 120}", "web") for i in range(2400)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    mixed = mixing.mixed_documents(
        documents, jobs.source_tree(), weights=jobs.source_weights(), budget_share=0.5
    )
    used = {r.language: r.n for r in mixed.groupBy("language").agg(F.sum("uses").alias("n")).collect()}
    others = [n for language, n in used.items() if language != "en"]
    assert len(others) == 60 and max(others) - min(others) <= 1
    assert used["en"] == pytest.approx(1200 * 0.55 / 0.6, abs=2)


def test_production_mixture_uses_every_language(spark):
    languages = ["en", "de", "fr", "es", "it", None]
    rows = [(i, "abcd" * 100, languages[i % 6], "web") for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    mixed = mixing.mixed_documents(documents, jobs.source_tree(), weights=jobs.source_weights())
    used = {r.language: r.n for r in mixed.groupBy("language").agg(F.sum("uses").alias("n")).collect()}
    assert len(used) == 6
    assert min(used.values()) > 0


def test_likelihoods(spark, nothing):
    rng = random.Random(1)
    follow = {w: rng.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}

    def chain(n: int) -> str:
        words = ["a"]
        for _ in range(n):
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, chain(200)) for i in range(300)]
    shuffled = [(1000 + i, " ".join(rng.sample(t.split(), 201))) for i, t in rows[:20]]
    odd_rows = [*shuffled, (5000, None), (5001, " ")]
    documents = spark.createDataFrame([*rows, *odd_rows], "doc_id int, text string").coalesce(1)
    found = {r.doc_id: r for r in language_model.likelihoods(documents, batch=256).collect()}
    assert (found[5000].n_words, found[5000].log_likelihood, found[5001].mean_log_likelihood) == (0, 0.0, None)
    usual = np.mean([found[i].mean_log_likelihood for i, _ in rows])
    odd = np.mean([found[i].mean_log_likelihood for i, _ in shuffled])
    assert usual > odd + 0.3
    assert language_model.likelihoods(nothing).collect() == []


def test_a_training_step_adds_up_the_slopes_of_equal_rows():
    rng = np.random.default_rng(5)
    slopes, factors = rng.normal(size=(2, 40, language_model.SIZE)).astype(np.float32)
    rows = rng.integers(0, 9, (40, 3)).astype(np.uint16)
    for places, factor in ((rows[:, 0], None), (rows.ravel(), factors[:, :3].ravel())):
        weights, seen = np.zeros((2, 10, language_model.SIZE), dtype=np.float32)
        language_model.WindowModel._step_rows(weights, seen + 1, places, slopes, factor)
        total = np.zeros((10, language_model.SIZE))
        np.add.at(total, places, slopes if factor is None else np.repeat(slopes, 3, axis=0) * factor[:, None])
        assert np.allclose(weights, -language_model.RATE * total / np.sqrt(1 + total**2), atol=1e-6)


def test_likelihoods_know_words_beyond_the_most_frequent(spark):
    rng = random.Random(2)
    made_up = ["".join(rng.choices("aeinorstl", k=7)) + "x" for _ in range(3000)]
    rows = [(i, " ".join(rng.sample(made_up, 100))) for i in range(600)]
    # Made-up corruption: each word becomes random letters of the same length.
    garbled = [(1000 + i, re.sub("[a-z]", lambda _: rng.choice("aeinorstl"), t)) for i, t in rows[:20]]
    documents = spark.createDataFrame([*rows, *garbled], "doc_id int, text string").coalesce(2)
    found = {r.doc_id: r.mean_log_likelihood for r in language_model.likelihoods(documents).collect()}
    assert min(found[i] for i, _ in rows[:20]) > max(found[i] for i, _ in garbled) + 0.5


def test_word_probabilities_add_up_to_one():
    size = language_model.OWN + 3 * language_model.SLOTS + 7
    hashes = np.random.default_rng(5).integers(1, 1 << 62, size).astype(np.uint64)
    vocabulary = language_model.Vocabulary(hashes, np.arange(size, 0, -1) + 4, {})
    numbers, leaves = vocabulary.numbers(hashes, np.full(size, 3))
    lengths = np.arange(language_model.LENGTHS)
    numbers, leaves = np.append(numbers, lengths), np.append(leaves, np.full(len(lengths), -1))
    around = np.full((len(language_model.CONTEXT), len(numbers)), 5)
    logs = language_model.WindowModel(vocabulary).run(numbers, leaves, around)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)
