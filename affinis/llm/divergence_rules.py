"""Quality rules: repetition limits and divergence from the languages of the corpus.

Two histograms of every document are compared with those of each language: its
character classes, and its common words
with all words of symbols as one more bin.  Text that no language writes like
(markup, tables, symbol noise, word lists) lies far from all of them in
Jensen-Shannon distance.  Short texts have rough histograms, so the distances
count only from a minimum length on.  Everything runs as column expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of at least this share of a language's words are its common words; so there are at most 250.
COMMON_SHARE = 0.004
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Distances (0 to 1) above which a text is rejected, and the words from which on they count.
WORD_DISTANCE, CLASS_DISTANCE, DISTANCE_MIN_WORDS = 0.40, 0.29, 50

#: Character classes in the order in which they are taken out of a text; the rest is the last class.
CLASSES = ("a-zß-öø-ÿ", "A-ZÀ-ÖØ-Þ", "0-9", r" \t-\r", ".,;:!?'\"()\\-", "#*$%&|<>")
SPACES, SYMBOLS = 3, 5
_REFERENCES = ("array<struct<lang:string,words:map<string,double>,symbols:double,other:double,classes:array<double>>>")


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once a row instead of at every use."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _class_counts(text: Column) -> Column:
    """Characters of each class, the last being all others."""
    def take(rest: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(rest))
        return _let(F.regexp_replace(rest, f"[{classes[0]}]+", ""), lambda less: F.concat(
            F.array(F.length(rest) - F.length(less)), take(less, classes[1:])))
    return take(text, CLASSES)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def covered(at: Column) -> Column:
        each = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), p + 3) - p))
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x)

    def again(hashes: Column) -> Column:
        # Sorted longs whose high bits are a window's hash and whose low bits its place.
        def repeated(packed: Column, place: Column) -> Column:
            hash_of = lambda k: F.call_function("shiftright", F.get(packed, k), place)
            same = F.filter(packed, lambda x, k: F.coalesce(hash_of(k) == hash_of(k - 1), F.lit(False))
                            | F.coalesce(hash_of(k) == hash_of(k + 1), F.lit(False)))
            low = F.call_function("shiftleft", F.lit(1).cast("long"), place) - 1
            return _let(F.sort_array(F.transform(same, lambda x: x.bitwiseAND(low))), covered)

        def pack(place: Column) -> Column:
            packed = F.transform(hashes, lambda h, k: F.call_function("shiftleft", h, place).bitwiseOR(k.cast("long")))
            return _let(F.sort_array(packed), lambda p: repeated(p, place))
        return _let(F.ceil(F.log2(F.size(hashes) + 1)).cast("int"), pack)

    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), again(hashes))
                .otherwise(F.lit(0)))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _common_counts(words: Column, vocabulary: list[str]) -> Column:
    """How often each word of the vocabulary that occurs does so: an array of (word, n)."""
    def runs(found: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(found)), lambda i: (i == F.size(found))
                          | (i == 0) | (F.get(found, i) != F.get(found, i - 1)))
        return _let(starts, lambda s: F.transform(F.slice(s, 1, F.size(s) - 1), lambda i, k: F.struct(
            F.get(found, i).alias("word"), (F.get(s, k + 1) - i).alias("n"))))
    found = F.filter(words, lambda w: w.isin(vocabulary))
    return _let(F.sort_array(found), runs)


def _symbol_words(words: Column) -> Column:
    """Words without a letter or digit."""
    return F.size(F.filter(words, lambda w: ~w.rlike(r"[\p{L}\p{N}]")))


def _common(p: Column, q: Column) -> Column:
    """What a bin adds to the divergence less ln 2, times two; nothing where either share is 0."""
    return F.when((p > 0) & (q > 0), p * F.ln(p / (p + q)) + q * F.ln(q / (p + q))).otherwise(F.lit(0.0))


def _distance(total: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), 1 + total / (2 * math.log(2))))


def _word_distance(entries: Column, n_symbols: Column, n_words: Column, reference: Column) -> Column:
    def add(acc, entry):
        p, q = entry["n"] / n_words, F.coalesce(F.element_at(reference["words"], entry["word"]), F.lit(0.0))
        return F.struct((acc["total"] + _common(p, q)).alias("total"),
                        (acc["share"] + F.when(q > 0, p).otherwise(F.lit(0.0))).alias("share"))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("share"))
    return F.aggregate(entries, start, add, lambda acc: _distance(
        acc["total"] + _common(n_symbols / n_words, reference["symbols"])
        + _common(1 - acc["share"] - n_symbols / n_words, reference["other"])))


def _class_distance(counts: Column, reference: Column) -> Column:
    size = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    parts = F.zip_with(counts, reference["classes"], lambda n, q: _common(n / size, q))
    return _distance(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[dict]:
    """Histograms of every language over all labelled documents: common words and character classes.

    A first pass keeps a frequency sketch per language, which holds every word
    of at least ``COMMON_SHARE`` and never counts one too low; a second counts these exactly.
    One small record per language reaches the driver.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    labelled = docs.where(F.col(f"`{lang_col}`").isNotNull()).select(
        F.col(f"`{lang_col}`").alias("lang"), text.alias("text"))
    words = labelled.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    likely = words.groupBy("lang").agg(F.count(F.lit(1)).alias("n"),
                                       F.expr("approx_top_k(word, 1000, 16384)").alias("top"))
    vocabulary = sorted({item["item"] for row in likely.collect() for item in row["top"]
                         if item["count"] >= COMMON_SHARE * row["n"] and any(c.isalpha() for c in item["item"])})
    def totals(words: Column) -> Column:
        classes = F.transform(_class_counts(F.col("text")), lambda n, i: F.struct(
            F.concat(F.lit("class "), i.cast("string")).alias("word"), n.alias("n")))
        return F.concat(classes, F.array(F.struct(F.lit("all words").alias("word"), F.size(words).alias("n")),
                                         F.struct(F.lit("symbol words").alias("word"), _symbol_words(words).alias("n"))),
                        _common_counts(words, vocabulary))

    # Names with a space cannot clash with words.
    counts = (labelled.select("lang", F.inline(_let(_words(F.col("text")), totals)))
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).collect())
    by_lang: dict[str, dict[str, int]] = {}
    for row in counts:
        by_lang.setdefault(row["lang"], {})[row["word"]] = row["n"]
    references = []
    for lang, found in sorted(by_lang.items()):
        classes = [found.pop(f"class {i}") for i in range(len(CLASSES) + 1)]
        total, symbols = found.pop("all words"), found.pop("symbol words")
        common = {w: n / total for w, n in sorted(found.items()) if n >= COMMON_SHARE * total}
        if sum(classes):
            references.append({"lang": lang, "words": common, "symbols": symbols / max(1, total),
                               "other": max(0.0, 1 - sum(common.values()) - symbols / max(1, total)),
                               "classes": [n / sum(classes) for n in classes]})
    return references


def judge(docs: DataFrame, references: list[dict], text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quality``: the counts, both distances, base_failed and kept.

    Null texts count as empty and fail the length rule.  The distances are
    those to the nearest language, and null where there is no reference or the
    text has fewer than ``DISTANCE_MIN_WORDS`` words; then they reject nothing.
    A language may have no common words, as is usual without spaces between words; the
    word distance is null too for texts whose characters are like those of such a language.
    """
    vocabulary = sorted({w for r in references for w in r["words"]}) or [""]
    known = F.from_json(F.lit(json.dumps(references)), _REFERENCES)
    nearest = lambda distance: F.array_min(F.transform(known, distance))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def measure(words: Column, classes: Column) -> Column:
        n = F.size(words)
        long_enough = n >= DISTANCE_MIN_WORDS
        return F.struct(
            n.cast("long").alias("n_words"),
            (F.length(text) - classes[SPACES]).cast("long").alias("word_chars"),
            classes[SYMBOLS].cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.when(long_enough & ~F.exists(known, lambda r: (F.size(r["words"]) == 0) & (
                _class_distance(classes, r) <= CLASS_DISTANCE)), _let(F.struct(
                    _common_counts(words, vocabulary).alias("common"), _symbol_words(words).alias("symbols")), lambda e: nearest(
                        lambda r: F.when(F.size(r["words"]) > 0, _word_distance(e["common"], e["symbols"], n, r))))).alias("word_distance"),
            F.when(long_enough, nearest(lambda r: _class_distance(classes, r))).alias("class_distance"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        far = (F.coalesce(m["word_distance"] > WORD_DISTANCE, F.lit(False))
               | F.coalesce(m["class_distance"] > CLASS_DISTANCE, F.lit(False)))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "word_distance", "class_distance")
        return F.struct(*[m[c].alias(c) for c in names], failed.alias("base_failed"),
                        (~failed & ~far).alias("kept"))

    return docs.withColumn("quality", _let(
        _let(_words(text), lambda w: _let(_class_counts(text), lambda c: measure(w, c))), verdict))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, the counts and distances, base_failed and kept."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return judge(rows, language_references(docs, text_col, lang_col)).select("doc_id", "quality.*")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text"))
    judged = judge(rows, language_references(docs, text_col, lang_col))
    return judged.where("quality.kept").select("row.*")
