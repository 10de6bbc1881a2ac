"""Language identification of documents that may mix languages.

A document is taken as words drawn from several languages.  The likelihood of
each word under each language comes from its character trigrams; expectation
maximisation then estimates the proportions in which the languages make up the
document.  A further language is admitted only if it raises the likelihood by
more than its penalty, so that chance resemblance doesn't add one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled documents per language that training reads at most, in expectation.
TRAINING_DOCUMENTS = 5000
BUCKETS = 1 << 15
ROUNDS = 12
_GROUP_CHARS = 1 << 20
_LETTERS: np.ndarray | None = None


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of every trigram bucket (rows) under every language (columns)."""
    languages: tuple[str, ...]
    table: np.ndarray


def _letters() -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _LETTERS


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter with its two neighbours, where words start, and each word's text.

    Anything but a letter separates words.  Returned are the buckets, the
    position of each word's first bucket, and the index of each word's text.
    """
    joined = " ".join(t.lower() for t in texts)
    codes = np.frombuffer((" " + joined + " ").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
    buckets = (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)
    starts = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    return buckets, starts, np.searchsorted(ends, at[starts] - 1, side="right")


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


def _mixture(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and its log-likelihood under them."""
    sizes = np.diff(np.append(starts, len(likelihood)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weighted = likelihood * np.repeat(share, sizes, axis=0)
        weighted /= np.maximum(weighted.sum(axis=1, keepdims=True), 1e-300)
        share = _sums(weighted, starts) / sizes[:, None]
    total = np.maximum((likelihood * np.repeat(share, sizes, axis=0)).sum(axis=1), 1e-300)
    return share, _sums(np.log(total), starts)


def proportions(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Share of each language in each text; a row of zeros for a text without letters."""
    result = np.zeros((len(texts), len(model.languages)))
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars < _GROUP_CHARS):
            chars += len(texts[last] or "")
            last += 1
        _fill(result[first:last], [t or "" for t in texts[first:last]], model)
        first = last
    return result


def _fill(result: np.ndarray, texts: list[str], model: LanguageModel) -> None:
    buckets, word_starts, text_of = trigrams(texts)
    if not len(word_starts) or not model.languages:
        return
    words = _sums(model.table[buckets], word_starts).astype(np.float64)
    top = words.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(words - top, -60))
    found, starts = np.unique(text_of, return_index=True)
    sizes = np.diff(np.append(starts, len(words)))
    alone = _sums(np.log(likelihood), starts)
    penalty = 0.5 * np.log(sizes + 1) + math.log(max(2, len(model.languages)))
    best = alone.argmax(axis=1)
    share = np.eye(len(model.languages))[best]
    score = alone.max(axis=1)
    every, limit = _mixture(likelihood, starts, np.ones_like(share))
    # No set of languages does better than all together, so most texts need no search.
    open_ = np.flatnonzero(limit - score > penalty)
    if len(open_):
        rows = np.concatenate([np.arange(starts[k], starts[k] + sizes[k]) for k in open_])
        part, part_starts = likelihood[rows], np.concatenate(([0], np.cumsum(sizes[open_])[:-1]))
        rank = (-every[open_]).argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")
        for size in range(2, len(model.languages) + 1):
            mixed, value = _mixture(part, part_starts, (rank < size).astype(float))
            value = value - (size - 1) * penalty[open_]
            better = value > score[open_]
            score[open_[better]], share[open_[better]] = value[better], mixed[better]
    result[found] = share


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the trigrams of every language from rows with a text and a language.

    Of a language with more than ``documents`` rows about that many are read,
    chosen by a hash of the text.  No rows give a model without languages.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    languages = tuple(sorted(sizes))
    one_in = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(max(1, sizes[lang] // documents)))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.element_at(one_in, F.col("lang"))) == 0)

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, np.zeros(BUCKETS, np.int64))
                found[lang] += np.bincount(trigrams([text])[0], minlength=BUCKETS)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": counts[at]})

    counted = chosen.mapInArrow(count, "lang string, bucket bigint, n bigint")
    table = np.full((BUCKETS, len(languages)), 0.5)
    for lang, buckets, counts in (counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang")
                                  .agg(F.collect_list("bucket"), F.collect_list("n")).collect()):
        table[buckets, languages.index(lang)] += counts
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def language_column(text, model: LanguageModel):
    """A column (lang, score, shares): the main language, its share, and all shares above zero.

    Texts that are null or without a letter get ``und`` and score 0, as does
    every text under a model without languages.  Of equal shares the language
    that sorts first is the main one.
    """
    @F.arrow_udf("lang string, score double, shares map<string,double>")
    def identify(texts: pa.Array) -> pa.Array:
        shares = proportions(texts.to_pylist(), model)
        names = np.array([*model.languages, UNKNOWN])
        known = shares.any(axis=1) if len(model.languages) else np.zeros(len(shares), bool)
        main = np.where(known, shares.argmax(axis=1) if len(model.languages) else 0, len(names) - 1)
        score = np.where(known, shares.max(axis=1, initial=0.0), 0.0)
        row, lang = np.nonzero(shares)
        offsets = np.concatenate(([0], np.cumsum(np.count_nonzero(shares, axis=1))))
        return pa.StructArray.from_arrays(
            [pa.array(names[main].tolist(), pa.string()), pa.array(np.clip(score, 0, 1)),
             pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names[lang].tolist(), pa.string()),
                                     pa.array(shares[row, lang]))], ["lang", "score", "shares"])
    return identify(text)


def held_out(id_col):
    """Whether a document is kept from training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """Learn from the labelled documents that aren't held out, and identify every document.

    One row per row of ``docs``: doc_id, held_out, lang_pred, score and shares.
    Rows without an id are never held out.
    """
    key, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    model = fit(docs.where(~held_out(key)), text_col, lang_col)
    found = docs.select(key.alias("doc_id"), held_out(key).alias("held_out"), language_column(text, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    least_share: float = 1 / 3) -> DataFrame:
    """The rows of ``docs`` of which one language makes up at least ``least_share``.

    Without a labelled document to learn from nothing can be told, and all rows stay.
    """
    model = fit(docs.where(~held_out(F.col(f"`{id_col}`"))), text_col, lang_col)
    if not model.languages:
        return docs
    found = language_column(F.col(f"`{text_col}`"), model)
    return docs.where(found["score"] >= least_share)
