"""Byte-level BPE that encodes passages shared across documents once.

Texts are cut where a rolling hash of the last bytes says so, hence at the same
places in every document that holds a passage.  Chunks found in several
documents are encoded once, ahead of the rest, and shipped to all tasks; this
dictionary has a size limit and takes the chunks that save most.  Every other
chunk is encoded where it lies.  As tokens may reach over a cut, both sides of
each cut are encoded again together, over a growing window, until the result
agrees with the tokens outside the window; the ids are those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A cut follows about every 1,024th place between words; chunks are cut at the latest here.
MASK, MOST_BYTES = 0x7F, 1 << 16
WINDOW = 16
#: Bytes of chunk text that the shared dictionary holds at most.
DICTIONARY_BYTES, SHORTEST_SHARED = 8 << 20, 64
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def _byte_of_symbol() -> dict[str, int]:
    """The printable symbol by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding of a byte-level tokenizer, given as JSON, whose ids follow its merge order."""
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cuts(raw: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``raw``."""
    if len(raw) <= WINDOW + 1:
        return [len(raw)] if raw else []
    data = np.frombuffer(raw, np.uint8)
    places = np.flatnonzero(data[WINDOW:-1] == 32) + WINDOW
    places = places[_LETTER[data[places + 1]] & (data[places - 1] > 32)]
    # The 8 bytes from each position on, as one number: both halves of the window before a place.
    eights = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    rolling = eights[places - 16] * _FACTORS[0] + eights[places - 8] * _FACTORS[1]
    chosen = places[(rolling >> np.uint64(50)) & np.uint64(MASK) == 0].tolist()
    ends, last = [], 0
    for end in [*chosen, len(raw)]:
        while end - last > MOST_BYTES:  # no place in reach: cut between characters
            last += MOST_BYTES
            while raw[last] & 0xC0 == 0x80:
                last -= 1
            ends.append(last)
        if end > last:
            ends.append(end)
            last = end
    return ends


def chunks(raw: bytes) -> Iterator[bytes]:
    start = 0
    for end in cuts(raw):
        yield raw[start:end]
        start = end


def _encode(encoding: tiktoken.Encoding, raw: bytes) -> list[int]:
    return encoding.encode(raw.decode("utf-8"), allowed_special="all")


def join(encoding: tiktoken.Encoding, left: list[int], right: list[int]) -> None:
    """Append the ids ``right`` to ``left`` as if both texts had been encoded as one.

    Some last tokens of ``left`` and first ones of ``right`` are encoded again
    together.  Agreement means that the new ids begin with the old ones of the
    left side's outer half and end with those of the right side's; otherwise the
    window doubles, up to both sides whole.
    """
    width = 8
    while True:
        a, b = max(0, len(left) - width), min(len(right), width)
        whole = a == 0 and b == len(right)
        raw = encoding.decode_bytes(left[a:]) , encoding.decode_bytes(right[:b])
        try:
            again = _encode(encoding, raw[0] + raw[1])
        except UnicodeDecodeError:  # the window begins or ends within a character
            width += 1
            continue
        half = width // 2
        outer_left = left[a:a + half] if a else []
        outer_right = right[b - half:b] if b < len(right) else []
        if whole or (again[:len(outer_left)] == outer_left and again[len(again) - len(outer_right):] == outer_right
                     and len(again) >= len(outer_left) + len(outer_right)):
            left[a:] = again
            left.extend(right[b:])
            return
        width *= 2


def encode(encoding: tiktoken.Encoding, text: str | None, known: dict[bytes, bytes]) -> list[int]:
    """The ids of ``text``, taking those of chunks in ``known`` (as 32-bit numbers) from there."""
    raw = (text or "").encode("utf-8", "replace")
    ids: list[int] = []
    start = pending = 0
    for end in cuts(raw) if known else ():
        shared = known.get(raw[start:end])
        if shared is not None:
            if pending < start:
                join(encoding, ids, _encode(encoding, raw[pending:start]))
            join(encoding, ids, np.frombuffer(shared, "<u4").tolist())
            pending = end
        start = end
    if pending < len(raw):
        join(encoding, ids, _encode(encoding, raw[pending:]))
    return ids


def _digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _worth_sharing(docs: DataFrame, most_bytes: int) -> dict[bytes, object]:
    """Digests of the chunks that several rows hold, most repeated bytes first, each with an id that has it."""
    def digests(batches):
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                found = {_digest(c): len(c) for c in chunks((text.as_py() or "").encode("utf-8", "replace"))
                         if len(c) >= SHORTEST_SHARED}
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(key, len(found)), pa.array(found.keys(), pa.binary()),
                     pa.array(found.values(), pa.int64())], ["id", "digest", "size"])
    kind = docs.schema["id"].dataType.simpleString()
    counted = (docs.mapInArrow(digests, f"id {kind}, digest binary, size bigint").groupBy("digest")
               .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.count(F.lit(1)).alias("n")))
    best = (counted.where("n > 1 and id is not null").orderBy(F.desc(F.expr("(n - 1) * size")), "digest")
            .limit(most_bytes // SHORTEST_SHARED))
    chosen, size = {}, 0
    for row in best.toLocalIterator():
        size += row["size"]
        if size > most_bytes:
            break
        chosen[bytes(row["digest"])] = row["id"]
    return chosen


def shared_dictionary(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                      most_bytes: int = DICTIONARY_BYTES) -> dict[bytes, bytes]:
    """The ids of chunks that several documents share, each encoded once.

    Only digests are counted over the corpus; the contents are then taken from
    one document each.  ``most_bytes`` bounds the text in the dictionary.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    chosen = _worth_sharing(rows, most_bytes)
    if not chosen:
        return {}
    holders = rows.sparkSession.createDataFrame([(i,) for i in set(chosen.values())], rows.select("id").schema)

    def contents(batches):
        for batch in batches:
            found = {c for text in batch.column(0) for c in chunks((text.as_py() or "").encode("utf-8", "replace"))
                     if _digest(c) in chosen}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["chunk"])

    def encoded(batches):
        encoding = load_encoding(tokenizer_json)
        for batch in batches:
            ids = [np.array(_encode(encoding, c), "<u4").tobytes() for c in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["chunk", "ids"])

    # At most one id for each entry of the dictionary, so the list of ids is bounded as well.
    texts = rows.join(F.broadcast(holders), "id", "left_semi").select("text")
    once = texts.mapInArrow(contents, "chunk binary").distinct().mapInArrow(encoded, "chunk binary, ids binary")
    return {bytes(r["chunk"]): bytes(r["ids"]) for r in once.collect()}


def encode_column(text, tokenizer_json: str, known: dict[bytes, bytes]):
    """The token ids of a column of texts, taking those of chunks in ``known`` from there."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(tokenizer_json)
        ids = [np.array(encode(encoding, t.as_py(), known), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    return run(text)


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """One row per document: doc_id and ids, an array of token ids.

    The ids are those of the ``tokenizers`` library without added special
    tokens; strings of special tokens in a text become these tokens.  A null
    or empty text has no ids.  Rows that repeat an id are all returned.
    """
    known = shared_dictionary(docs, tokenizer_json, id_col, text_col, dictionary_bytes)
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                       encode_column(F.col(f"`{text_col}`"), tokenizer_json, known).alias("ids"))


def decode_column(ids, tokenizer_json: str):
    """The texts of a column of token ids, special tokens included."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        encoding = load_encoding(tokenizer_json)
        return pa.array([encoding.decode_bytes(i.as_py() or []).decode("utf-8", "replace") for i in column], pa.string())
    return decode(ids)
