"""Chat records of many layouts as one format with a loss mask.

Training conversations come as lists of messages, prompt and response,
instruction, input and output, and so on.  Those nested field paths of a
record that some layout knows are hashed into a fingerprint, and the fingerprint selects a mapping that says
where the turns are.  Turns are then written in one template.  A text may hold
the template's own control strings; they are escaped so that reading back
gives the text unchanged and no text can end its turn.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: Field paths of each known layout, and its turns as (role, field) pairs or a list of messages.
LAYOUTS: dict[tuple[str, ...], dict] = {
    ("messages[].content", "messages[].role"): {"list": "messages", "role": "role", "text": "content"},
    ("conversations[].from", "conversations[].value"): {"list": "conversations", "role": "from", "text": "value"},
    ("turns[].role", "turns[].text"): {"list": "turns", "role": "role", "text": "text"},
    ("prompt", "response"): {"turns": [("user", ["prompt"]), ("assistant", ["response"])]},
    ("prompt", "response", "system"): {
        "turns": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
    ("completion", "prompt"): {"turns": [("user", ["prompt"]), ("assistant", ["completion"])]},
    ("answer", "question"): {"turns": [("user", ["question"]), ("assistant", ["answer"])]},
    ("instruction", "output"): {"turns": [("user", ["instruction"]), ("assistant", ["output"])]},
    ("input", "instruction", "output"): {"turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
}
#: Other names of roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role:string,text:string>>"


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}
#: Fields that count for the fingerprint; records may have others, such as an id.
KNOWN = sorted({p for paths in LAYOUTS for p in paths})


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of the leaf fields of a type; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def _turns(mapping: dict, field) -> Column:
    """The turns of a record whose top-level columns ``field`` gives by name and type."""
    if "list" in mapping:
        kind = f"array<struct<{mapping['role']}:string,{mapping['text']}:string>>"
        return F.transform(field(mapping["list"], kind), lambda m: F.struct(
            m[mapping["role"]].alias("role"), m[mapping["text"]].alias("text")))
    turns = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[
        F.nullif(field(name, "string"), F.lit("")) for name in names]).alias("text")) for role, names in mapping["turns"]]
    return F.filter(F.array(*turns), lambda t: (t["role"] != "system") | (t["text"] != ""))


def turns_of_struct(record: Column, kind: T.StructType) -> Column:
    """The turns of a typed record; its type has one fingerprint.  ValueError for an unknown layout."""
    mapping = MAPPINGS.get(fingerprint(p for p in field_paths(kind) if p in KNOWN))
    if mapping is None:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(kind))}")
    return canonical(_turns(mapping, lambda name, _: record[name]))


def turns_of_json(text: Column) -> Column:
    """The turns of a JSON record, each row by its own fingerprint; null for an unknown layout or broken JSON.

    A list has a field if one of its messages does; a nested value in place of a text doesn't count.
    """
    record = F.try_parse_json(text)
    field = lambda name, kind: F.try_variant_get(record, f"$.{name}", kind)

    def has(path: str) -> Column:
        if "[]." in path:
            outer, inner = path.split("[].")
            return F.exists(field(outer, "array<variant>"), lambda m: F.try_variant_get(m, f"$.{inner}", "variant").isNotNull())
        return ~F.schema_of_variant(field(path, "variant")).rlike("^(ARRAY|OBJECT)")

    found = F.array(*[F.when(F.coalesce(has(p), F.lit(False)), F.lit(p)) for p in KNOWN])
    shape = F.sha2(F.array_join(found, "\n"), 256)
    chosen = F.lit(None).cast(TURNS)
    for mark, mapping in MAPPINGS.items():
        chosen = F.when(shape == mark, _turns(mapping, field)).otherwise(chosen)
    return canonical(chosen)


def canonical(turns: Column) -> Column:
    """Turns with the usual role names; null roles and texts count as empty."""
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(turns, lambda t: F.struct(
        F.coalesce(F.element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(turns: Column) -> Column:
    """The turns in the template: marker, role, line feed, text, marker.  Roles are URL-encoded."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), F.url_encode(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END + "\n"))), "")


def _pieces(formatted: Column) -> Column:
    """What stands between the start markers, first the empty string before the first."""
    return F.split(formatted, r"<\|im_start\|>")


def loss_spans(formatted: Column) -> Column:
    """Characters on which a model is trained, as (start, length): the texts of the assistant."""
    def add(acc, piece):
        head = F.length(F.substring_index(piece, "\n", 1)) + 1
        start, size = acc["at"] + len(START) + head, F.length(piece) - head - len(END) - 1
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        trained = F.substring_index(piece, "\n", 1) == TRAINED_ROLE
        return F.struct((acc["at"] + len(START) + F.length(piece)).alias("at"),
                        F.when(trained, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = _pieces(formatted)
    return F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, add, lambda acc: acc["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns that :func:`render` wrote."""
    pieces = _pieces(formatted)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2,
                             F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 2 - len(END))).alias("text")))


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask, one per span."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def gather_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One record per conversation from a table with a row per turn: conv_id and record.

    Turns are ordered by number, null first; rows with the same number by role and text.
    """
    turn = F.struct(F.col(f"`{turn_col}`").alias("turn"), F.col(f"`{role_col}`").alias("role"),
                    F.col(f"`{text_col}`").alias("content"))
    gathered = rows.groupBy(F.col(f"`{id_col}`").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return gathered.select("conv_id", F.struct(messages.alias("messages")).alias("record"))


def format_conversations(rows: DataFrame, **columns: str) -> DataFrame:
    """Conversations of a table with a row per turn: conv_id, formatted and loss_spans.

    Null roles and texts count as empty, rows without a conversation id form
    one conversation, and repeated rows are repeated turns.
    """
    records = gather_turns(rows, **columns)
    turns = turns_of_struct(F.col("record"), records.schema["record"].dataType)
    formatted = records.select("conv_id", render(turns).alias("formatted"))
    return formatted.withColumn("loss_spans", loss_spans(F.col("formatted")))


def format_report(rows: DataFrame, **columns: str) -> DataFrame:
    """Digests of what the formatted conversations read back as, one row per conversation."""
    text = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(read_trained_text(F.col("formatted"), F.col("loss_spans")), "")
    return (format_conversations(rows, **columns).withColumn("read", read_turns(F.col("formatted")))
            .withColumn("trained", trained)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
