"""One chat format for records of many layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """How records with certain fields map to turns.

    ``fields`` are the nested paths that make the layout out. A turn is a pair of a role and the
    field with its text. With ``each``, turns are the elements of that array, and the pair names
    their fields for role and text.
    """

    name: str
    fields: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    each: str | None = None


LAYOUTS = (
    Layout("messages", ("messages", "messages[].content", "messages[].role"), (("role", "content"),), "messages"),
    Layout("speakers", ("conversations", "conversations[].from", "conversations[].value"), (("from", "value"),), "conversations"),
    Layout("instruction with input", ("instruction", "input", "output"), (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction", ("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Layout("prompt", ("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Layout("completion", ("prompt", "completion"), (("user", "prompt"), ("assistant", "completion"))),
    Layout("question", ("question", "answer"), (("user", "question"), ("assistant", "answer"))),
)
ROLES = {"human": "user", "gpt": "assistant"}  # names that speakers go by in some sets
END = "<|end|>"
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}  # else one text beyond 20 million characters makes its record null


def fingerprint(record: str | Column) -> Column:
    """A hash of the nested field paths of a JSON record, as far as any layout names them.

    Fields that no layout has, such as ids and sources, make no difference. Null for anything but
    an object.
    """
    record = F.col(record) if isinstance(record, str) else record
    lists = sorted({x.each for x in LAYOUTS if x.each})
    # the functions below read strings of up to 20 million characters, whose text doesn't matter here
    record = F.when(F.octet_length(record) > 20_000_000, F.regexp_replace(record, r'[^"\\]{20,}+', "")).otherwise(record)
    nested = [
        F.transform(F.coalesce(F.json_object_keys(F.get_json_object(record, f"$.{name}[0]")), F.array()), lambda key: F.concat(F.lit(f"{name}[]."), key))
        for name in lists
    ]
    known = F.array(*(F.lit(p) for p in sorted({p for x in LAYOUTS for p in x.fields})))
    return _hashed(F.array_intersect(known, F.concat(F.json_object_keys(record), *nested)))


def _hashed(paths: Column) -> Column:
    return F.xxhash64(F.when(paths.isNotNull(), F.array_join(paths, "\n")))


def chat_turns(record: str | Column) -> Column:
    """The turns of a JSON record as an array of ``role`` and ``text``; null for unknown layouts.

    Null texts and roles become empty. In records of speakers, roles of ``ROLES`` get their usual name. Empty inputs of
    instructions make no turn.
    """
    record = F.col(record) if isinstance(record, str) else record
    plain = sorted({field for x in LAYOUTS if not x.each for _, field in x.turns})
    schema = ", ".join([*(f"{f} string" for f in plain), *(f"{x.each} array<struct<{x.turns[0][0]}: string, {x.turns[0][1]}: string>>" for x in LAYOUTS if x.each)])
    parsed, shape, turns = F.from_json(record, schema, _ANY_LENGTH), fingerprint(record), None
    for layout in LAYOUTS:
        if layout.each:
            role, text = layout.turns[0]
            found = F.transform(parsed[layout.each], lambda t: _turn(_usual(t[role]) if layout.name == "speakers" else t[role], t[text]))
        else:
            found = F.array(*(_turn(F.lit(role), parsed[field]) for role, field in layout.turns))
            if "input" in layout.fields:
                found = F.filter(found, lambda t: (t["role"] != "user") | (t["text"] != ""))
        same = shape == _hashed(F.array(*(F.lit(p) for p in sorted(layout.fields))))
        turns = F.when(same, found) if turns is None else turns.when(same, found)
    return turns


def _usual(role: Column) -> Column:
    for name, other in ROLES.items():
        role = F.when(role == name, other).otherwise(role)
    return role


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _escaped(text: Column) -> Column:
    """``text`` without any ``|``, which all control strings have."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\p"))


def _restored(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\p"), F.lit("|"))), "\\")


def formatted_chats(records: DataFrame) -> DataFrame:
    """Records in one format, with a mask of what a model is to learn.

    ``records`` has ``record``, a JSON object, and any other columns, which stay. Each turn becomes
    ``<|role|>text<|end|>``; backslashes and ``|`` inside are escaped, so that no text can pass for a
    control string, and ``parsed_chats`` restores them. ``loss_runs`` has a pair per turn in characters of
    ``formatted``: ``skip`` so many, then learn ``take``. Only texts of the assistant are learned, without
    the strings around them. Null, broken and unknown records have null in both columns.
    """
    turns = F.transform(chat_turns("record"), lambda t: F.struct(F.concat(F.lit("<|"), _escaped(t["role"]), F.lit("|>")).alias("head"), _escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    runs = F.transform(
        F.col("_turns"),
        lambda t, i: F.struct(
            (F.length(t["head"]) + F.when(i > 0, len(END)).otherwise(0) + F.when((i > 0) & ~F.get("_turns", i - 1)["learn"], F.length(F.get("_turns", i - 1)["text"])).otherwise(0)).alias("skip"),
            F.when(t["learn"], F.length(t["text"])).otherwise(0).alias("take"),
        ),
    )
    text = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return records.withColumn("_turns", turns).withColumns({"formatted": text, "loss_runs": runs}).drop("_turns")


def parsed_chats(formatted: DataFrame) -> DataFrame:
    """``formatted_chats`` read back: adds ``turns`` as they were and ``loss_text``, all text under the mask."""
    pieces = F.split("formatted", r"<\|end\|>", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    turns = F.transform(
        pieces,
        lambda p: F.struct(
            _restored(F.substring_index(F.substr(p, F.lit(3)), "|>", 1)).alias("role"),
            _restored(F.substr(p, F.instr(p, "|>") + 2)).alias("text"),
        ),
    )
    # a turn's learned text ends where its piece ends
    learned = F.zip_with(pieces, "loss_runs", lambda p, run: F.when(run["take"] > 0, F.right(p, run["take"])).otherwise(""))
    return formatted.withColumns({"turns": turns, "loss_text": _restored(F.array_join(learned, ""))})


def conversation_records(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one record of messages per conversation.

    Turns are in the order of ``turn``, ties in that of role and text; repeated rows stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digest(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read."""
    read = parsed_chats(formatted_chats(conversation_records(rows)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
