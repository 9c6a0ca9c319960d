"""Render conversations as marked-up training text with a loss mask, and read them back.

A message is text or a list of typed parts. Every part is rendered by its type:
text is escaped and kept, an image, audio clip or document becomes a placeholder
in its place, and what it stands for is recorded beside the text together with
the tokens the placeholder expands to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type: string, text: string, uri: string, units: int>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
_TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Text in which no control string can occur: a backslash is doubled, and ``<|`` is parted by one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _body(parts: Column) -> Column:
    """All parts in order. Text is escaped only once it is whole, so that no control string can hide in two parts."""
    def add(so_far: Column, part: Column) -> Column:
        attached = F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
        closed = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        return F.struct(F.when(attached, closed).otherwise(so_far["done"]).alias("done"),
                        F.when(attached, "").otherwise(F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))).alias("text"))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), add,
                       lambda all_parts: F.concat(all_parts["done"], escape(all_parts["text"])))


def _tokens(part: Column) -> Column:
    per_unit = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0)) * per_unit[part["type"]]


def format_turns(turns: DataFrame) -> DataFrame:
    """Render each turn (conv_id, turn, role, and text or parts) as one piece of its conversation.

    Returns conv_id, turn, formatted, loss_start and loss_length (the characters of ``formatted`` that
    count for the loss: what an assistant says), attachments (type, uri and tokens of each placeholder,
    in order) and attachment_tokens. A conversation's text is its pieces in the order of turn, equal
    turns in the order of their text. ``parts`` is an array of (type, text, uri, units); a part of an
    unknown type counts as text. Where parts is null, text counts. Null text, role and parts are empty; turns without a conv_id are one conversation.
    """
    said = [F.col("parts").cast(f"array<{PART}>")] if any(f.name == "parts" and isinstance(f.dataType, ArrayType) for f in turns.schema) else []
    if "text" in turns.columns:
        said.append(F.when(F.col("text").isNotNull(), F.array(
            F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text"),
                     F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("units")))))
    parts = F.coalesce(*said, F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: F.coalesce(p["type"].isin(*TOKENS_PER_UNIT), F.lit(False)))
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    rendered = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"),
                            _body(parts).alias("body"),
                            F.transform(attached, lambda p: F.struct(p["type"], p["uri"], _tokens(p).alias("tokens"))).alias("attachments"))
    return rendered.select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        F.char_length("head").cast("long").alias("loss_start"),
        F.when(F.col("role") == "assistant", F.char_length("body")).otherwise(0).cast("long").alias("loss_length"),
        "attachments", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its text.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars,
    loss_sha256 (all text under the loss mask) and formatted_chars. Each conversation passes through
    one task turn by turn, so even a very long one needs little memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, learnt, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        out: list[tuple] = []

        def close() -> None:
            if counts[0]:
                out.append((current, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2]))

        def rows() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))
            for conv_id, text, start, length in zip(*columns, strict=True):
                if conv_id != current:
                    close()
                    current, turns, learnt, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, body = _TURN.fullmatch(text).groups()
                masked = unescape(text[start:start + length])
                turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                learnt.update(masked.encode())
                counts = [counts[0] + 1, counts[1] + len(masked), counts[2] + len(text)]
            yield rows()
            out.clear()
        close()
        yield rows()

    return formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted") \
        .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what their text says when it is read back."""
    return conversation_digests(format_turns(conversations))
