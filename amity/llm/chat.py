"""Rebuilding conversations from event logs and rendering them for training.

A log holds events in sequence: whole messages, streamed pieces of a message,
edits and regenerations.  Folding them gives the final messages.  Rendering
marks each turn and escapes marker strings inside texts, so that no text can
open or close a turn and every text can be read back exactly.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string, in this template and in other common ones.
_MARKER = re.compile(r"([<\[])(?=\\*(?:\||/?s>|/?INST\]|</?SYS>>))")
_ESCAPED = re.compile(r"([<\[])\\(?=\\*(?:\||/?s>|/?INST\]|</?SYS>>))")
EVENT = "struct<seq:long,message:string,kind:string,role:string,text:string>"
CHAT = "struct<formatted:string,loss:array<struct<start:long,end:long>>>"


def escape(text: str) -> str:
    """Put a backslash into each control string; ones that have some get one more."""
    return _MARKER.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold(events) -> list[tuple[str, str]]:
    """Final (role, text) of each message, in the order in which messages began.

    ``message`` and ``edit`` set a message's text and ``delta`` adds to it.
    ``regenerate`` empties it and drops the messages after it, which answered
    the old text.  Events without a message id are messages of their own.
    """
    messages: dict[object, list] = {}
    for place, event in enumerate(events):
        name = place if event["message"] is None else event["message"]
        role, texts = messages.setdefault(name, [event["role"] or "", []])
        if event["kind"] == "regenerate":
            names = list(messages)
            for later in names[names.index(name) + 1:]:
                del messages[later]
        if event["kind"] != "delta":
            texts.clear()
        texts.append(event["text"] or "")
    return [(role, "".join(texts)) for role, texts in messages.values()]


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted conversation, and the spans (code points) of the texts to learn from."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == learn:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = (turn.removeprefix(START).split(BODY, 1) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` (spans to learn from) of each conversation.

    ``events`` has conv_id, seq, message, kind, role and text.  Events with equal
    ``seq`` follow in order of message, kind, role and text; null ``seq`` comes
    first.  Null texts and roles are empty; a kind that is null or unknown sets
    the text.  Repeated events each count.  An event without conv_id is a
    conversation of its own.
    """
    @F.pandas_udf(CHAT)
    def formatted(logs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(fold(log)) for log in logs], columns=["formatted", "loss"])

    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    event = F.struct("seq", "message", "kind", "role", "text").cast(EVENT)
    return (events.select("conv_id", alone.alias("alone"), event.alias("event"))
            .groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("event")).alias("log"))
            .select("conv_id", formatted("log").alias("chat")).select("conv_id", "chat.*"))
