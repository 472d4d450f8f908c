"""Chat training text from event logs.

A log holds what happened in a conversation: whole messages, streamed deltas,
edits and regenerations. The events of each message are folded into its final
text, and each final message is rendered in the chat template:

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are escaped by a backslash after the "<", so a
text can't open or close a turn, and the escape can be undone. A conversation
is the rendered turns in order; they stay separate rows, since nothing bounds
a conversation's length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
#: A line break inside a role, which would end the turn's first line.
BREAK = "<|br|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.S)


def escaped(text: Column) -> Column:
    """One more backslash between every "<" and "|"."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into final messages: conv_id, seq, role, text.

    ``events``: conv_id, seq (order in the log), message (key within the
    conversation), kind, role, text. "message", "edit" and "regenerate" set a
    message's text anew, "delta" adds to it. A message stands where its first
    event does, in the last role that an event names. An event without a
    message key is a message of its own; null texts are empty.
    """
    alone = events.where("message is null").select("conv_id", "seq", "role", F.coalesce("text", F.lit("")).alias("text"))
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.where("message is not null").groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))

    def fold(text: Column, e: Column) -> Column:
        return F.when(e["kind"] == "delta", F.concat(text, e["text"])).otherwise(e["text"])

    roles = F.filter("log.role", lambda role: role.isNotNull())
    return alone.unionByName(folded.select(
        "conv_id", F.col("log")[0]["seq"].alias("seq"), F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.aggregate("log", F.lit(""), fold).alias("text")))


def format_turns(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """``messages`` rendered: conv_id, seq, formatted, loss_start, loss_end.

    Training loss counts on the code points from loss_start up to loss_end of
    the turn: the text of ``learned`` turns; null elsewhere. A null role is
    empty. Repeated rows are turns each.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", re.sub(r"([$\\])", r"\\\1", BREAK))
    text = escaped(F.coalesce("text", F.lit("")))
    before = F.lit(len(START) + 1) + F.length(role)
    own = F.col("role") == learned
    return messages.select(
        "conv_id", "seq", F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n")).alias("formatted"),
        F.when(own, before).alias("loss_start"), F.when(own, before + F.length(text)).alias("loss_end"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.

    The digests cover role, line break, text, line break of every turn, and
    all text under the loss mask, unescaped. Turns run by seq, then by what
    they say. They stream through a task, which holds one batch and one hash state.
    """
    kind = turns.schema["conv_id"]
    schema = T.StructType([
        kind, T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = object(), None, []

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        types = None
        for batch in batches:
            types = [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conv_id, formatted, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if conv_id != now:
                    if state:
                        done.append((now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = TURN.fullmatch(formatted).groups()
                state[0] += 1
                state[1].update(f"{unescaped(role.replace(BREAK, chr(10)))}\n{unescaped(text)}\n".encode())
                if start is not None:
                    learned = unescaped(formatted[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(formatted)
            if done:
                yield batch_of(done)
                done = []
        if state:
            yield batch_of([(now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "formatted").select(
        "conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, schema)


def conversation_log(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log of whole messages; repeated rows are messages each."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().cast("string").alias("message"),
                                F.lit("message").alias("kind"), "role", "text")
