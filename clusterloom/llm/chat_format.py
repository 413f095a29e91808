"""Chat conversations as token sequences with a loss mask, assembled from separately encoded parts.

A turn is laid out by its role::

    user       [INST]text[/INST]
    assistant  text</s>
    others     <role>name</role>text</s>

The control strings are never encoded as text: each is one reserved id beyond the
vocabulary, put between the ids of the parts.  A control string that occurs in a
text gets a backslash after its first character, so the laid-out text also tells
the two apart; a backslash already there gets a second one, so nothing is lost.

The mask covers the texts of the assistant.  It is the running sum of a +1 where
such a text begins and a -1 where it ends, for all turns of a batch at once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings; the i-th has the id ``vocabulary size + i``.
CONTROLS = ("[INST]", "[/INST]", "</s>", "<role>", "</role>")
USER_OPEN, USER_CLOSE, END, ROLE_OPEN, ROLE_CLOSE = range(len(CONTROLS))
#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A sequence is closed at the end of the turn that reaches this many tokens.
SEQUENCE_TOKENS = 1 << 20

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_plain = re.compile(rf"([<\[])(\\*(?:{_RESTS}))")
_escaped = re.compile(rf"([<\[])\\(\\*(?:{_RESTS}))")


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return _plain.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1\2", text)


@cache
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def _ranks(turns: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return turns.sparkSession.sparkContext.broadcast(f.read())


def splice(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All parts of all turns in one array, turn by turn, and where each part of each turn begins (turns x parts, flat, with the end).

    A part is given as the values of all turns, one after another, and their number for each turn.
    """
    counts = np.stack([count for _, count in parts], axis=1)
    starts = np.concatenate([[0], np.cumsum(counts.ravel())])
    out = np.empty(starts[-1], np.int32)
    for i, (values, count) in enumerate(parts):
        own = np.cumsum(count) - count
        out[np.arange(len(values)) + np.repeat(starts[i : -1 : len(parts)] - own, count)] = values
    return out, starts


def _encoded(tokenizer: tiktoken.Encoding, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [tokenizer.encode_ordinary(escape(t)) if t else [] for t in texts]
    return np.fromiter((i for x in ids for i in x), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))


def lay_out(tokenizer: tiktoken.Encoding, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all turns, their loss mask, and where each turn begins (with the end)."""
    user = np.array([r == "user" for r in roles], bool)
    learned = np.array([r == "assistant" for r in roles], bool)
    named = ~user & ~learned

    def control(which: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (tokenizer.n_vocab + which)[where], where.astype(np.int64)

    parts = [
        control(np.where(user, USER_OPEN, ROLE_OPEN), ~learned),
        _encoded(tokenizer, [r if n else "" for r, n in zip(roles, named)]),
        control(np.full(len(roles), ROLE_CLOSE), named),
        _encoded(tokenizer, texts),
        control(np.where(user, USER_CLOSE, END), np.ones(len(roles), bool)),
    ]
    ids, starts = splice(parts)
    marks = np.zeros(len(ids) + 1, np.int64)
    np.add.at(marks, starts[3 : -1 : len(parts)][learned], 1)
    np.add.at(marks, starts[4 : -1 : len(parts)][learned], -1)
    return ids, np.cumsum(marks[:-1]) > 0, starts[:: len(parts)]


def format_turns(turns: DataFrame, rank_file: str) -> DataFrame:
    """All columns of ``turns`` but the text, and ``token_ids`` and ``loss_mask`` of each row.

    Takes ``role`` and ``text``; a null in either counts as empty.  A turn's ids
    do not depend on its neighbours, so the ids of a conversation are those of
    its turns in a row, and no row moves.  ``rank_file`` lists a byte-level
    vocabulary in order; it is read where the job is started.  Columns named
    ``token_ids`` or ``loss_mask`` are replaced.
    """
    ranks = _ranks(turns, rank_file)
    turns = turns.drop("token_ids", "loss_mask")
    kept = [c for c in turns.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        for batch in batches:
            if not len(batch):
                continue
            roles, texts = ([x or "" for x in batch.column(c).to_pylist()] for c in ("role", "text"))
            ids, mask, starts = lay_out(tokenizer, roles, texts)
            lists = [pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(x)) for x in (ids, mask)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *lists], names=[*kept, "token_ids", "loss_mask"])

    empty = {"token_ids": F.lit(None).cast("array<int>"), "loss_mask": F.lit(None).cast("array<boolean>")}
    return turns.mapInArrow(encode, turns.select(*kept).withColumns(empty).schema)


def format_conversations(turns: DataFrame, rank_file: str) -> DataFrame:
    """The token sequence of each conversation: ``conv_id``, ``part``, ``n_turns``, ``token_ids``, ``loss_mask``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in the order
    of ``turn``, a null first; equal ones by role, then by their ids, and
    repeated rows are all kept.  Rows with a null ``conv_id`` form one
    conversation.  An empty table gives no rows.

    A conversation is one row unless it has over a million tokens.  Then it goes
    on in further rows, numbered by ``part``, each ending with a whole turn; a
    task therefore never holds more than one such row, however long a
    conversation is.  Texts are encoded before the rows move, so the task of a
    long conversation only joins ids.
    """
    formatted = format_turns(turns.select("conv_id", "turn", "role", "text"), rank_file)
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "token_ids")
    names = ["conv_id", "part", "n_turns", "token_ids", "loss_mask"]
    id_type = ordered.schema["conv_id"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, ids, masks, tokens = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            lists = [pa.ListArray.from_arrays(pa.array([0, tokens], pa.int32()), pa.concat_arrays(x)) for x in (ids, masks)]
            columns = [conversation, pa.array([part], pa.int32()), pa.array([len(ids)], pa.int64()), *lists]
            return pa.record_batch(columns, names=names)

        for batch in batches:
            keys = batch.column("conv_id")
            plain = keys.to_pylist()
            for i, key in enumerate(plain):
                new = conversation is None or key != conversation[0].as_py()
                if ids and (new or tokens >= SEQUENCE_TOKENS):
                    yield row()
                    part, ids, masks, tokens = part + 1, [], [], 0
                if new:
                    conversation, part = keys.slice(i, 1), 0
                ids.append(batch.column("token_ids")[i].values)
                masks.append(batch.column("loss_mask")[i].values)
                tokens += len(ids[-1])
        if ids:
            yield row()

    return ordered.mapInArrow(join, f"conv_id {id_type}, part int, n_turns bigint, token_ids array<int>, loss_mask array<boolean>")


def read_turns(tokenizer: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
    """Role, text, text under the mask and laid-out length of each turn of a sequence."""

    def text(start: int, end: int) -> str:
        return tokenizer.decode_bytes(ids[start:end].tolist()).decode() if end > start else ""

    start, name = 0, None
    length = 0
    for at in np.flatnonzero(ids >= tokenizer.n_vocab).tolist():
        control = int(ids[at]) - tokenizer.n_vocab
        before = text(start, at)
        length += len(before) + len(CONTROLS[control])
        if control == ROLE_CLOSE:
            name = unescape(before)
        elif control in (USER_CLOSE, END):
            role = "user" if control == USER_CLOSE else "assistant" if name is None else name
            learned = np.flatnonzero(mask[start:at]) + start
            under = before if len(learned) == at - start else tokenizer.decode_bytes(ids[learned].tolist()).decode()
            yield role, unescape(before), unescape(under), length
            name, length = None, 0
        start = at + 1


def summarize_conversations(formatted: DataFrame, rank_file: str) -> DataFrame:
    """What the sequences of :func:`format_conversations` say, read back from their ids and masks.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of each turn's role and text,
    each with a line end after it; ``loss_chars`` and ``loss_sha256`` of all text
    under the mask; ``formatted_chars`` of the laid-out text.  Takes the rows as
    that function leaves them, and keeps only running digests.
    """
    ranks = _ranks(formatted, rank_file)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        state = None

        def row() -> pa.RecordBatch:
            key, turns, all_text, chars, learned, length = state
            values = [turns, all_text.hexdigest(), chars, learned.hexdigest(), length]
            return pa.record_batch([key, *(pa.array([v]) for v in values)], names=names)

        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                if part == 0:
                    if state:
                        yield row()
                    state = [batch.column("conv_id").slice(i, 1), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("token_ids", "loss_mask"))
                for role, text, under, length in read_turns(tokenizer, ids, mask):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                    state[3] += len(under)
                    state[4].update(under.encode())
                    state[5] += length
        if state:
            yield row()

    return formatted.mapInArrow(
        read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
