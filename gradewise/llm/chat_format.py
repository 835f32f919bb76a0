"""Format conversations for training by assembling whole columns of bytes.

Turns become `<|im_start|>role`, a line break, the text and `<|im_end|>`.
Control strings inside a text get a backslash after their first character, and
those that have backslashes there get one more, so every text can be restored.
Headers, texts and footers are copied into one buffer at offsets computed for
all turns at once; the buffer is the Arrow column that goes back to Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.words import text_buffer

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|line_break|>"
#: A control string in two parts, with any backslashes between them.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|line_break\|>|\|endoftext\|>|/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|line_break\|>|\|endoftext\|>|/?s>|/?INST\])"
#: Conversation bytes assembled at a time; one longer conversation makes a piece of its own.
PIECE_BYTES = 4 << 20


def format_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """Format each conversation's turns in order, with a loss mask over the trained role's texts.

    Returns one row per conversation: its id, n_turns, formatted, and the mask
    as loss_starts and loss_ends (UTF-8 byte offsets in `formatted`). A NULL
    role or text counts as empty. Turns with equal numbers are ordered by role
    and text; repeated rows are repeated turns. Rows with a NULL id make one
    conversation. Other columns are ignored.
    """
    kind = dict(turns.dtypes)[conversation_column]
    rows = turns.select(F.col(conversation_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
            .mapInArrow(lambda batches: _assemble_all(batches, trained_role),
                        f"id {kind}, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>")
            .withColumnRenamed("id", conversation_column))


def _assemble_all(batches: Iterator[pa.RecordBatch], trained_role: str) -> Iterator[pa.RecordBatch]:
    """Assemble complete conversations; the last one of a batch waits for the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id")
        firsts = _first_rows(ids)
        if held and _same(held[-1].column("id")[-1], ids[0]) and len(firsts) == 1:
            held.append(batch)
            continue
        if held and not _same(held[-1].column("id")[-1], ids[0]):
            yield from _assemble(pa.Table.from_batches(held), trained_role)
            held = []
        last = int(firsts[-1])
        if last:
            yield from _assemble(pa.Table.from_batches([*held, batch.slice(0, last)]), trained_role)
            held = []
        held.append(batch.slice(last))
    if held:
        yield from _assemble(pa.Table.from_batches(held), trained_role)


def _same(a: pa.Scalar, b: pa.Scalar) -> bool:
    return a.as_py() == b.as_py()


def _first_rows(ids: pa.Array) -> np.ndarray:
    """The rows at which a run of equal ids begins."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])


def _assemble(table: pa.Table, trained_role: str) -> Iterator[pa.RecordBatch]:
    ids = table.column("id").combine_chunks()
    firsts = np.append(_first_rows(ids), len(ids))
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(table.column("text")).to_numpy())])
    a = 0
    while a < len(firsts) - 1:
        b = max(a + 1, int(np.searchsorted(sizes[firsts], sizes[firsts[a]] + PIECE_BYTES, side="right")) - 1)
        rows = table.slice(firsts[a], firsts[b] - firsts[a])
        yield _assemble_piece(rows, ids.take(pa.array(firsts[a:b])), firsts[a:b + 1] - firsts[a], trained_role)
        a = b


def _assemble_piece(rows: pa.Table, ids: pa.Array, firsts: np.ndarray, trained_role: str) -> pa.RecordBatch:
    roles, texts = (pc.replace_substring_regex(rows.column(c).combine_chunks(), _CONTROL, r"\1\\\2\3")
                    for c in ("role", "text"))
    roles = pc.replace_substring(roles, "\n", BREAK)
    headers = pc.binary_join_element_wise(START, roles, "\n", "")
    footers = pa.array([END]).take(pa.array(np.zeros(len(rows), np.int64)))
    segments = [text_buffer(column) for column in (headers, texts, footers)]
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    places = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(places[-1], dtype=np.uint8)
    for i, (data, offsets) in enumerate(segments):
        out[np.repeat(places[i:-1:3] - offsets[:-1], lengths[:, i]) + np.arange(len(data))] = data
    trained = np.flatnonzero(pc.equal(rows.column("role"), trained_role).to_numpy())
    owner = np.searchsorted(firsts, trained, side="right") - 1
    begin = places[0::3][firsts]
    spans = np.searchsorted(trained, firsts).astype(np.int32)
    starts, ends = (places[trained * 3 + k] - begin[owner] for k in (1, 2))
    return pa.RecordBatch.from_arrays([
        ids, pa.array(np.diff(firsts)),
        pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(out)])
        .cast(pa.string()),
        pa.ListArray.from_arrays(spans, starts), pa.ListArray.from_arrays(spans, ends),
    ], names=["id", "n_turns", "formatted", "loss_starts", "loss_ends"])


def restore(texts: pa.Array) -> pa.Array:
    """Take back the escaping of control strings."""
    return pc.replace_substring_regex(texts, _ESCAPED, r"\1\2\3")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were."""
    turns = [turn.removeprefix(START).split("\n", 1) for turn in formatted.split(END)[:-1]]
    roles = restore(pc.replace_substring(pa.array([t[0] for t in turns], pa.string()), BREAK, "\n"))
    texts = restore(pa.array([t[1] for t in turns], pa.string()))
    return list(zip(roles.to_pylist(), texts.to_pylist()))


def masked_text(formatted: str, starts, ends) -> str:
    """All text under the loss mask, as it was, with nothing between."""
    data = formatted.encode()
    return "".join(restore(pa.array([data[a:b].decode() for a, b in zip(starts, ends)], pa.string())).to_pylist())
