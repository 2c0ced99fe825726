"""Chat transcripts formatted for training, assembled column by column.

A turn is written as <|turn|>role<|text|>text<|end|> and a line break. Inside
roles and texts a backslash is doubled and the "<|" that begins every control
string becomes "<\\|", so that no text can look like a turn and every text can be
restored. The spans of the assistant's texts are the loss mask.

Whole batches are formatted at once: lengths of all pieces give their places in
one buffer of known size, and headers and contents are copied into it by index,
without a string for any single turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.text_blocks import as_bytes

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"
LEARNED_ROLE = "assistant"
FORMATTED = "formatted string, loss_starts array<int>, loss_ends array<int>"


def escaped(column: pa.Array) -> pa.Array:
    """Texts in which no control string begins; nulls count as empty."""
    column = pc.replace_substring(column.fill_null(""), "\\", "\\\\")
    return pc.replace_substring(column, "<|", "<\\|")


def restored(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _scatter(target: np.ndarray, places: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy pieces of ``data`` that lie one after another to their ``places`` in ``target``."""
    target[np.arange(len(data)) + np.repeat(places - starts, lengths)] = data


def assembled(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns, where each begins (and the last ends), and where its text begins and ends."""
    pieces = []
    for column in (roles, texts):
        column = as_bytes(escaped(column))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        pieces.append((data, offsets[:-1] - offsets[0], np.diff(offsets)))
    role_lengths, text_lengths = pieces[0][2], pieces[1][2]
    bounds = np.concatenate(([0], np.cumsum(role_lengths + text_lengths + len(TURN) + len(TEXT) + len(END))))
    buffer = np.empty(bounds[-1], np.uint8)
    role_starts = bounds[:-1] + len(TURN)
    text_starts = role_starts + role_lengths + len(TEXT)
    for mark, places in ((TURN, bounds[:-1]), (TEXT, role_starts + role_lengths), (END, text_starts + text_lengths)):
        buffer[places[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(buffer, role_starts, *pieces[0])
    _scatter(buffer, text_starts, *pieces[1])
    return buffer, bounds, text_starts, text_starts + text_lengths


def _formatted(conversation: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """First turn of each run of equal numbers in ``conversation``, and what FORMATTED names for each run."""
    buffer, bounds, starts, ends = assembled(roles, texts)
    firsts = np.flatnonzero(np.diff(conversation, prepend=conversation[0] - 1))
    offsets = np.append(bounds[firsts], bounds[-1])
    characters = np.concatenate(([0], np.cumsum((buffer & 0xC0) != 0x80)))
    learned = np.flatnonzero(pc.equal(roles.fill_null(""), LEARNED_ROLE).to_numpy(zero_copy_only=False))
    own = characters[np.repeat(offsets[:-1], np.diff(np.append(firsts, len(conversation))))][learned]
    spans = np.searchsorted(learned, np.append(firsts, len(conversation))).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(firsts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer)])
    masks = [pa.ListArray.from_arrays(spans, (characters[places[learned]] - own).astype(np.int32)) for places in (starts, ends)]
    return firsts, [text, *masks]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its ``formatted`` text and the loss mask, as code-point spans of that text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn, nulls first, then by role and text. A null role or text
    is empty, and turns without a conv_id are one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []  # turns of the latest conversation, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("conv_id")
            last = keys[-1]
            if waiting and waiting[0].column("conv_id")[0] == last and keys[0] == last:
                waiting.append(pa.Table.from_batches([batch]))
                continue
            same = pc.equal(keys, last).fill_null(False) if last.is_valid else keys.is_null()
            cut = batch.num_rows - pc.sum(same).as_py()
            if not cut and waiting:
                yield from whole(waiting)
                waiting = []
            if cut:
                yield from whole([*waiting, pa.Table.from_batches([batch.slice(0, cut)])])
            waiting = [pa.Table.from_batches([batch.slice(cut)])]
        if waiting:
            yield from whole(waiting)

    def whole(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(parts).combine_chunks()
        ids, roles, texts = (table.column(c).combine_chunks() for c in ("conv_id", "role", "text"))
        # The rows are sorted, so a conversation ends where the id changes.
        runs = pc.run_end_encode(ids)
        numbers = np.repeat(np.arange(len(runs.run_ends)), np.diff(np.asarray(runs.run_ends), prepend=0))
        firsts, columns = _formatted(numbers, roles, texts)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(firsts)), *columns], ["conv_id", "formatted", "loss_starts", "loss_ends"])

    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turn, text, end = TURN.decode(), TEXT.decode(), END.decode()
    parts = formatted.split(turn)[1:]
    return [tuple(map(restored, p.removesuffix(end).split(text))) for p in parts]


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Number and digest of the turns and of the learned text of each formatted conversation, read back from it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, starts, ends in zip(*(batch.column(k).to_pylist() for k in range(4))):
                turns = read_turns(text)
                learned = "".join(restored(text[a:b]) for a, b in zip(starts, ends))
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
                rows.append((len(turns), digest(said), len(learned), digest(learned), len(text)))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
