"""Fill-in-middle training texts: a document cut in three and put in another order behind markers.

A batch of texts is one array of bytes. Its cuts say how far the bytes of each part move; differences
at the cuts, summed along the batch, give every byte its new place, and one scatter writes all
documents at once. Restoring finds the markers and gathers the bytes from their places again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from rivulet.llm.wordhash import slices

# Begin the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Order of the three parts (0 prefix, 1 suffix, 2 middle) in each form.
ORDER = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
# Bytes whose places are worked out at a time.
BLOCK = 4_000_000


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100, spm_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Cut each text at two line ends and move its middle to the end.

    Two draws pick the cuts among all line ends, the start of the text included. ``percent`` of the
    texts are rearranged, and of these ``spm_percent`` with the suffix first (``spm``), the others
    with the prefix first (``psm``). The draws are SHA-256 of the seed and the id, so that a repeated
    run gives the same output.

    Returns one row per input row: the id, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``
    (code points) and ``output``. A text that is null, empty or holds a marker stays as it is (form
    ``plain``, no lengths), a null one as an empty text. Rows with equal or null ids are separate
    documents with the same draws. Other columns have no influence.
    """
    if len(set(markers)) != 3 or not all(markers):
        raise ValueError("three different markers are needed")
    marks = [m.encode() for m in markers]
    out = (
        StructType().add("id", docs.schema[id_col].dataType).add("n_lines", LongType()).add("form", StringType())
        .add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())
    )

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _rearranged(batch, seed, percent, spm_percent, marks)

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(rearrange, out).withColumnRenamed("id", id_col)


def restore_texts(filled: DataFrame, markers: tuple[str, str, str] = MARKERS, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Add ``restored``: the original text, from nothing but ``output`` and ``form``.

    A null output stays null; a null form counts as ``plain``. An output that lacks a marker of its
    form is an error.
    """
    marks = [m.encode() for m in markers]

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, output_col):
            restored = _restored(batch.column(output_col), batch.column(form_col), marks)
            yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])

    return filled.mapInArrow(restore, StructType([*filled.schema.fields]).add("restored", StringType()))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; the last entry is the end."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset : raw.offset + len(raw) + 1]
    values = raw.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def _places(starts: np.ndarray, moved: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """New places of bytes 0 to ``size``, block by block.

    The part from ``starts[i]`` on moves by ``moved[i]``. Parts come in order and may be empty.
    """
    steps, before = np.diff(moved, prepend=0), 0
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        first, last = np.searchsorted(starts, [low, high])
        shift = np.zeros(high - low, dtype=np.int64)
        np.add.at(shift, starts[first:last] - low, steps[first:last])
        shift[0] += before
        shift = np.cumsum(shift)
        before = shift[-1]
        yield slice(low, high), np.arange(low, high) + shift


def _parts_by_place(form: np.ndarray, lengths: np.ndarray, starts: np.ndarray, marks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each part (prefix, suffix, middle) and its marker begin in the outputs.

    ``starts`` are the starts of the outputs. Plain texts are a prefix without a marker.
    """
    sizes = np.array([len(m) for m in marks])
    marker_at = np.zeros(lengths.shape, dtype=np.int64)
    part_at = np.repeat(starts[:, None], 3, axis=1)
    for name, order in ORDER.items():
        rows, at = form == name, starts[form == name].copy()
        for part in order:
            marker_at[rows, part] = at
            part_at[rows, part] = at + sizes[part]
            at += sizes[part] + lengths[rows, part]
    return part_at, marker_at


def _rearranged(batch: pa.RecordBatch, seed: int, percent: int, spm_percent: int, marks: list[bytes]) -> pa.RecordBatch:
    ids, texts = batch.column("id"), batch.column("text")
    data, first = _bytes(texts)
    draws = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist())
    draws = np.frombuffer(draws, dtype=">u4").reshape(-1, 4).astype(np.int64)

    ends = np.flatnonzero(data == ord("\n")) + 1
    line = np.searchsorted(ends, first, side="right")  # line ends up to the start of each text
    n_lines = np.diff(line)
    filled = np.diff(first) > 0
    n_lines += filled & (data[np.maximum(first[1:], 1) - 1] != ord("\n") if len(data) else False)
    cuts = np.sort(draws[:, :2] % (n_lines + 1)[:, None], axis=1)
    # The cut after line k lies at that line's end, or at the end of the text if no line break closes it.
    at = np.append(ends, len(data))[np.minimum(line[:-1, None] + np.maximum(cuts, 1) - 1, len(ends))]
    at = np.where(cuts == 0, first[:-1, None], np.minimum(at, first[1:, None]))

    marked = np.zeros(len(texts), dtype=bool)
    for mark in marks:
        marked |= pc.match_substring(texts.cast(pa.large_binary()), mark).fill_null(False).to_numpy(zero_copy_only=False)
    form = np.where(draws[:, 3] % 100 < spm_percent, "spm", "psm").astype("U5")
    form[~filled | marked | (draws[:, 2] % 100 >= percent)] = "plain"
    moves = form != "plain"
    at[~moves] = first[1:][~moves, None]

    # In the order of the text the parts are prefix, middle and suffix.
    starts = np.column_stack([first[:-1], at])
    lengths = np.diff(np.column_stack([starts, first[1:]]), axis=1)[:, [0, 2, 1]]
    offsets = first + np.concatenate([[0], np.cumsum(moves)]) * sum(map(len, marks))
    part_at, marker_at = _parts_by_place(form, lengths, offsets[:-1], marks)
    output = np.empty(offsets[-1], dtype=np.uint8)
    for block, places in _places(starts.ravel(), (part_at[:, [0, 2, 1]] - starts).ravel(), len(data)):
        output[places] = data[block]
    for part, mark in enumerate(marks):
        output[marker_at[moves, part][:, None] + np.arange(len(mark))] = np.frombuffer(mark, dtype=np.uint8)

    chars = pc.utf8_length(_texts(data, np.append(starts, len(data)))).to_numpy().astype(np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_lines), pa.array(form.tolist(), pa.string()), pa.array(chars[:, 0], mask=~moves),
         pa.array(chars[:, 1], mask=~moves), _texts(output, offsets)],
        ["id", "n_lines", "form", "prefix_chars", "middle_chars", "output"],
    )


def _restored(outputs: pa.Array, forms: pa.Array, marks: list[bytes]) -> pa.Array:
    data, first = _bytes(outputs)
    form = np.array(forms.fill_null("plain").to_pylist(), dtype=object)
    moves = form != "plain"
    raw = outputs.cast(pa.large_binary())
    found = np.column_stack([pc.find_substring(raw, m).fill_null(-1).to_numpy(zero_copy_only=False) for m in marks])
    if (found[moves] < 0).any():
        raise ValueError("an output lacks a marker of its form")
    sizes = np.array([len(m) for m in marks])
    # A part ends where the next marker begins, or with the output.
    begins = np.where(moves[:, None], found + sizes, 0)
    lengths = np.zeros_like(begins)
    lengths[~moves, 0] = np.diff(first)[~moves]
    for name, order in ORDER.items():
        rows = form == name
        nexts = np.column_stack([found[rows][:, order[1:]], np.diff(first)[rows]])
        lengths[np.flatnonzero(rows)[:, None], order] = nexts - begins[rows][:, order]
    offsets = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
    # In the order of the text: prefix, middle, suffix.
    lengths, sources = lengths[:, [0, 2, 1]], (first[:-1, None] + begins)[:, [0, 2, 1]]
    starts = offsets[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    text = np.empty(offsets[-1], dtype=np.uint8)
    for block, places in _places(starts.ravel(), (sources - starts).ravel(), len(text)):
        text[block] = data[places]
    restored = _texts(text, offsets)
    return pc.if_else(outputs.is_null(), pa.scalar(None, pa.string()), restored) if outputs.null_count else restored
