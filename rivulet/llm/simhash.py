"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

Every 64-bit fingerprint lies within the covering radius of some code word of a perfect code. A
fingerprint at most ``max_bits`` away is then within that radius plus ``max_bits`` of the same code
word. So each fingerprint is stored at the code word that covers it, replicated to all code words
within the larger distance, and compared only with those stored there.

The code is a product of perfect codes over separate bits; bits outside of them are free and do not
take part in the choice of anchors. Distances to code words are counted per part: only errors
beyond a part's own radius use up ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rivulet.llm.wordhash import slices
from rivulet.operators.graph import connected_groups
from rivulet.session import ensure_checkpoint_dir


class PerfectCode(NamedTuple):
    """A cyclic code whose balls of ``radius`` fill the space of ``length`` bits exactly."""

    length: int
    generator: int
    radius: int


# The binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = PerfectCode(23, 0b110001110101, 3)
# 2**24 anchors, and about 60 replicas of a fingerprint for two bits.
ANCHOR_CODE = (GOLAY, GOLAY)


@cache
def _syndromes(code: PerfectCode) -> np.ndarray:
    """Remainder of each single bit's polynomial by the generator."""
    check = code.generator.bit_length() - 1
    out, value = [], 1
    for _ in range(code.length):
        out.append(value)
        value <<= 1
        if value >> check:
            value ^= code.generator
    return np.array(out)


@cache
def _errors(code: PerfectCode, beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns that lead from a value to the code words within ``radius + beyond``.

    They depend on the value's syndrome only: ``patterns[first[s] : first[s] + counts[s, left]]``
    are those that exceed the radius by ``left`` bits or fewer.
    """
    bits = _syndromes(code)
    sets = [c for n in range(code.radius + beyond + 1) for c in combinations(range(code.length), n)]
    pattern = np.array([sum(1 << b for b in c) for c in sets])
    syndrome = np.array([int(np.bitwise_xor.reduce(bits[list(c)])) if c else 0 for c in sets])
    excess = np.maximum([len(c) - code.radius for c in sets], 0)
    order = np.lexsort((excess, syndrome))
    size = 1 << (code.generator.bit_length() - 1)
    counts = np.stack([np.bincount(syndrome[excess <= left], minlength=size) for left in range(beyond + 1)], axis=1)
    return pattern[order] | excess[order] << 32, np.cumsum(counts[:, -1]) - counts[:, -1], counts


def _syndrome(code: PerfectCode, values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), dtype=np.int64)
    for bit, remainder in enumerate(_syndromes(code)):
        out ^= (values >> bit & 1) * remainder
    return out


def anchors(fingerprints: np.ndarray, beyond: int, codes: tuple[PerfectCode, ...] = ANCHOR_CODE) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within the covering radius plus ``beyond`` of each fingerprint.

    Returns (index of the fingerprint, anchor) pairs. With ``beyond=0`` each fingerprint has
    exactly one.
    """
    rest = fingerprints.astype(np.uint64)
    row, anchor = np.arange(len(rest)), np.zeros(len(rest), dtype=np.int64)
    left = np.full(len(rest), beyond)
    for code in codes:
        part = (rest & np.uint64((1 << code.length) - 1)).astype(np.int64)
        rest = rest >> np.uint64(code.length)
        patterns, first, counts = _errors(code, beyond)
        syndrome = _syndrome(code, part)[row]
        times = counts[syndrome, left]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        chosen = patterns[np.repeat(first[syndrome], times) + within]
        row, anchor, left = np.repeat(row, times), np.repeat(anchor, times), np.repeat(left, times) - (chosen >> 32)
        check = code.generator.bit_length() - 1
        anchor = anchor << (code.length - check) | (part[row] ^ chosen & 0xFFFFFFFF) >> check
    return row, anchor


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words.

    A-Z is lower-cased and words are split at ASCII white space; a text of fewer words than a
    shingle is one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    starts = [0, *ends[: len(last) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (last - 1).tolist())], dtype="<u8")
    ones = sum(
        np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for at in range(0, len(hashes), 4096)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2,
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Returns one row per input row: the id, ``fingerprint`` (its 64 bits as a long) and
    ``component_id``, the smallest id of the group. Texts without words, null ones included, have
    fingerprint 0 and are linked like others. A null id never names a group unless the group has no
    other; rows that repeat an id are separate members. Other columns have no influence.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Written once: the fingerprints are read again for the links and for the result.
    prints = plain.mapInArrow(_fingerprints(shingle), StructType().add("id", id_type).add("fingerprint", LongType())).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    # Written once: the groups read the links several times.
    links = fingerprint_links(distinct, max_bits).checkpoint()
    groups = connected_groups(links, "a", "b", node_name="fingerprint", group_name="group")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint")).checkpoint()
    least = labelled.groupBy("group").agg(F.min("least").alias("component_id"))
    names = labelled.join(least, "group").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values that differ in ``max_bits`` bits or fewer.

    There are far more replicas than fingerprints, which Spark can't foresee: it would judge them small
    enough to broadcast and collect them all. So the join is asked to shuffle both sides.
    """
    homes = distinct.mapInArrow(_anchor_rows(0), "anchor long, a long")
    replicas = distinct.mapInArrow(_anchor_rows(max_bits), "anchor long, b long")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return homes.join(replicas.hint("merge"), "anchor").where(near).select("a", "b")


def _fingerprints(shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    return run


def _anchor_rows(beyond: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            for at in range(0, len(prints), 2_000):
                part = prints[at : at + 2_000]
                row, anchor = anchors(part.view(np.uint64), beyond)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], names=["anchor", "a" if beyond == 0 else "b"])

    return run
