"""Small made-up document tables with repeated passages, odd characters, nulls and ties."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, id string, shard long, bucket int"


def passages(seed: int, n_docs: int = 60, words: int = 40) -> list[tuple[int, str | None]]:
    """Documents built from a few shared passages and words of their own."""
    rnd = random.Random(seed)
    vocabulary = ["Ant", "bee", "cöw", "DOG", "e1", "f,", "gnu", "h-h", "ibis", "jay", "漢", "kiwi"]
    shared = [[rnd.choice(vocabulary) for _ in range(rnd.randrange(10, 90))] for _ in range(5)]
    docs = []
    for i in range(n_docs):
        parts = []
        for _ in range(rnd.randrange(5)):
            piece = rnd.choice(shared)
            a = rnd.randrange(len(piece))
            parts += piece[a:] if rnd.random() < 0.5 else [rnd.choice(vocabulary) for _ in range(rnd.randrange(words))]
        docs.append((i, rnd.choice([" ", "  ", "\n", " \t"]).join(parts)))
    odd = [None, "", " ", "\n\t ", "one", "one", "a" * 50_000, "same words " * 3_000, "　wide\x1cspaces here"]
    return docs + [(n_docs + i, text) for i, text in enumerate(odd)]


def table(spark: SparkSession, docs: list[tuple[int, str | None]]):
    """The documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 3) for i, t in docs], SCHEMA).repartition(5)
