import random
from hashlib import sha256

import corpus_pipeline
from rivulet.llm.byte_bpe import tokenizer_from_ranks
from rivulet.llm.jobs import tokenizer_file


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs, items, labels, schema=DOCUMENTS, more=()):
    spark.createDataFrame([(i, t, "en", "s", 1, *more) for i, t in docs], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_removes_its_documents_and_keeps_the_others(spark, scratch):
    """Made-up documents: clean ones, copies, near copies, a benchmark text and insulting ones."""
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choice("abcdeimnorstu") for _ in range(6)) for _ in range(3_000)]
    clean = [(i, " ".join(rnd.choices(vocabulary, k=300))) for i in range(60)]
    toxic = [(100 + i, " ".join([*rnd.choices(vocabulary, k=60), "zzgrumpf"])) for i in range(30)]
    near = [(200 + i, text.upper()) for i, text in clean[:5]]
    item = " ".join(rnd.choices(vocabulary, k=30))
    docs = [*clean, *toxic, *near, (300, clean[7][1]), (301, item), (302, None), (303, "")]
    write_tables(spark, scratch, docs, [(1, item)], [(i, 1, int(100 <= i < 200)) for i, _ in docs])
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    groups = [{7, 300}, {302, 303}, *({i, 200 + i} for i in range(5))]
    assert all(len(group & rows.keys()) == 1 for group in groups)
    alone = {i for i, _ in clean} - set().union(*groups)
    assert alone <= rows.keys() and not {301, *range(100, 130)} & rows.keys()
    tokenizer = tokenizer_from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert rows[20]["n_tokens"] == len(tokenizer.encode(dict(docs)[20]).ids)


def test_rows_are_judged_by_their_texts_and_not_by_ids_alone(spark, scratch):
    """Made-up documents that repeat, share an id or have none, with column names the stages use."""
    rnd = random.Random(9)
    item, shared, clean, lost, long = (" ".join("".join(rnd.choices("abcdefgh", k=7)) for _ in range(n)) for n in (40, 60, 60, 60, 60_000))
    toxic = [(100 + i, f"{i} zzgrumpf " + " ".join("".join(rnd.choices("abcdefgh", k=7)) for _ in range(20))) for i in range(30)]
    plain = [(200 + i, " ".join("".join(rnd.choices("abcdefgh", k=7)) for _ in range(60))) for i in range(60)]
    docs = [
        (1, item + " ."), (1, shared), (None, item), (2, clean), (2, clean), (None, clean), (None, lost), (None, lost),
        (3, long), (4, None), (None, ""), (None, "zzgrumpf"), (5, "zzgrumpf again"), (5, "five " + shared[::-1]), *toxic, *plain,
    ]
    labels = [*((i, 1, 1) for i, _ in toxic), *((i, 1, 0) for i, _ in plain)]
    write_tables(spark, scratch, docs, [(1, item)], labels, DOCUMENTS + ", key int, id string, digest string", (1, "x", "y"))
    encoded = corpus_pipeline.run(spark, scratch).collect()
    want = [(1, shared), (2, clean), (None, lost), (3, long), (4, ""), (5, "five " + shared[::-1]), *plain]
    assert sorted((str(r["doc_id"]), r["decoded_sha256"]) for r in encoded) == sorted((str(i), sha256(t.encode()).hexdigest()) for i, t in want)


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
