import random
import re
import unicodedata

from rivulet.llm.toxicity import HOMOGLYPHS, SUBSTITUTES, Lexicon, Scorer, fit_lexicon, fold, phrases, score_toxicity
from tests.llm.texts import table


def corpus(n):
    """Made-up documents; toxic ones hold an invented insult, often disguised."""
    rnd = random.Random(4)
    words = ["grobel", "lantik", "morsun", "pelwade", "quintor", "snarfish", "velmot"]
    docs, labels = [], []
    for i in range(n):
        text = [rnd.choice(words) for _ in range(rnd.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            text.insert(rnd.randrange(len(text)), rnd.choice(["snarfer", "Snarfers", "sn4rfer", "ѕnаrfеr"]))
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(400)
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(None, 1), (1, None), (9_999, 1)], "doc_id long, toxic int")
    lexicon = fit_lexicon(table(spark, docs), known)
    got = {r["doc_id"]: r["score"] >= 0.3 for r in score_toxicity(table(spark, docs), lexicon).collect()}
    assert [got[i] == bool(toxic) for i, toxic in labels if i % 4 == 0].count(False) == 0


def test_copies_of_a_long_toxic_text_do_not_hide_the_insults(spark):
    """Made-up rare words, with more beginnings than all else, in near copies and in exact copies."""
    rnd = random.Random(5)
    rare = [first + "".join(rnd.choices("bcdeghjkoquwxy", k=11)) for first in "qz" for _ in range(800)]
    docs, labels = corpus(200)
    near = [(1_000 + i, " ".join([*rare[:800], f"grobel {i}"])) for i in range(60)]
    exact = [(2_000 + i, " ".join(rare[800:])) for i in range(60)]
    labels += [(i, 1) for i, _ in near + exact]
    lexicon = fit_lexicon(table(spark, docs + near + exact), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scorer = Scorer(lexicon)
    assert scorer.score("grobel snarfer lantik") >= 0.3
    assert not any(scorer.score(word) for word in rare[800:])


def test_exceptions_frequency_and_length():
    scorer = Scorer(Lexicon({" snar": 5.0, " mor+": 4.0}, [" snarfish "]))
    assert scorer.score("a snarfish") == 0 < scorer.score("a snarfer") and scorer.score("morsun") == 0 < scorer.score("morsun morsun")
    assert scorer.score("snarfer " + "a " * 5_000) < scorer.score("snarfer a")
    assert scorer.score("") == 0 == Scorer(Lexicon({}, [])).score("snarfer")


def test_folding():
    assert fold("Th1s, ЅCUM!! 12 $tar 4 x$$$") == " this scum star x "


def test_phrases_of_a_text():
    assert phrases("") == phrases("12 - 3") == set()
    assert phrases("ab abcd abce") == {" ab ", " abcd ", " abce ", " abc", " abc+", " abcd", " abce"}
    assert phrases("abc " * 2 + "x " * 398) == {" abc ", " x ", " abc", " abc+"}
    assert phrases("abc " * 2 + "x " * 399) == {" abc ", " x ", " abc"}
    assert max(phrases("abcdefghijkmnop"), key=len) == " abcdefghijkmnop " and " abcdefghijkm" in phrases("abcdefghijkmnop")
    assert " abcdefghijkmn" not in phrases("abcdefghijkmnop")


def test_folding_follows_its_rules_on_odd_texts():
    """Made-up texts of letters, signs, line breaks, look-alikes and letters that NFKC takes apart."""
    letter = r"[^\W\d_]"
    signs = re.compile(rf"(?<={letter})[0134578@$!]+(?={letter})|(?<![^\W_])[0134578@$]+(?={letter}{{2}})")

    def by_rules(text):
        text = "".join(HOMOGLYPHS.get(c, c).replace("l", "i") for c in unicodedata.normalize("NFKC", text).lower())
        text = signs.sub(lambda m: "".join(SUBSTITUTES[c] for c in m[0]), text)
        return " " + " ".join(re.findall(f"{letter}+", text)) + " "

    rnd = random.Random(6)
    for letters in ("abLl1!$@037 _-.\n\r\t\x00\x1c", "abLl1!$@03 _-\n\x85é٣ßİſ²ﬁаОνΣ\u2028\u0301"):
        for _ in range(20_000):
            text = "".join(rnd.choices(letters, k=rnd.randrange(10)))
            assert fold(text) == by_rules(text), ascii(text)


def test_empty_tables_nulls_and_labels_of_one_kind(spark):
    docs = table(spark, [(1, None), (2, ""), (None, "x " * 50_000)])
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert fit_lexicon(docs, known) == Lexicon({}, [])
    scores = score_toxicity(docs, Lexicon({" x": 5.0}, [])).collect()
    assert [r["score"] > 0 for r in sorted(scores, key=lambda r: r["doc_id"] or 9)] == [False, False, True]
    assert score_toxicity(docs.limit(0), Lexicon({}, [])).count() == 0
