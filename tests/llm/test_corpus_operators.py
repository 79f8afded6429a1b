"""Each operator against a plain version, on small tables with odd rows that are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    bpe, jaccard_join, language_id, line_quality, nearest_vectors, passage_quality, personal_data, repeated_text, source_mix,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    copies = [base.replace(" ", "  ", 3), base + " end", prose(2, 60) + "\n" + base]
    return [None, "", " \n\t ", "one", "Two words", base, base, *copies, prose(3, 5000), "é😀 " * 90, "x" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "src" if i % 2 else None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_bpe_round_trip(docs, texts):
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), vocabulary)
    for row in bpe.decode_tokens(encoded.withColumn("ids", F.col("tokens")), vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == exact.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_similar_documents_match_brute_force(docs, texts):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x & y and len(x & y) >= 0.8 * len(x | y):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = jaccard_join.link_similar(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def test_near_copies_of_one_text_match_brute_force(spark):
    """Many edits of one text, some equal, some cut short; most are too far from the text itself."""
    rng, words = random.Random(9), prose(8, 150).split()
    texts = [" ".join(words)]
    for i in range(160):
        edited = list(words)
        for at in rng.sample(range(150), rng.randint(1, 8)):
            edited[at] = rng.choice(["new", "other", ""])
        texts.append(" ".join(edited[: rng.choice([150, 150, 135, 125, 118])]))
        if i % 9 == 0:
            texts.append(texts[-1] + " and so on")
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (WORD.findall(t) for t in texts)]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    rows = jaccard_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_repeats_match_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row in repeated_text.remove_repeats(docs).collect():
        text, gone = data[row.doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert row.n_removed == len(gone)


def test_rows_with_one_id_are_cut_by_their_own_text(spark):
    # passages made up for the test
    shared, own, other = ("".join(f"{word}{n} " for n in range(60)) for word in ("both", "one", "two"))
    rows = [(1, shared + own), (1, other * 2), (None, own[:150] + shared), (None, None), (2, other[:100])]
    got = {(r.doc_id, r.n_bytes): (r.n_removed, bytes(r.kept).decode()) for r in repeated_text.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        (1, len(shared + own)): (len(shared), own),
        (1, len(other * 2)): (len(other * 2), ""),
        (None, 150 + len(shared)): (len(shared), own[:150]),
        (None, 0): (0, ""),
        (2, 100): (0, other[:100]),
    }


def test_quality_measures(docs, texts):
    for row in line_quality.clean_lines(docs).collect():
        words = WORD.findall(texts[row.doc_id] or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_navigation_lines_go(spark):
    text = prose(4, 80) + "\nHome | News | About | Contact\n" + prose(5, 80)
    row = line_quality.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.kept and row.clean_text == prose(4, 80) + "\n" + prose(5, 80)


def test_prose_may_mention_a_template_phrase(spark):
    article = prose(4, 80)[:-1] + " the privacy policy of the town, " + prose(5, 80)
    text = article + "\nBy using this site you accept our privacy policy and terms of use."
    row = line_quality.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.kept and row.clean_text == article


def test_paragraph_breaks_stay(spark):
    text = prose(4, 80) + "\n\n" + prose(5, 80) + "\n"
    row = line_quality.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.kept, row.lost_share, row.n_dup_lines, row.clean_text) == (True, 0.0, 0, text)


def test_overlapping_sources_share_words():
    sizes, members = {"a": 10, "ab": 10, "b": 4}, {"a": ("A",), "ab": ("A", "B"), "b": ("B",)}
    taken = source_mix.route_patterns(sizes, members, {"A": 10, "B": 14}, 2)
    assert taken == {"a": 10, "ab": 10, "b": 4}  # nothing is repeated while fresh text is left
    assert source_mix.capped_targets({"x": 10, "y": 100}, {"x": 1, "y": 1}, 90, 2) == {"x": 20.0, "y": 70.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, ["ab"[i % 2]], 5 + i % 7) for i in range(2000)] + [(3000, None, None), (3001, ["a"], 0)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 2 * r["size"] for r in mixed)
    for name in "ab":
        own = [r for r in mixed if r.sources == [name]]
        assert sum(r.taken for r in own) == pytest.approx(own[0].targets[0], abs=12)


def test_entities_match_plain_patterns():
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True,
            "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choices("a1.2@-+ 5%(", k=rng.randint(0, 40)))
        wanted = [(k, *m.span()) for k, p in forms.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.find_entities(text) == wanted


def test_context_reveals_identifiers(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]  # made up, not credentials
    rows = [(i, f"{prose(i, 9)} api key: {k} {prose(i + 99, 5)}") for i, k in enumerate(keys)]
    rows += [(100, "then my api key: QX-7781-ZZ came"), (101, None)]
    found = {r.doc_id: r.revealed for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[100]] == [(17, 27)] and found[101] == []


def test_one_word_reveals_identifiers(spark):
    """The word before the cue differs each time; keys and passport numbers are made up for the test."""
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]
    rows = [(i, f"{prose(i, 9)[:-1]}{i} passport: {k} {prose(i + 99, 5)}") for i, k in enumerate(keys)]
    rows += [(100, "Passport: X1234567"), (101, "yesterday Passport: X7654321 came")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in personal_data.redact(table).collect()}
    assert (redacted[100], redacted[101]) == ("Passport: [OTHER]", "yesterday Passport: [OTHER] came")


def test_addresses_without_digits_reveal_names(spark):
    """Addresses and user names, all made up for the test, have no digit."""
    names = ["".join(random.Random(i).choices("klmnopqr", k=7)) for i in range(30)]
    rows = [(i, f"{prose(i, 9)} login: {n}@example.org {prose(i + 99, 5)}") for i, n in enumerate(names)]
    rows += [(100, "then login: annleeroot came"), (101, "then annleeroot came")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.revealed] for r in found if r.revealed} == {100: [(12, 22)]}


def test_numbers_with_thousands_of_digits():
    zeros = "0" * 5000
    assert personal_data.find_entities(f"1.2.3.{zeros}4 {zeros}") == [("ip", 0, 5007)]
    assert personal_data.find_entities("9" * 5000 + ".1.1.1") == []


def test_contexts_are_whole_words():
    assert personal_data.contexts("a very " + "x" * 300 + " key: ", 313) == ["key:"]
    assert personal_data.contexts("a very long key: ", 17) == ["very long key:", "long key:", "key:"]


def test_common_words_are_no_patterns(spark):
    """All numbers are made up for the test; "the" stands before many of them, and before many other words."""
    rows = [(i, f"{prose(i, 5)} the {7000000 + i} badge: {8000000 + i} {hashlib.sha1(str(i).encode()).hexdigest()}") for i in range(30)]
    rows += [(100 + i, " ".join(f"the {w}{w}" for w in prose(i, 60).split())) for i in range(30)]
    special = spark.createDataFrame(
        [(w, str(n + i), True) for i in range(30) for w, n in (("the", 7000000), ("badge:", 8000000))], "pattern string, value string, seed boolean"
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert personal_data.drop_common_words(docs, special, frozenset(["the", "badge:"])) == {"badge:"}


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        near = [i for i in np.argsort(-(unit @ unit[query])) if i != query][:5]
        hits += len({r.vec_id for r in found if r.query_id == query} & set(near))
    assert len(found) == 60 and hits >= 54


def test_language_and_quality_learn(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang, letters = [("aa", "abcde"), ("bb", "fghij")][i % 2]
        words = ["".join(rng.choices(letters, k=4)) for _ in range(60)]
        bad = i % 5 == 0
        rows.append((i, " ".join(w + "###" * bad for w in words), lang, int(not bad)))
    rows += [(1000, None, "aa", None), (1001, "12 34", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = {r.doc_id: r for r in language_id.identify_language(table, F.col("doc_id") % 4 == 2).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(400))
    assert found[1000].lang_pred == found[1001].lang_pred == "und"
    scored = passage_quality.score_quality(table, table.select("doc_id", "quality"), F.col("doc_id") % 5 == 1).collect()
    assert len(scored) == len(rows) and all(r.predicted == rows[r.doc_id][3] for r in scored if r.doc_id < 400)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, sources array<string>, size long")
    never = F.lit(False)
    assert source_mix.mix_sources(empty).count() == 0
    assert jaccard_join.link_similar(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert personal_data.redact(empty).count() == 0
    assert line_quality.clean_lines(empty).count() == 0
    assert language_id.identify_language(empty, never).count() == 0
    assert passage_quality.score_quality(empty, empty, never).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, never).count() == 0
