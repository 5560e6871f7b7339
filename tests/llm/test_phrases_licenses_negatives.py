"""Collocations, license scans and hard negatives against plain restatements."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stocksmith.llm import hard_negatives, licenses, phrases, queries

DOCS = "doc_id long, text string, lang string, words string, row string"


def _lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def _plain_collocations(rows, longest, least, covered, keep):
    occurrences, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", _lowered(text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                occurrences[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in occurrences.items():
        candidates = {x: a for x, a in f.items() if len(x) > 1 and a >= least}
        inside = {
            x[i:j] for x, a in candidates.items() for i in range(len(x)) for j in range(i + 2, len(x) + 1) if j - i < len(x) and 100 * a >= covered * f[x[i:j]]
        }
        scored = []
        for phrase, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(result)


def test_collocations_equal_a_count_of_all_phrases(spark):
    source = random.Random(3)
    words = ["New", "york", "Café", "a", "b", "c", "\x1c", "e\tf", "stop.", "go\n", "日本"]
    rows = [(i, " ".join(source.choices(words, k=source.randrange(40))), source.choice(["en", "de", None]), "x", "y") for i in range(120)]
    rows += [(900, None, "en", "", ""), (901, "", None, "", ""), (902, "a b " * 20_000, "en", "", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    for keep in (5, 2000):
        found = [tuple(r) for r in phrases.collocations(docs, 4, 6, 80, keep).collect()]
        assert sorted(found) == _plain_collocations(rows, 4, 6, 80, keep)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_two_passes_find_what_the_sample_missed(spark, monkeypatch):
    passes, count = [], phrases._count
    monkeypatch.setattr(phrases, "SAMPLE_LEAST", 1_000_000)
    monkeypatch.setattr(phrases, "_count", lambda *args: passes.append(args) or count(*args))
    docs = spark.createDataFrame([("a b c d e. b c", "en")] * 7 + [("c d x", "en")], "text string, lang string")
    found = {(r.phrase, r.n) for r in phrases.frequent_phrases(docs, 4, 7).collect()}
    once = ["a", "e", "a b", "d e", "a b c", "c d e", "a b c d", "b c d e", "b c d"]
    assert found == {("", 52), ("b", 14), ("c", 15), ("d", 8), ("b c", 14), ("c d", 8), *((x, 7) for x in once)}
    assert len(passes) == 3  # the sample's and two over all texts


def test_licenses_are_found_by_name_and_by_wording(spark):
    permission = dict(reversed(licenses.NOTICES))["mit"].split()
    inserted = [*permission[:20], "and", "their", "friends", *permission[20:]]
    texts = {
        1: "Released under the MIT License. mit-license; MIT\nLICENSE",
        2: "the GNU General Public License",
        3: " ".join(["made", "up", *permission, "end"]),
        4: " ".join(inserted).upper(),
        5: " ".join(permission[: len(permission) // 2]),
        6: "general public", 7: "license", 8: None, 9: "", 10: "GNU Lesser General Public License or Apache License",
        11: "word " * 50_000 + "mit license " * 3,
    }
    docs = spark.createDataFrame([(i, text, "", "", "") for i, text in texts.items()] + [(1, texts[1], "", "", ""), (None, "mit license", "", "", "")], DOCS)
    found = licenses.find_licenses(docs, licenses.NAMES + licenses.NOTICES).collect()
    spans = {r.doc_id: [(x.label, x.first_word) for x in r.spans] for r in found}
    assert spans == {
        1: [("mit", 3), ("mit", 5), ("mit", 7)], 2: [("gpl", 2)], 3: [("mit", 2)], 4: [("mit", 0)], 5: [], 6: [], 7: [], 8: [], 9: [],
        10: [("lgpl", 1), ("gpl", 2), ("apache", 6)], 11: [("mit", 50_000 + 2 * i) for i in range(3)], None: [("mit", 0)],
    }
    assert len(found) == len(texts) + 2
    assert {r.doc_id: r.n_words for r in found}[11] == 50_006
    assert licenses.find_licenses(docs.limit(0), licenses.NAMES).count() == 0


def test_license_query_reports_the_named_places(spark, data_root):
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = []
    for doc in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowered(doc.text))
        places = [(i, label) for i in range(len(words)) for name, label in names.items() if " ".join(words[i : i + name.count(" ") + 1]) == name]
        expected.append((doc.doc_id, len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted({x for _, x in places}))))
    found = [tuple(r)[:6] for r in queries.license_mentions(spark, f"{data_root}/odd").collect()]
    assert Counter(found) == Counter(expected)


def _plain_negatives(rows, anchors):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    result = []
    for anchor, label, vector in anchors:
        others = sorted((-score(vector, v), i, own) for i, own, v in rows if i != anchor)
        for positive, i, _ in [x for x in others if x[2] == label][:5]:
            near = [(n, -s) for s, n, own in others if own != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            result += [(anchor, i, rank, n, -positive, s) for rank, (n, s) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_equal_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)
    source = random.Random(spread)
    middles = [[source.randrange(-60, 60) for _ in range(6)] for _ in range(5)]
    rows = [(i, i % 4, [float(x * source.randrange(1, 4) + source.randrange(-spread, spread + 1)) for x in source.choice(middles)]) for i in range(500)]
    rows += [(900, 1, [0.0] * 6), (901, 2, [5.0, 3.0]), (902, 1, [1000.0] * 6)]
    odd = [(None, 1, [1.0] * 6), (903, None, [1.0] * 6), (904, 1, None), (905, 1, []), (906, 1, [None, 1.0]), (907, 2, [float("nan"), 1.0]), (908, 3, [float("inf")] * 6)]
    schema = "vec_id long, label int, vector array<double>"
    vectors = spark.createDataFrame(rows + odd + rows[:9], schema)
    anchors = vectors.where("vec_id % 25 = 0 or vec_id > 899")
    found = sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, anchors).collect())
    assert found == _plain_negatives(rows, [r for r in rows if r[0] % 25 == 0 or r[0] > 899])
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
