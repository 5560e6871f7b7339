"""Chat texts, pseudonyms, vector search and the two classifiers."""

from __future__ import annotations

import random
import re

import numpy as np

from stocksmith.llm import chat, pseudonyms, quality, toxicity, vector_search


def test_only_maximal_conversations_are_rendered(spark):
    turns = [("system", "Be kind"), ("user", "Hi"), ("assistant", "Hello"), ("user", None), (None, "Bye")]  # made-up chat turns
    logs = [(conv, turn, *turns[turn], "x") for conv, length in ((1, 2), (2, 5), (3, 3), (4, 5)) for turn in range(length)]
    logs += [(5, 0, "user", "Hi", "x"), (5, 0, "user", "Hi", "x"), (6, None, "user", "Hey", "x"), (10, None, "user", "Hi", "x"), (None, 1, "user", "Hi", "x")]
    logs += [(7, turn, "user", f"turn {turn}", "x") for turn in range(600)] + [(8, turn, "user", f"turn {turn}", "x") for turn in range(300)]
    logs += [(9, turn + 1, "user", f"turn {turn}", "x") for turn in range(280)]  # numbered from 1
    found = chat.render(spark.createDataFrame(logs, "conv_id long, turn long, role string, text string, part string"))
    rows = {r.conv_id: r for r in found.collect()}
    assert found.count() == len(rows) and sorted(rows) == [2, 5, 6, 7]
    assert rows[7].n_turns == 600 and re.findall(r"turn (\d+)", rows[7].text) == [str(i) for i in range(600)]
    assert rows[5].text == "<|im_start|>user\nHi<|im_end|>\n"
    assert rows[2].text.endswith("<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nBye<|im_end|>\n")
    assert chat.render(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data: none of it belongs to anyone
    text = "Card 4111 1111 1111 1111, 4111111111111111, not 4111111111111112; a.Bee7@mail.example, 2024-02-29, not 2023-02-29, 10.0.0.255, not 10.0.0.256, +1 (212) 555-0142, 078-05-1120, GB82 WEST 1234 5698 7654 32."
    rows = spark.createDataFrame([(1, text, "x"), (2, f"{text} again", "x"), (3, None, "x"), (3, "", "x")], "doc_id long, text string, n_replaced string")
    first, second, *odd = pseudonyms.pseudonymise(rows, b"key").collect()
    assert second.text == f"{first.text} again" and first.n_replaced == 8
    assert [(r.text, r.n_replaced) for r in odd] == [(None, 0), ("", 0)]
    assert re.sub(r"\d", "9", first.text).count("9999 9999 9999 9999") == 1
    cards = re.findall(r"Card ([\d ]+), (\d+)", first.text)[0]
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111" and pseudonyms.luhn_digit(cards[1][:-1]) == cards[1][-1]
    for same in ("not 4111111111111112", "not 2023-02-29", "not 10.0.0.256", "@mail.example"):
        assert same in first.text
    other = pseudonyms.Pseudonymiser(b"other key")
    assert other.replace(text)[0] != first.text
    assert sorted(other.permute(i, 1000, "n") for i in range(1000)) == list(range(1000))


def test_pseudonyms_for_many_ways_to_write_a_value():
    # made-up personal data: none of it belongs to anyone
    pseudonymiser = pseudonyms.Pseudonymiser(b"key")
    phones = ["(212) 555-0147", "212-555-0147", "1-212-555-0147", "+1 212 555 0147", "020 7946 0958", "(020) 7946 0958", "+44 20 7946 0958", "0044 20 7946 0958", "+33 6 12 34 56 78", "+33612345678", "06 12 34 56 78"]
    dates = ["12/31/1999", "31/12/1999", "31.12.1999", "1999-12-31", "1999-12-31T10:00:00", "3.5.1990", "5/3/1990"]
    for value in [*phones, *dates, "3782 822463 10005", "3782-822463-10005"]:
        new, replaced = pseudonymiser.replace(f"See {value}, 3 times.")
        assert replaced == 1 and value not in new, value
        assert re.sub(r"\d+", "9", new) == re.sub(r"\d+", "9", f"See {value}, 3 times."), value
        assert pseudonymiser.replace(new)[1] == 1, new
    digits = [re.sub(r"\D", "", pseudonymiser.replace(phone)[0]) for phone in phones]
    assert len({x[-10:] for x in digits[:4]}) == len({x[-10:] for x in digits[6:8]}) == len({*digits[8:10]}) == 1
    for same in ("13/32/1999", "3782 822463 10006", "112-555-0147", "10.0123456789", "1 000 000 000", "version 1.2.3"):
        assert pseudonymiser.replace(same) == (same, 0)


def test_top_k_equals_all_products(spark):
    source = np.random.default_rng(2)
    vectors = source.integers(-4, 5, (3000, 12)).astype(float)
    vectors[100:1100] = vectors[7]  # many ties
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(9000, None), (9001, []), (9002, [float("nan")] * 12), (9003, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    expected = set()
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    few = table.where("vec_id < 3")
    assert vector_search.top_k(few, few, 5).count() == 6
    assert vector_search.top_k(few.limit(0), few, 5).count() == 0


def _labelled(source: random.Random, marked: str) -> tuple[list[str], list[int]]:
    """Made-up texts; those with label 1 hold a few words that begin like `marked`."""
    texts, labels = [], []
    for i in range(600):
        words = ["".join(source.choices("abcdefgh", k=source.randint(2, 6))) for _ in range(source.randint(5, 150))]
        for _ in range(3 * (i % 2)):
            words.insert(source.randrange(len(words)), marked + "".join(source.choices("abc", k=2)))
        texts.append(" ".join(words))
        labels.append(i % 2)
    return texts, labels


def test_toxicity_on_held_out_texts(spark):
    texts, labels = _labelled(random.Random(1), "zork")
    model = toxicity.train(texts[:450], labels[:450], epochs=12)
    scores = toxicity.ToxicityScorer(model).score(texts[450:])
    assert np.mean((scores >= 0.5) == np.array(labels[450:])) >= 0.9
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, texts[1] * 50, "x")], "doc_id long, text string, score string")
    assert [round(r.score, 6) for r in toxicity.score(rows, model).collect()][:2] == [0, 0]
    assert toxicity.score(rows.limit(0), model).count() == 0


def test_quality_on_held_out_texts(spark):
    texts, labels = _labelled(random.Random(2), "zork")
    texts = [text if label else text.replace(" ", "## ") for text, label in zip(texts, labels)]
    model = quality.train(texts[:450], labels[:450])
    scores = quality.QualityScorer(model).score(texts[450:])
    assert np.mean((scores >= 0.5) == np.array(labels[450:])) >= 0.95
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate([*texts[:60], None, ""])], "doc_id long, text string, label string")
    marks = spark.createDataFrame([(i, label) for i, label in enumerate(labels[:60])] + [(None, 1), (3, None), (4, 1), (4, 0)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, marks)).collect()
    assert [r.score for r in scored[-2:]] == [0, 0]
    assert {r.score for r in quality.score(docs, quality.fit(docs, marks.limit(0))).where("text != ''").collect()} == {0.5}
