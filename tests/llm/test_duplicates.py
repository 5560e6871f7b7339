"""Near-duplicates, shared lines and benchmark passages against plain restatements."""

from __future__ import annotations

import random
from collections import Counter

from stocksmith.llm import decontamination, line_dedup, near_dedup

DOCS = "doc_id long, text string, source string, component string"


def _made_up(source: random.Random, words: int) -> list[str]:
    return ["".join(source.choices("abcdefgh", k=4)) for _ in range(words)]


def test_near_duplicates_equal_all_pairs(spark):
    source, texts = random.Random(1), [None, "", "  ", "One two", "one  TWO", "one two three"]
    for _ in range(12):
        base = _made_up(source, 60)
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[source.randrange(60)] = "edited"
            texts.append(" ".join(copy))
    rows = [(100 + i, text, "s", "kept") for i, text in enumerate(texts)]
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    lowest = {doc: doc for doc in sets}
    for _ in sets:  # spread the smallest id over links until nothing changes
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
        if all(lowest[lowest[a]] == lowest[a] for a in sets):
            break
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        doc: (len(sets[doc]), lowest[doc], lowest[doc] == doc) for doc in sets
    }


def test_near_duplicates_of_nothing_and_without_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d e f", "s", ""), (1, "a b c d e f", None, ""), (1, "a b c d e f", "s", "")], DOCS)
    assert near_dedup.near_duplicates(rows.limit(0)).count() == 0
    assert all(r.kept for r in near_dedup.near_duplicates(rows).collect())


def test_shared_lines_go_and_copies_stay(spark):
    notice = "All rights reserved by the makers"
    rows = [(i, f"Text number {i} has a line of its own here\n{notice}\n\nand an end of its own: {i}", f"site{i % 6}", "") for i in range(12)]
    rows += [(100 + i, "A whole text that many sites copied\nand its second line", f"site{i}", "") for i in range(9)]
    rows += [(200, None, "site1", ""), (201, "", None, ""), (201, f"only four sites\n{notice}", None, "")]
    rows += [(300 + i, f"Long enough own words of text {i} stand here\nFour sites have this line", f"site{i}", "") for i in range(4)]
    kept = {(r.doc_id, r.source): r.text for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(kept) == len({(r[0], r[2]) for r in rows})
    assert kept[(3, "site3")] == "Text number 3 has a line of its own here\n\nand an end of its own: 3"
    assert kept[(104, "site4")] == "A whole text that many sites copied\nand its second line"
    assert kept[(200, "site1")] is None
    assert kept[(302, "site2")].endswith("Four sites have this line")
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_short_pages_lose_long_menus(spark):
    menu = "\n".join(f"Menu entry {i} that every site has" for i in range(20))
    article = "An article that many sites copied\nand its second line"
    rows = [(i, f"{menu}\nPage {i} is short", f"site{i}", "") for i in range(6)]
    rows += [(10 + i, f"{article}\n{menu.splitlines()[0]}", f"site{i}", "") for i in range(6)] + [(20, menu, "site1", "")]
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {i: f"Page {i} is short" for i in range(6)} | {10 + i: article for i in range(6)} | {20: ""}


def test_passages_are_found_at_any_place(spark):
    source = random.Random(5)
    items = [(i, " ".join(_made_up(source, 7 + 6 * i))) for i in range(9)]
    filler = [" ".join(_made_up(source, 50)) for _ in range(9)]
    rows = [(i, f"{filler[i]} {text.upper().replace(' ', ', ')}! {filler[-i]}", "s", "") for i, text in items]
    one_word_off = items[8][1].split()
    one_word_off[1] = "other"
    rows += [(50, filler[0], "s", ""), (51, None, "s", ""), (52, "", "s", ""), (53, items[8][1], "s", ""), (54, " ".join(one_word_off), "s", "")]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short"), (None, "x")], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(rows, DOCS), benchmark).collect()
    places = {r.doc_id: [(p.item_id, p.first_word) for p in r.passages] for r in found}
    assert places == {i: [(i, 50)] for i in range(9)} | {50: [], 51: [], 52: [], 53: [(8, 0)], 54: [(8, 0)]}
    assert decontamination.find_passages(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).count() == len(rows)


def test_edited_passages_are_found_down_to_the_similarity():
    source = random.Random(6)
    items = [_made_up(source, length) for length in (40, 95, 100, 191, 200) for _ in range(40)]
    finder = decontamination.PassageFinder(list(range(len(items))), [" ".join(x) for x in items], 5, 0.8)
    texts = []
    for item in items:
        run = (len(item) - 4) // 9 - 4  # replacing one more word would leave a similarity below 0.8
        begin = source.randrange(5, len(item) - run - 5)
        texts.append(" ".join([*_made_up(source, 30), *item[:begin], *_made_up(source, run), *item[begin + run :], *_made_up(source, 30)]))
    found = finder.find(texts)
    assert [{i: first for i, (_, first) in x.items()} for x in found] == [{i: 30} for i in range(len(items))]


def test_passages_cut_off_by_the_ends_of_a_text_are_found():
    item, filler = _made_up(random.Random(7), 40), _made_up(random.Random(8), 20)
    finder = decontamination.PassageFinder([1], [" ".join(item)], 5, 0.8)
    texts = [item[:-1], item[1:], item[2:-2], [*filler, *item[:-3]], [*item[3:], *filler], item[:20]]
    found = finder.find([" ".join(text) for text in texts])
    assert found == [{1: (35 / 36, 0)}, {1: (35 / 36, 0)}, {1: (32 / 36, 0)}, {1: (33 / 36, 20)}, {1: (33 / 36, 0)}, {}]


def test_short_and_unspaced_passages_are_found():
    items = ["Who wrote it?", "no", "光合作用在哪里进行？", "Name the largest moon"]  # made-up benchmark questions
    finder = decontamination.PassageFinder([1, 2, 3, 4], items, 5, 0.8)
    texts = ["no one knows who wrote it, or who wrote it first", "我们知道光合作用在哪里进行？在叶子里", "Name the largest", "moon of them", "光合作用", "name the LARGEST moon", None]
    assert finder.find(texts) == [{1: (1.0, 3)}, {3: (1.0, 4)}, {}, {}, {}, {4: (1.0, 0)}, {}]


def test_fingerprints_lead_to_what_an_exact_search_finds():
    source = random.Random(9)
    items = [_made_up(source, length) for length in (14, 30, 60, 120, 240) for _ in range(60)]
    finder = decontamination.PassageFinder(list(range(len(items))), [" ".join(x) for x in items], 5, 0.8)
    expected = found = 0
    for i, item in enumerate(items):
        changed = source.randrange(len(item) // 10 + 1)
        begin, kind = source.randrange(len(item) - changed), source.randrange(3)
        edited = [*item[:begin], *_made_up(source, changed * (kind > 0)), *item[begin + changed * (kind < 2) :]]  # cut, replaced or put in
        text = [*_made_up(source, 20), *edited, *_made_up(source, 20)]
        wanted, own = _shingle_counts(item), _shingle_counts(text)
        best = max(_likeness(wanted, _shingle_counts(text[at : at + len(item)])) for at in range(len(text) - len(item) + 1)) if wanted & own else 0
        expected += best >= 0.8
        found += best >= 0.8 and i in finder.find([" ".join(text)])[0]
    assert expected > 150 and found >= 0.99 * expected


def _shingle_counts(words):
    return Counter(zip(*(words[i:] for i in range(5))))


def _likeness(one, other):
    return (one & other).total() / (one | other).total()
