"""Near-duplicate groups and repeated passages against brute-force versions."""

import random
import re

import pytest

from strata.llm.jaccard import near_duplicates
from strata.llm.substrings import remove_repeats

#: The last columns clash with names that the jobs use themselves.
SCHEMA = "doc_id long, text string, lang string, component_id string, text_key string"


def made_up_texts(seed=3):
    """Invented word sequences with copies, near copies, runs, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Ra", "tu", "é") for b in ("n", "s", "ta", "vo", "")]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = draw(40), []
    for i in range(120):
        words = draw(rng.choice([0, 1, 3, 12, 13, 14, 60, 200]))
        if i % 4 == 1:
            at = rng.randrange(len(words) + 1)
            words = words[:at] + passage[rng.randrange(20):] + words[at:]
        if i % 4 == 2 and len(texts) > 5:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(4)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if i % 10 == 3:
            words += ["the"] * rng.randrange(9, 40) + draw(3)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += ["", " \n", "Only", "only", "a b c", "A B C", passage[0] + " " + passage[1], " ".join(draw(20_000))]
    rows = [(i * 3, text, "xx", "?", "!") for i, text in enumerate(texts)]
    return rows + [(500_000, None, None, None, None), rows[5], rows[9]]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_components(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    low = {doc_id: doc_id for doc_id in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {doc_id: (len(own), low[doc_id]) for doc_id, own in sets.items()}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up_texts()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), size, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, size, percent)


def brute_removal(rows, size):
    first = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(first.get(window, doc_id), doc_id)
    kept = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc_id for k in range(size)}
        kept[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


@pytest.mark.parametrize("size", [1, 5, 13, 50])
def test_removed_words_equal_those_of_all_windows(spark, size):
    rows = made_up_texts(size)
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), size).collect()
    assert len(got) == len(rows)
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute_removal(rows, size)


def test_tables_without_rows_or_ids(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(nothing).count() == remove_repeats(nothing).count() == 0
    same = " ".join("abcdefghijklmnopqrs")
    rows = spark.createDataFrame([(None, same, "", "", ""), (7, same, "", "", ""), (8, None, "", "", "")], SCHEMA)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()} == {(None, None), (7, 7), (8, 8)}
    assert {(r.row.doc_id, r.n_removed) for r in remove_repeats(rows).collect()} == {(None, 0), (7, 0), (8, 0)}
