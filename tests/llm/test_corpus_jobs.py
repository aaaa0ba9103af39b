"""The other corpus jobs on small invented rows, odd ones included."""

import random

import numpy as np

import corpus_pipeline
from strata.llm import decontamination, fixity, languages, packing, toxicity, url_filters, vectors

SCHEMA = "doc_id long, text string, lang string, score string"
#: Texts that any job must take: null, blank, marks only, and a very long word.
ODD = [(900, None, None, None), (901, "", None, None), (902, " \n", "xx", None), (903, "?!", "xx", None), (904, "a" * 100_000, None, None), (None, "some text", None, None)]


def invented(rng, parts, count):
    return " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(count))


def test_toxic_and_misspelled_terms(spark):
    rng, parts = random.Random(1), ["ka", "lo", "mi", "ra", "tu", "ne"]
    # "grumblewort" is a made-up insult.
    texts = [invented(rng, parts, 30) + (" you grumblewort " if i % 4 == 0 else " ") + invented(rng, parts, 9) for i in range(200)]
    rows = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)] + ODD, SCHEMA)
    model = toxicity.fit(rows, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, texts[1] + " you grumblewrot"), (2, texts[2]), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(new, model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3])
    assert toxicity.context_factor('he said "grumblewort" to'.split(), 2) < toxicity.context_factor("you grumblewort".split(), 1)


def test_languages(spark):
    rng, parts = random.Random(2), {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "keit"]}
    rows = [(i, invented(rng, parts[lang], 40), lang, "") for i, lang in enumerate(["aa", "bb"] * 30)]
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    got = {r.doc_id: r.lang_pred for r in languages.predict(table.select("doc_id", "text"), languages.fit(table.where("doc_id < 40"))).collect()}
    assert all(got[doc_id] == lang for doc_id, _, lang, _ in rows)
    assert {got[i] for i in (900, 901, 902, 903)} == {"und"}


def test_packing_keeps_every_token_within_budget(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, "w " * rng.randrange(300), "", "") for i in range(300)] + ODD[:4], SCHEMA)
    got = packing.pack(rows, budget=256, longest=128, buckets=4).toPandas()
    assert got.n_tokens.sum() == sum(r.text.count("w") + (r.text == "?!") * 2 for r in rows.collect() if r.text)
    assert (got.n_tokens <= got.bucket).all() and (got.groupby(["bucket", "share", "batch"]).bucket.sum() <= 256).all()


def test_buckets_have_the_least_padding():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 12, 20]), np.array([5, 1, 9, 2, 7, 1])
    cost = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))
    assert cost(packing.best_buckets(lengths, counts, 3)) == min(cost([*inner, 20]) for inner in combinations(lengths[:-1].tolist(), 2))


def test_leaks_are_found_inside_long_texts(spark):
    rng, parts = random.Random(4), ["ka", "lo", "mi", "ra", "tu", "ne", "so", "vi"]
    items = [(i, invented(rng, parts, 20) + ". " + invented(rng, parts, 6) + ".") for i in range(40)]
    rows = [(i, invented(rng, parts, i * 7) + " " + (items[i][1].upper() if i % 3 == 0 else "") + " " + invented(rng, parts, 50), "", "") for i in range(40)]
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(rows + ODD, SCHEMA), benchmark).collect()}
    assert got == {(i, i) for i in range(0, 40, 3)}


def test_blocked_pages_block_their_aliases(spark):
    urls = ["http://a.net/x", "http://b.com/x", "http://c.com/y", "http://example.net/en/1", "http://d.net/z", "http://E.com/q?r", None, "no url"]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    redirects = spark.createDataFrame([(urls[1], urls[0]), (urls[2], urls[3]), (urls[2], urls[4]), (None, urls[5])], "source string, target string")
    got = {r.page_id: r.verdict for r in url_filters.filter_urls(pages, redirects).collect()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "allow"}


def test_links_that_pages_declare(spark):
    from urllib.parse import urljoin

    base = "https://a.com/x/y.html?q=1#top"
    targets = ["http://b.com/1", "//c.com/2", "/3", "4.html", "../5", "./6?a=../b", "?p=7", "../../../8/", "z/..", "mailto:x", "a:b/c"]
    forms = ['<link rel="canonical" href="{}">', "<LINK HREF='{}' data-x=1 REL=canonical />", '<meta content="0; URL={}" http-equiv=Refresh>']
    rows = [(base, f"<p>{form.format(target)}</p>") for form in forms for target in targets]
    none = [(base, '<link rel="next" href="/n">'), (base, "<link rel=canonical>"), (base, None), (None, rows[0][1]), ("no url", rows[2][1]), (base, '<a rel="canonical" href="/n">')]
    got = url_filters.links_in_pages(spark.createDataFrame(rows + none, "url string, html string")).collect()
    assert sorted(r.target for r in got) == sorted(urljoin(base, target) for target in targets * 3)
    at_root = spark.createDataFrame([("http://a.com", '<link href="b?x=1&amp;y=2#c" rel="canonical">')], "url string, html string")
    assert [tuple(r) for r in url_filters.links_in_pages(at_root).collect()] == [("http://a.com", "http://a.com/b?x=1&y=2")]


def test_verdicts_equal_a_walk_over_all_links(spark):
    rng = random.Random(8)
    hosts = ["a.net", "b.com", "example.net", "example.com", "sub.example.com", "c.org", "d.io"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr'])}/{i}" for i in range(150)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(90)]
    pages = spark.createDataFrame([(i, url, f'<link href="{b}" rel="canonical">' if i % 9 == 0 else "") for i, url in enumerate(urls) for b in [urls[i // 2]]], "page_id long, url string, html string")
    ties = {url: {url} for url in urls}
    for a, b in links + [(urls[i], urls[i // 2]) for i in range(0, 150, 9)]:
        joined = ties[a] | ties[b]
        ties |= dict.fromkeys(joined, joined)

    def ruling(url):
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [(len(rule), verdict) for rule, verdict in url_filters.RULES for name, _, begin in [rule.partition("/")] if f".{host}".endswith(f".{name}") and path.startswith(begin)]
        return max(fits)[1] if fits else None

    def verdict(url):
        near = {ruling(other) for other in ties[url]}
        return ruling(url) or ("block" if "block" in near and "allow" not in near else "allow")

    got = url_filters.filter_urls(pages, spark.createDataFrame(links, "source string, target string")).collect()
    assert {r.page_id: r.verdict for r in got} == {i: verdict(url) for i, url in enumerate(urls)}


def test_audit_finds_each_damaged_record(spark):
    rows = [(f"f{i % 3}", i * 9_000, f"record {i}") for i in range(400)] + [("f0", 7, None)]
    copy = [row for row in rows if row[1] != 90_000]
    copy[50] = (*copy[50][:2], "changed")
    tables = [spark.createDataFrame(part, "file string, offset long, payload string") for part in (rows, [*copy, ("f9", 1, "new")])]
    got = {tuple(r) for r in fixity.audit(*tables).collect()}
    assert got == {("f1", 90_000, "missing"), (*copy[50][:2], "changed"), ("f9", 1, "extra")}
    assert fixity.audit(tables[0], tables[0]).count() == 0
    digests = [table.select("file", "offset", fixity.payload_digest(table.payload).alias("digest")) for table in tables]
    assert {tuple(r) for r in fixity.audit(*digests).collect()} == got


def test_vector_links_equal_those_of_all_pairs(spark):
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(300, 16))
    base[100:200] = base[0] + random_.normal(size=(100, 16)) * 0.12
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (1005, base[7].tolist())]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)] + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_equal(rows).collect()}
    all_ = np.vstack((base, base[7]))
    unit = all_ / np.linalg.norm(all_, axis=1)[:, None]
    wanted = (unit @ unit.T >= 0.95).sum(1) - 1
    assert [got[i] for i in [*range(300), 1005]] == wanted.tolist()
    assert all(got[i] == 0 for i in range(1000, 1005))


def with_hot_group(seed, count, dim=64):
    """Unit vectors of which a third are near copies of one, in random order."""
    random_ = np.random.default_rng(seed)
    base = random_.normal(size=(count, dim))
    base[: count // 3] = base[0] + random_.normal(size=(count // 3, dim)) * 0.1
    random_.shuffle(base)
    return (base / np.linalg.norm(base, axis=1, keepdims=True)).astype(np.float32)


def test_graph_search_misses_few_links_beside_a_hot_group():
    for seed in (4, 5, 6):
        unit = with_hot_group(seed, 500)
        found, beam = np.zeros(len(unit)), vectors.BEAM
        for at in range(0, len(unit), 256):
            rows, _, beam = vectors.linked(vectors.Graph(unit), unit[at : at + 256], 0.95, beam)
            found += np.bincount(at + rows, minlength=len(unit))
        assert (found / (unit @ unit.T >= 0.95).sum(1)).mean() >= 0.99


def test_vector_links_of_shards_searched_by_graph(spark):
    unit = with_hot_group(7, 1800)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_equal(rows).collect()}
    wanted = unit @ unit.T >= 0.95
    assert np.mean([(got[i].n_links + 1) / n for i, n in enumerate(wanted.sum(1))]) >= 0.99
    hot = np.flatnonzero(wanted.sum(1) > 1)
    assert {got[i].component_id for i in hot} == {hot[0]}


def test_near_vectors_share_a_landmark_and_others_mostly_do_not():
    random_ = np.random.default_rng(8)
    for lean in (0, 1):  # vectors in all directions, and vectors that lean to a common one
        base = random_.normal(size=(6000, 64)) + lean
        near = base[:1000] + random_.normal(size=(1000, 64)) * 0.25
        unit = [(part / np.linalg.norm(part, axis=1, keepdims=True)).astype(np.float32) for part in (base, near)]
        graph = vectors.landmarks(unit[0][1000:1300], unit[0][1300:1600], 0.95)
        cells, others = (vectors.homes(graph, part) for part in unit)
        assert (cells[:1000, :, None] == others[:, None, :]).any((1, 2)).mean() >= 0.99
        assert (np.bincount(cells.ravel()) ** 2.0).sum() < 0.3 * len(base) ** 2


def test_crowded_landmarks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_NUMBERS", 64 * 50)
    unit = with_hot_group(9, 600)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_equal(rows).collect()}
    wanted = unit @ unit.T >= 0.95
    assert got == {i: (int(hits.sum()) - 1, int(hits.argmax())) for i, hits in enumerate(wanted)}


def test_vectors_link_when_shards_are_empty(spark):
    few = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [-1.0, 0.0]), (5, [1.0, 0.2]), (6, [1.0, 0.0, 0.0])]
    for rows in (few[:5], few):
        got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_equal(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
        assert got == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (0, 4), 5: (2, 1)} | ({6: (0, 6)} if len(rows) > 5 else {})


def test_batches_hold_the_text_of_each_piece(spark):
    texts = {1: "Ein Maß,  zwei\n\tMaße: 12 💡 (x_1)! " * 9, 2: " short\n", 3: "a b c d e f g h"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = corpus_pipeline.pack_batches(spark, rows, "").collect() + packing.pack(rows, budget=64, longest=8).collect()
    assert {r.doc_id: r.text for r in got[:3]} == texts
    for doc_id, text in texts.items():
        assert "".join(r.text for r in sorted(got[3:], key=lambda r: r.piece) if r.doc_id == doc_id) == text
    counted = spark.createDataFrame([(r.text, r.n_tokens) for r in got], "text string, n_tokens int")
    assert counted.where(f"regexp_count(text, r'{packing.TOKEN}') != n_tokens").count() == 0


def test_long_texts_without_letters_have_no_language(spark):
    rng = random.Random(6)
    rows = [(i, " 12  --  34 ".join(invented(rng, ["ka", "lo", "mi"], 5) for _ in range(9)) + "    ", "aa") for i in range(20)]
    filters = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "12345 67890"), (2, "?! -- 12 -- " * 50), (3, "12345 kalomi")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict(new, filters).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("aa", 1.0)}


def test_misspelled_terms_count_though_quoted_once(spark):
    rng, parts = random.Random(7), ["ka", "lo", "mi", "ra", "tu", "ne"]
    # The insults "grumblewort", "grumblewrot" and "snarklebat" are made up for the test.
    extra = {i: " you grumblewort" for i in range(900)} | {i: " you grumblewrot" for i in range(4)} | {i: " you snarklebat" for i in range(10, 18)}
    extra |= {1000: ' he said "grumblewrot"'} | {i: " grumbleworm" for i in [*range(20, 30), *range(1100, 1110)]}
    rows = spark.createDataFrame([(i, invented(rng, parts, 20) + extra.get(i, "")) for i in range(2100)], "doc_id long, text string")
    model = toxicity.fit(rows, spark.createDataFrame([(i, int(i < 900)) for i in range(2100)], "doc_id long, toxic int"))
    assert "snarklebat" in model.words
    assert "grumbleworm" in model.harmless and "grumblewrot" not in model.harmless


def test_cut_documents_keep_their_layout(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [passage, f"Größe:\n\n    if x:\n\t{passage}\n  next  line\n{passage} end\n", "a\n b"]
    rows = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, rows, "").collect()}
    wanted = [texts[0], texts[1].replace(passage, ""), texts[2]]
    assert got == {i: (text, len(text)) for i, text in enumerate(wanted)}
