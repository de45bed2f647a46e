"""License notices, ranked search and source divergence against brute force on small, partly odd rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tableaudit.llm import license_notices, queries, ranked_search, source_divergence
from tableaudit.llm.license_notices import NOTICES, Template, find_notices
from tableaudit.llm.ranked_search import rank_documents
from tests.llm.test_corpus_operators import odd_documents, prose

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def phrase_places(text):
    """(words, {label: places}) by looking at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = {}
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        if found:
            places[label] = found
    return words, places


def best_documents(docs, items, k):
    """(item, rank, doc) by scoring every document for every item."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(i, Counter(term.findall(lower(t)))) for i, t in docs]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(n for *_, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(term.findall(lower(text)))
    out = []
    for item, terms in wanted.items():
        scored = []
        for i, bag, n in bags:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score:
                scored.append((-score, i is not None, i or 0))
        out += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scored)[:k], 1)]
    return out


def word_use(docs, least_docs, top):
    """Rows of the divergence report, from every pair of sources and every term."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(lang or "", source or "", Counter(term.findall(lower(t)))) for lang, source, t in docs]
    out = []
    for lang in {d[0] for d in docs}:
        own = [(s, bag) for l, s, bag in docs if l == lang]
        held = Counter(t for _, bag in own for t in bag)
        kept = [t for t in held if held[t] >= least_docs]
        bags = {s: Counter() for s, _ in own}
        for s, bag in own:
            bags[s].update(bag)

        def shares(bag):
            total = sum(bag[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (bag[t] + 5) // total for t in kept}

        p = {s: shares(bag) for s, bag in bags.items()}
        usual = shares(sum(bags.values(), Counter()))
        for s in bags:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in bags if o != s)
            words = sorted((usual[t] - p[s][t], t.encode()) for t in kept if bags[s][t] and p[s][t] > usual[t])[:top]
            for part, found in (("pair", pairs), ("term", words)):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return out


def texts_with_notices():
    mit = NOTICES[0].text
    return ["Released under the MIT License. The mit-license, GNU General Public License v3; mit license mit license",
            prose(1, 30) + " " + mit + " " + prose(2, 30), mit.replace("any person", "any one natural person"),
            " ".join(mit.split()[:20]), "apache. LICENSE", "MIT", "license mit", "İMIT License"]


def test_named_licenses_match_brute_force_and_notices_are_found(spark):
    docs = odd_documents(spark, texts_with_notices())
    found = find_notices(docs, [*license_notices.PHRASES, *NOTICES])
    assert found.columns == ["doc_id", "n_words", "notices"]
    got = Counter((r["doc_id"], r["n_words"], tuple((n["template"], n["first"]) for n in r["notices"] if n["template"] < 3))
                  for r in found.collect())
    want = Counter()
    for r in docs.collect():
        words, places = phrase_places(r["text"])
        spots = sorted((at, ["mit", "apache", "gpl"].index(label)) for label, found in places.items() for at in found)
        want[r["doc_id"], len(words), tuple((label, at) for at, label in spots)] += 1
    assert got == want
    full = {r["doc_id"]: [n for n in r["notices"] if n["template"] == 3] for r in found.collect()}
    quoted = full[15][0]
    assert (quoted["first"], quoted["share"]) == (30, 1.0)
    assert 0.9 < full[16][0]["share"] < 1.0 and len(full[16]) == 1  # two more words inside don't split the notice
    assert full[17] == []  # a third of the notice is too little


def test_notices_need_their_share_of_the_template(spark):
    words = prose(9, 41).replace(".", "").replace(",", "").split()
    docs = spark.createDataFrame([(1, " ".join(words[:25])), (2, " ".join(words[:15])), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["notices"] for r in find_notices(docs, [Template("own", " ".join(words), 0.5)]).collect()}
    assert [len(found[i]) for i in (1, 2, 3)] == [1, 0, 0]
    assert (found[1][0]["first"], found[1][0]["last"]) == (0, 24)


def test_long_texts_are_searched_in_pieces(spark):
    text = "ab " * 600_000 + "mit license " + "x" * 2_500_000 + " apache license"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_notices(docs).first()
    assert row["n_words"] == 600_005
    assert [(n["first"], n["template"]) for n in row["notices"]] == [(600_000, 0), (600_003, 1)]


@pytest.mark.parametrize("k", [1, 5, 50])
def test_ranked_search_matches_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 500)  # several blocks of queries
    rng = random.Random(k)
    docs = odd_documents(spark, [prose(rng.randrange(60), rng.choice([3, 30, 200])) for _ in range(300)])
    docs = docs.unionByName(docs.limit(3).selectExpr("null doc_id", "text", "lang", "source", "key", "component"))
    items = [(i, prose(i, 25)) for i in range(12)] + [(3, "One"), (90, None), (91, ""), (92, "nothing-like-it ñ"), (None, "the one")]
    queries_ = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, rank_documents(docs, queries_, k=k).collect()), key=repr)
    want = best_documents([(r["doc_id"], r["text"]) for r in docs.collect()], items, k)
    assert got == sorted(want, key=repr)


def test_ranked_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, None), (2, "..")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_documents(docs, items).count() == rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("cells", [8, 1 << 17])
def test_source_divergence_matches_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)  # many blocks, and one
    rng = random.Random(cells)
    rows = [(rng.choice(["en", "en", "xx", None, ""]), f"s{rng.randrange(5)}", prose(rng.randrange(40), 60)) for _ in range(200)]
    rows += [("en", None, None), ("en", "é", "é É ÉÉ"), ("yy", "a", "only here"), ("yy", "b", ""), ("zz", "one", "1 2")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    got = sorted(map(tuple, source_divergence.source_divergence(docs, least_docs=6, top=7).collect()))
    assert got == sorted(word_use(rows, least_docs=6, top=7))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_jobs_match_brute_force_on_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    got = {r["doc_id"]: r for r in queries.license_notices(spark, sf0001).collect()}
    for d in docs:
        words, places = phrase_places(d["text"])
        row, spots = got[d["doc_id"]], sorted(at for found in places.values() for at in found)
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(spots), ",".join(sorted(places)))
        assert (row["first_word"], row["last_word"]) == ((spots[0], spots[-1]) if spots else (None, None))
        assert set(places) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    found = sorted(map(tuple, queries.benchmark_neighbours(spark, sf0001).collect()))
    assert found == sorted(best_documents([(d["doc_id"], d["text"]) for d in docs],
                                          [(i["item_id"], i["text"]) for i in items], 50))
    use = sorted(map(tuple, queries.source_word_use(spark, sf0001).collect()))
    assert use == sorted(word_use([(d["lang"], d["source"], d["text"]) for d in docs], 30, 50))
