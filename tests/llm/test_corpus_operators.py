"""Corpus operators against brute-force versions on small, partly odd rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tableaudit.llm import mixing, packing, quality_rules
from tableaudit.llm.main_text import main_text, page_texts
from tableaudit.llm.near_duplicates import link_near_duplicates, shingle_sets
from tableaudit.llm.quality_classifier import fit_quality, quality_score, text_features
from tableaudit.llm.repeated_paragraphs import _bands, paragraph_bounds, repeated_paragraphs
from tableaudit.llm.repeated_passages import remove_repeated
from tableaudit.llm.spot_signatures import fingerprint, likeness
from tableaudit.llm.url_rules import Rule, judge_urls

WORDS = [a + b for a in "ka lo mi ter san dor vel".split() for b in "na ri to pel gus em ix".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice([*WORDS, "the", "of", "and"]) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


def odd_documents(spark, extra=()):
    """Nulls, empty and very long texts, ties, repeated rows and columns whose names clash with internal ones."""
    shared, base = prose(1, 70), prose(2, 150)
    texts = [base, base, base.replace("kana", "miix", 1), prose(3, 40) + " " + shared + " " + prose(4, 30),
             prose(5, 20) + "\n" + shared + prose(6, 10), None, "", " \n\t", "one", "One", "é" * 300, "a" * 500,
             prose(7, 6000), prose(8, 60), *extra]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[5]],
                                 "doc_id long, text string, lang string, source string, key long, component string")


def test_repeated_passages_match_brute_force(spark):
    docs = odd_documents(spark)
    raws = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    uses = Counter(raw[i:i + 200] for _, raw in raws for i in range(len(raw) - 199))
    want = Counter()
    for doc_id, raw in raws:
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - 199):
            if uses[raw[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[doc_id, int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeated(docs).select("doc_id", "n_spans", F.sha2("kept_bytes", 256).alias("h")).collect()
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    base = prose(2, 150).split()
    copies = [" ".join(base[:k] + ["edit"] + base[k + 1:]) for k in range(0, 150, 15)]
    docs = odd_documents(spark, copies)
    second_text = docs.where("doc_id = 13").withColumn("doc_id", F.lit(3).cast("long"))  # an id with two texts joins their groups
    docs = docs.union(second_text)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array([t for _, t in rows]), width)]
    group = {i: i for i, _ in rows}
    for _ in rows:  # smallest id over all links, until nothing changes
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["id"]: r["component"] for r in link_near_duplicates(docs, width=width).collect()}
    assert got == group


def test_repeated_paragraphs_find_the_shared_passage_only(spark):
    passage = ". ".join(prose(k, 12).replace(".", "") for k in range(20, 27)) + "."
    docs = spark.createDataFrame([(1, prose(3, 40) + ". " + passage + " " + prose(4, 30)),
                                  (2, prose(5, 25) + ". " + passage + " " + prose(6, 10)), (3, prose(9, 80)), (4, None)],
                                 "doc_id long, text string")
    found = repeated_paragraphs(docs).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(2, 1)}
    assert sum(len(r["text"].split()) for r in found) >= 60


def test_repeated_lines_form_one_run_over_blank_and_very_short_lines(spark):
    lines = [prose(k, 12).replace(".", "") + "." for k in range(40, 44)]
    passage = "\n" + "\n\n".join(lines[:2]) + "\nNo.\n" + "\n".join(lines[2:]) + "\n"
    docs = spark.createDataFrame([(1, prose(3, 40) + "." + passage + prose(4, 30)), (2, prose(5, 25) + "." + passage + prose(6, 20))],
                                 "doc_id long, text string")
    found = repeated_paragraphs(docs).where("doc_id = 2").orderBy("paragraph").collect()
    assert [r["text"].strip() for r in found] == lines
    assert np.diff([r["paragraph"] for r in found]).tolist() == [1, 1, 1]


@pytest.mark.parametrize("words", [7, 16])
def test_repeated_paragraphs_find_passages_that_begin_and_end_inside_sentences(spark, words):
    sentences = [prose(k, words).translate({44: None, 46: None}) for k in range(50, 50 + 56 // words)]
    passage = ". ".join(sentences) + " " + prose(60, 3).replace(".", "")
    around = [prose(k, 30).replace(".", "") for k in range(61, 67)]
    docs = spark.createDataFrame([(1, f"{around[0]} {passage} {around[1]}"), (2, f"{around[2]} {passage} {around[3]}"),
                                  (3, f"{around[4]}. {sentences[1]}. {around[5]}")], "doc_id long, text string")
    found = repeated_paragraphs(docs).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(2, 1)}
    assert [r["text"].strip(" .") for r in found] == sentences[1:-1]


def test_one_row_of_repeated_documents_keeps_its_text(spark):
    texts = [prose(k, 120) for k in range(70, 74)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (None, texts[2]),
            (6, texts[2] + " end"), (7, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, texts[0]), (None, texts[1]), (5, texts[2]), (7, texts[3])])


def test_pipeline_links_numbered_rows_and_cuts_texts_in_one_python_step(spark, monkeypatch):
    shared = prose(75, 60)
    docs = spark.createDataFrame([(1, "one \u00e9" + shared, 0), (2, "two \u0129" + shared, 0)], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")  # the two letters before the passage share their last byte
    after_join = cut._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert after_join.count("ArrowEvalPython") == 1
    assert sorted(tuple(r) for r in cut.collect()) == [(1, "one ", 4), (2, "two ", 4)]

    kinds, link = [], corpus_pipeline.link_near_duplicates
    monkeypatch.setattr(corpus_pipeline, "link_near_duplicates", lambda rows, key: kinds.append(dict(rows.dtypes)[key]) or link(rows, key))
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count() == 1
    assert kinds == ["bigint"]


def test_similar_paragraphs_share_a_band():
    lines = [prose(k, 49).translate({44: None, 46: None}).split() for k in range(1000, 3000)]
    edited = [[*x[:20], "edit", *x[21:]] for x in lines]  # 40 of 50 shingles in common
    data = np.frombuffer("".join(" ".join(x) + "\n" for x in lines + edited).encode(), dtype=np.uint8)
    bands = _bands(data, paragraph_bounds(data, np.array([0, len(data)])))
    assert (bands[:2000] != bands[2000:]).all(axis=1).sum() <= 1


def test_url_rules_match_brute_force(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = ["http://www.Example.com/en/x", "http://example.com/en/", "https://a.example.com/en/?q", "http://example.com",
            "http://badexample.com/en/", "ftp://x.net/en/", "no url", None, "http://x,example.com/en/", *["http://b.com/"] * 50]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    rule = {r["page_id"]: r["rule"] for r in rows}
    assert len(rows) == len(urls)
    assert [rule[i] for i in range(10)] == ["www.example.com/en/", "example.com/en/", "example.com/en/", None, "com/",
                                            None, None, None, "com/", "com/"]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    html = ("<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><div class='cookie-notice'>We use "
            "cookies</div><article><h1>Head &amp; line</h1><p>" + "Long text. " * 30 + "<p>Short  end.</article>"
            "<div id=comments><p>" + "I disagree. " * 30 + "</div><footer>Us</footer></body></html>")
    assert main_text(html) == "Head & line " + ("Long text. " * 30).strip() + " Short end."
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, html)], "page_id long, html string")
    assert [r["n_chars"] for r in page_texts(pages).orderBy("page_id").collect()][:2] == [0, 0]


def test_main_text_keeps_whole_articles():
    prose_part = "Long text. " * 30
    cells = [f"c{i}" for i in range(12)]
    table = "<table>" + "".join(f"<tr><td>{a}<td>{b}" for a, b in zip(cells[::2], cells[1::2])) + "</table>"
    article = f"<p>{prose_part}</p>{table}<div><p>{prose_part}</p></div>"
    want = " ".join([prose_part.strip(), *cells, prose_part.strip()])
    assert main_text(f"<body><article>{article}</article></body>") == want
    assert main_text(f"<head><title>T</title><body><article>{article}</article></body>") == want
    side = "<div class=sidebar><p>" + "Other news. " * 20 + "</div>"
    replies = "<div id=comments><article class=comment><p>" + "I disagree. " * 90 + "</article></div>"
    assert main_text(f"<body><div class=has-sidebar><article>{article}</article>{side}</div>{replies}</body>") == want
    assert main_text(f"<body><div class=no-sidebar><p>{prose_part}</p>{side}</div></body>") == prose_part.strip()


def test_packing_places_every_token_once(spark):
    docs = odd_documents(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, ranks, capacity=64, keep_ids=True).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["length"] == len(r["token_ids"])
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1
    with open(ranks, "rb") as f:
        decode = packing._encodings_of(f.read())[0].decode
    texts = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        if r["doc_id"] not in (0, 5):  # these rows occur twice
            texts.setdefault(r["doc_id"], []).extend(r["token_ids"])
    want = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] not in (0, 5)}
    assert {i: decode(ids[:-1]) for i, ids in texts.items()} == want


def test_token_ids_include_the_end_of_text_marker(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["One page.<|endoftext|>\nThe next <|endoftext|> page", "<|endoftext|>", "<|endoftext", "a <|endoftext|><|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")  # made up for the test
    rows = packing.token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 1024, 2, keep_ids=True).collect()
    full = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert {r["doc_id"]: r["token_ids"][:-1] for r in rows} == {
        i: full.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_budgets_go_to_siblings_first():
    supply = {("web", "en"): 100.0, ("web", "de"): 10.0, ("books", "en"): 100.0}
    weights = {"web": (0.5, {"en": 0.5, "de": 0.5}), "books": (0.5, {"en": 1.0})}
    got = mixing.leaf_budgets(supply, weights, 100.0)
    assert got == {("web", "en"): 40.0, ("web", "de"): 10.0, ("books", "en"): 50.0}
    assert sum(mixing.leaf_budgets(supply, weights, 190.0).values()) == pytest.approx(190.0)


def test_mixture_takes_a_prefix_of_tokens(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.when(F.col("id") < 1500, "big").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {"big": 0.5, "small": 0.5}, max_epochs=2)
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n["small"] == 1000 and abs(n["big"] - 1000) <= 1
    assert mixing.mix_sources(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_fingerprints_follow_the_text(spark):
    a, b = prose(1, 300), prose(2, 300)
    df = spark.createDataFrame([(a, a[:len(a) // 2] + b[:len(b) // 2], b), ("", None, "")], "a string, mixed string, b string")
    df = df.select(*[fingerprint(F.col(c)).alias(c) for c in df.columns])
    near = df.select(likeness(F.col("a"), F.col("mixed")), likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).collect()
    assert near[0][0] > 0.2 > near[0][1] and near[0][2] == 1.0 and near[1][0] == 1.0


def test_quality_rules_count_words_lines_and_repeats(spark):
    text = "one two three four five\none two three four five\n#a $b\n"
    row = quality_rules.judge_documents(odd_documents(spark, [text])).where("doc_id = 14").first()["quality"]
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (12, 42, 2, 1, 10)
    assert row["base_failed"] and not row["kept"]


def test_quality_model_learns_from_every_labelled_document(spark):
    # made-up texts: 9,000 alike and one that no other resembles
    docs = spark.range(9001).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 9000, F.concat(F.lit("the cat sat on mat "), F.col("id") % 7))
                                    .otherwise("|||| !!!! |||| !!!!").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    x = text_features(pa.array([r["text"] for r in docs.select("text").collect()]))
    assert np.allclose(fit_quality(docs, labels).center, x.mean(axis=0), rtol=1e-9, atol=0)


def test_quality_score_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held))
    rows = docs.join(labels.where(held), "doc_id").select(quality_score(F.col("text"), model).alias("s"), "quality").collect()
    assert np.mean([(r["s"] >= 0.3) == (r["quality"] == 1) for r in rows]) > 0.95
