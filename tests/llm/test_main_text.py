"""Pages whose main text stands where boilerplate usually does, and odd rows."""

from __future__ import annotations

import time

import pytest

from tableaudit.llm.main_text import main_text, page_texts

PROSE = " ".join(["The river rose again last night and flooded the lower fields near the mill."] * 6)
FORM = "<form>Your e-mail <input><button>Send</button></form>"


@pytest.mark.parametrize("page", [
    f"<body><form action=x><nav>Home</nav><article><p>{PROSE}</p></article></form></body>",
    f"<body><form action=x><div class=menu>Home News</div><div><p>{PROSE}</p></div><button>Go</button></form></body>",
    f"<body><article><p>{PROSE}</p>{FORM}</article>{FORM}</body>",
    f"<body>{FORM}<p>{PROSE}</p></body>",
    f"<body><div class=review-body><p>{PROSE}</p></div><div class=reviews><p>Nice read, thank you.</p></div></body>",
])
def test_wrappers_stay_and_forms_go(page):
    assert main_text(page) == PROSE


def test_formulas_are_text():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_text(f"<article><p>{PROSE}</p><p>Here {formula} holds.</p></article>") == f"{PROSE} Here x=2 holds."


@pytest.mark.parametrize("html", ["<b>" * 50_000 + "</i>" * 50_000, "<i><div>" + "<u>" * 50_000 + "</i>" * 50_000])
def test_unclosed_tags_take_linear_time(html):
    start = time.process_time()
    assert main_text(html + "text") == "text"
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    pages = [(1, None), (1, None), (None, f"<p>{PROSE}</p>"), (2, ""), (3, "<p></p>"), (4, f"<p>{PROSE}"), (4, f"<p>{PROSE}")]
    table = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, html string, text string")
    found = page_texts(table)
    assert found.columns == ["page_id", "text", "n_chars"]
    want = [(i, PROSE if html and PROSE in html else "") for i, html in pages]
    assert sorted(map(str, want)) == sorted(str((r["page_id"], r["text"])) for r in found.collect())
    assert page_texts(table.where("false")).count() == 0
