"""Main text of made-up pages in layouts that mislead by their markup."""

import random
import time

from tickvault.llm import pages

SYLLABLES = "ka lo mi nu ra se to vi ben dol fur gim hap jet".split()


def prose(seed, n=60):
    random.seed(seed)
    return " ".join("".join(random.choices(SYLLABLES, k=2)) for _ in range(n))


def test_names_that_describe_a_layout_hide_nothing():
    text = f"<article><p>{prose(1)}</p><p class='notice-period'>{prose(2, 9)}</p></article>"
    for name in ("has-sidebar", "no-comments layout", "with-footer"):
        assert pages.main_text(f"<body><div class='{name}'>{text}<div class=sidebar>aside</div></div></body>") == f"{prose(1)}\n{prose(2, 9)}"


def test_captions_and_several_articles_stay():
    figure = "<figure><img src=x><figcaption>What the picture shows</figcaption></figure>"
    page = f"<body><nav>menu</nav><div><article><p>{prose(1)}</p>{figure}</article><article><p>{prose(2, 40)}</p></article></div></body>"
    assert pages.main_text(page) == f"{prose(1)}\nWhat the picture shows\n{prose(2, 40)}"


def test_density_tells_text_from_fragments(monkeypatch):
    """No element is named or marked here: only density tells the article from a list of short facts."""
    facts = "<div>" + "".join(f"<div><span>{a}</span> <i>{b}</i> <b>{i}</b></div>" for i, (a, b) in enumerate(zip(SYLLABLES, SYLLABLES[::-1]))) + "</div>"
    text = [prose(i) for i in range(5)]
    page = f"<body>{facts}<div><h2>The headline</h2><div>{''.join(f'<p>{x}</p>' for x in text)}</div></div>{facts}</body>"
    assert pages.main_text(page) == "\n".join(["The headline", *text])
    monkeypatch.setattr(pages.math, "log", lambda x: 0.0)
    assert pages.main_text(page) != "\n".join(["The headline", *text])


def test_deep_nesting_with_stray_end_tags_takes_linear_time():
    began = time.monotonic()
    assert pages.main_text("<div>x</section>" * 20_000) == "\n".join("x" * 20_000)
    assert pages.main_text("<div>x</i>" * 20_000) == "\n".join("x" * 20_000)
    assert pages.main_text("<b>x</i>" * 20_000) == "x" * 20_000
    assert time.monotonic() - began < 5
