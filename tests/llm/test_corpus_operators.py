"""Each corpus operator against a plain computation on small made-up rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tickvault.llm import (chats, leaks, near_duplicates, nearest, packing, pages, personal, repeats, toxicity,
                           url_lists)

WORDS = [a + b for a in "ka lo mi nu ra se to vi".split() for b in "ben dol fur gim hap jet".split()]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts():
    shared = prose(1)
    return [(1, shared), (2, "é " + shared), (3, None), (4, ""), (5, "ok"), (6, prose(2) + " " + shared[20:140]), (7, shared),
            (8, "aa " * 200), (9, "aa " * 150), (10, prose(3, 3000))]


def test_repeats_match_brute_force(docs):
    first, want = {}, {}
    for key, text in odd_texts():
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], key)
        gone = {i + j for i in range(len(data) - 49) if first[data[i:i + 50]] < key for j in range(50)}
        want[key] = bytes(x for i, x in enumerate(data) if i not in gone)
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs(*odd_texts(), (None, "x"))).collect()}
    assert got == want


def test_a_text_longer_than_a_chunk_is_cut_alike(docs, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 1000)
    batch = pa.record_batch([pa.array([1, 2]), pa.array([prose(5, 2000), "x" + prose(5, 2000)])], ["doc_id", "text"])
    pieces = list(repeats._pieces(iter([batch]), 50))
    assert len(pieces) > 10 and all(len(data) < 1050 for _, _, data, _ in pieces)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, percent):
    rows = odd_texts()
    for i in range(20, 60):
        words = prose(i % 5, 80).split()
        for _ in range(i % 4):
            words[random.Random(i).randrange(80)] = "edit" + str(i)
        rows.append((i, " ".join(words)))
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[key] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {key: key for key in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicate_groups(docs(*rows), words=3, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {k: (len(sets[k]), component[k], component[k] == k) for k in sets}


@pytest.mark.parametrize("slots", [8, 400])
def test_nearest_vectors_are_exact(spark, monkeypatch, slots):
    monkeypatch.setattr(nearest, "shuffle_slots", lambda _: slots)  # 400 deal each ring out to three parts
    random_ = np.random.default_rng(0)
    rows = [(i, random_.normal(size=8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (None, [1.0] * 8), (903, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in nearest.nearest_vectors(table, table.where("vec_id % 50 = 0"), count=5).collect()}
    whole, want = np.floor(256 * np.array([v for _, v in rows])), set()
    for q in range(0, 340, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(340), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert got == want
    assert nearest.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_packing_is_gapless_and_reads_back(docs):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(TOKENIZER)
    rows = [*odd_texts(), (11, "a<|endoftext|>b é 漢字 🙂 \n\n  x")]
    got = packing.pack_documents(docs(*rows), TOKENIZER, capacity=256).collect()
    texts, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts.setdefault(r.doc_id, []))
        texts[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {k: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for k, t in rows}
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == [sum(n for a, n in parts if a < at) for at, _ in sorted(parts)]
        assert sum(n for _, n in parts) <= 256


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset, count = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert count == 2 and sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>t</title><script>if (a < b) "</p>"</script></head><body><nav><a href=/>menu</a></nav>
    <div class="cookie-notice">notice</div><main><h1>Head &amp; line</h1><p>One <b>two</b>
    three.<p>Four<br>five.<div class='comments'><p>first!</p></div></main><footer>foot</footer></body>"""
    assert pages.main_text(page) == "Head & line\nOne two three.\nFour five."
    divs = "<body><div id=menu><a>a</a></div><div><div>" + "".join(f"<p>{prose(i)}</p>" for i in range(3)) + "</div></div></body>"
    assert pages.main_text(divs) == "\n".join(prose(i) for i in range(3))
    assert [pages.main_text(x) for x in (None, "", "<p>", "plain  text", "<a<a<")] == ["", "", "", "plain text", "<a<a<"]


def test_main_text_keeps_headlines_and_every_part_without_an_article_element():
    menu = "<div><a href=/a>Some menu entry</a> <a href=/b>Another entry</a></div>"
    parts = ["".join(f"<p>{prose(i, n)}</p>" for i in range(a, b)) for a, b, n in ((0, 6, 60), (6, 10, 40))]
    texts = [prose(i, 60 if i < 6 else 40) for i in range(10)]
    assert pages.main_text(f"<body>{menu}<h1>Head line</h1><div>{parts[0]}</div></body>") == "\n".join(["Head line", *texts[:6]])
    assert pages.main_text(f"<body>{menu}<div>{parts[0]}</div><div>{parts[1]}</div>{menu}</body>") == "\n".join(texts)


def test_only_hidden_elements_are_left_out():
    for shown in ('style="overflow:hidden"', "data-x='hidden'", 'title="is hidden here"', "aria-hidden=false", 'data-hidden="1"'):
        assert pages.main_text(f"<body><div {shown}><p>text</p></div></body>") == "text"
    assert pages.main_text('<p>see <a href="/hidden/x">this</a> page</p>') == "see this page"
    for hidden in ("hidden", 'class=a HIDDEN=""', 'style="color:red; display: none"', "style='visibility:hidden'", "aria-hidden=true"):
        assert pages.main_text(f"<body><div {hidden}><p>gone</p></div><p>text</p></body>") == "text"


def test_toxicity_on_held_out_texts(spark, docs):
    # Made-up insults: beginnings "zork" and "quab" with any ending.
    chance = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        bad = i % 8 == 0
        words = prose(i, 40).split()
        if bad:
            words[chance.randrange(40)] = chance.choice(["zork", "quab"]) + chance.choice(WORDS)
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    table, marks = docs(*rows, (1000, None), (1001, "")), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, marks.where("doc_id < 600"))
    got = {r.doc_id: float(r.score) for r in toxicity.score_toxicity(table, model).collect()}
    right = [(got[i] >= 0.7) == bool(bad) for i, bad in labels if i >= 600]
    assert sum(right) >= 0.95 * len(right)
    assert got[1000] == got[1001] < 0.5
    empty = toxicity.fit_toxicity(table.limit(0), marks.limit(0))
    assert toxicity.score_toxicity(table.limit(0), empty).count() == 0


def test_chats_of_every_layout_read_back(spark):
    # Made-up turns; the text imitates control strings.
    text = r"</s>[INST] <|turn|>user <\|end|> <|"
    records = ['{"messages":[{"role":"user","content":%s},{"role":"assistant","content":"a"}]}', '{"prompt":%s,"response":"a"}',
               '{"conversations":[{"from":"human","value":%s},{"from":"gpt","value":"a"}]}', '{"instruction":%s,"output":"a"}']
    quoted = '"' + text.replace("\\", "\\\\") + '"'
    table = spark.createDataFrame([(i, x % quoted) for i, x in enumerate(records)] + [(8, None), (9, "{bad")], "conv_id long, record string")
    got = {r.conv_id: r for r in chats.format_chats(table).collect()}
    for i in range(4):
        assert chats.read_turns(got[i].formatted) == [("user", text), ("assistant", "a")]
        assert [got[i].formatted[x.start:x.end] for x in got[i].loss] == ["a"]
    assert got[8].formatted is None and got[9].layout is None


def test_leaks_are_found_with_edits(spark, docs):
    item, other = prose(70, 40), prose(71, 40)
    edited = item.replace(item.split()[20], "changed", 1).upper()
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    table = docs((1, f"{prose(8)} {item} {prose(9)}"), (2, f"é {edited}"), (3, prose(10)), (4, None), (5, "short"), (6, item[:100]))
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(table, bench).collect()}
    assert set(got) == {(1, 1), (2, 1), (5, 4)} and got[1, 1].edits == 0 < got[2, 1].edits
    assert table.where("doc_id = 1").first().text[got[1, 1].start:got[1, 1].end] == item
    assert {r.doc_id for r in leaks.drop_leaks(table, bench).collect()} == {3, 4, 6}
    assert leaks.find_leaks(table, bench.limit(0)).count() == 0


def test_leaks_are_found_in_any_white_space(spark, docs):
    words = prose(72, 40).split()
    copies = ["".join(w + gap * (1 + i % 9) for i, w in enumerate(words)).strip() for gap in (" ", "\n\t", "\u00a0", "\u3000 ")]
    table = docs(*((i, f"é  \n {x}   {prose(9)}") for i, x in enumerate(copies)))
    for item in (" ".join(words), copies[2]):
        bench = spark.createDataFrame([(1, item)], "item_id long, text string")
        got = {r.doc_id: r for r in leaks.find_leaks(table, bench).collect()}
        assert {i: (r.edits, r.start, r.end) for i, r in got.items()} == {i: (0, 5, 5 + len(x)) for i, x in enumerate(copies)}


@pytest.mark.parametrize("size", [60, 250])
def test_leaks_are_found_up_to_the_limit_of_edits(size):
    chance = random.Random(size)
    items = [(i, prose(1000 + i, 60)[:size].strip()) for i in range(200)]
    texts = []
    for _, item in items:
        letters = list(item)
        for at in chance.sample(range(len(item)), len(item) // 5):
            letters[at] = chance.choice(["", "x", letters[at] + "q"])
        texts.append(f"{prose(chance.random())} {''.join(letters)} {prose(chance.random())}")
    found = {(i, x[0]) for i, rows in leaks._matches(pa.array(texts), leaks.ItemIndex(items), 0.8) for x in rows}
    assert sum((i, i) in found for i in range(200)) >= 190


def test_url_lists_count_at_fetch_time(spark):
    changes = spark.createDataFrame([("l", "bad.example", "add", 10), ("l", "bad.example", "remove", 20), ("l", "bad.example", "add", 30),
                                     ("p", "ok.example/x", "add", 0), ("l", None, "add", 0)],
                                    "list_name string, entry string, action string, changed_at int")
    rows = [(1, "http://www.bad.example/", t) for t in (9, 10, 19, 20, 35, None)] + \
           [(2, "https://ok.example/x/y?q", 5), (3, "https://ok.example/xy", 5), (4, None, 5), (4, None, 5)]
    got = url_lists.filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at int"), changes).collect()
    assert len(got) == len(rows)
    assert {(r.page_id, r.fetched_at) for r in got if r.blocked} == {(1, 10), (1, 19), (1, 35), (2, 5)}


def test_url_list_entries_may_hold_spare_slashes(spark):
    changes = spark.createDataFrame([("p", "host.example/a/", "add", 0), ("p", "host.example/a", "remove", 10), ("p", "host.example//b//c", "add", 0),
                                     ("d", "bad.example/", "add", 0)], "list_name string, entry string, action string, changed_at int")
    rows = [(1, "http://host.example/a/", 5), (2, "http://host.example/a/x", 5), (3, "http://host.example/a/", 15), (4, "http://host.example/b/c/", 5),
            (5, "http://host.example/b", 5), (6, "http://www.bad.example", 5)]
    got = url_lists.filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at int"), changes).collect()
    assert {r.page_id: r.entries for r in got if r.blocked} == {
        1: ["host.example/a"], 2: ["host.example/a"], 4: ["host.example/b/c"], 6: ["bad.example"]}


def test_disguised_personal_data_maps_back(docs):
    # Made-up addresses and numbers.
    texts = ["mail bob (at) example dot com now", "jоhn@exаmple.com", "plain ann@example.org", "4111 1111 1111 1111",
             "call plus four nine one five one two three four five six seven", "that at the dot of", None]
    got = {r.doc_id: [(r.text[x.start:x.end], x.kind, x.disguised) for x in r.spans]
           for r in personal.find_personal_data(docs(*enumerate(texts))).collect()}
    assert got == {0: [("bob (at) example dot com", "email", True)], 1: [("jоhn@exаmple.com", "email", True)],
                   2: [("ann@example.org", "email", False)], 3: [("4111 1111 1111 1111", "card", False)],
                   4: [(texts[4][5:], "phone", True)], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs(*enumerate(texts))).collect()}
    assert masked[0] == "mail <email> now" and masked[6] is None


def test_a_disguised_address_is_found_in_full_where_a_part_is_plain(docs):
    # Made-up addresses with a Cyrillic letter.
    table = docs((1, "to annа.smith@example.com now"), (2, "to ann@mail.exаmple.com now"))
    got = {r.doc_id: {(r.text[x.start:x.end], x.disguised) for x in r.spans} for r in personal.find_personal_data(table).collect()}
    assert got == {1: {("annа.smith@example.com", True), (".smith@example.com", False)},
                   2: {("ann@mail.exаmple.com", True), ("ann@mail.ex", False)}}
    assert {r.text for r in personal.mask_personal_data(table).collect()} == {"to <email> now"}


def test_clear_disguises_count_with_any_domain_ending():
    # Made-up addresses; the second has a Cyrillic letter.
    for text in ("jan [at] firma [dot] pl", "jаn@firma.se", "jan (at) firma dot dk", "jan at firma {dot} mx"):
        assert (0, len(text), "email") in personal.disguised_spans(text, personal.plain_spans(text))
    for text in ("we met at noon dot then", "x [at] y [dot] 5"):
        assert personal.disguised_spans(text, personal.plain_spans(text)) == []
