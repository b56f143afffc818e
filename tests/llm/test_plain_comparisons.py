"""Personal data, chat digests, URL lists and benchmark leaks against plain computations on many made-up inputs."""

import hashlib
import json
import random
import re

import pyarrow as pa

from tickvault.llm import chats, leaks, personal, url_lists

DIGITS = re.compile("[0-9]")


def luhn(digits):
    total = 0
    for i, x in enumerate(reversed(digits)):
        value = int(x) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


#: For each kind, its pattern and what a match must satisfy.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(DIGITS.findall(x)) <= 19 and luhn(DIGITS.findall(x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(DIGITS.findall(x)) <= 15),
}


def test_plain_identifiers_match_their_patterns():
    # Made-up fragments of addresses and numbers in any order.
    parts = ["a", "b.c", "@", "@x", ".", ".de", "-", "+", "+4", " ", "  ", "(", ")", "1", "25", "255", "256", "007", "4111", "1111 1111",
             "1.2.3.4", "é", "_", "%", "4111111111111111", "٣"]
    chance = random.Random(3)
    seen = set()
    for _ in range(30_000):
        text = "".join(chance.choices(parts, k=chance.randrange(1, 14)))
        want = {(*m.span(), kind) for kind, (pattern, holds) in PATTERNS.items() for m in re.finditer(pattern, text) if holds(m[0])}
        assert set(personal.plain_spans(text)) == want, text
        seen |= {kind for _, _, kind in want}
    assert seen == set(PATTERNS)


def test_chat_digests_match_the_turns(spark):
    # Made-up turns of letters and pieces of control strings.
    chance = random.Random(5)
    pieces = ["a", "é", "\n", "\\", "<", "|", ">", "<|", "|>", "<|end|>", "<|turn|>", "</s>[INST]", " ", "\\<"]
    talks = [[(role, "".join(chance.choices(pieces, k=chance.randrange(9)))) for role in ["system", *["user", "assistant"] * chance.randrange(4)]]
             for _ in range(300)]
    records = [(i, json.dumps({"messages": [{"role": role, "content": text} for role, text in talk]})) for i, talk in enumerate(talks)]
    got = chats.chat_digests(chats.format_chats(spark.createDataFrame(records, "conv_id long, record string"))).collect()
    assert len(got) == len(talks)
    for r in got:
        talk = talks[r.conv_id]
        learnt = "".join(text for role, text in talk if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(talk), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in talk).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_url_verdicts_match_a_replay_of_the_changes(spark):
    chance = random.Random(6)
    entries = ["a.example", "sub.a.example", "b.example", "b.example/x", "b.example/x/y", "a.example/x"]
    changes = [(chance.choice(["l", "m"]), chance.choice(entries), chance.choice(["add", "remove"]), when) for when in range(0, 200, 2)]
    rows = [(i, "https://" + chance.choice(["a.example", "sub.a.example", "b.example", "xb.example"]) + chance.choice(["", "/x", "/x/y/z", "/xy"]),
             chance.randrange(-3, 205)) for i in range(500)]

    def blocked(url, when):
        active = {}
        for name, entry, action, since in changes:
            if since <= when:
                active[name, entry] = action == "add"
        host, _, path = url.removeprefix("https://").partition("/")
        for (_, entry), on in active.items():
            entry_host, _, start = entry.partition("/")
            below = host == entry_host or host.endswith("." + entry_host)
            if on and (below if not start else host == entry_host and f"{path}/".startswith(f"{start}/")):
                return True
        return False

    got = url_lists.filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at int"),
                                    spark.createDataFrame(changes, "list_name string, entry string, action string, changed_at int")).collect()
    assert {r.page_id: r.blocked for r in got} == {i: blocked(url, when) for i, url, when in rows}


def test_an_item_is_found_alike_beside_any_other_items():
    chance = random.Random(7)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "ra") for b in ("ben", "dol", "fur", "gim")]
    items = [(i, " ".join(chance.choices(words, k=60))[:size].strip()) for i, size in enumerate([40, 60, 75, 90, 150, 300] * 10)]
    texts = []
    for _, item in items:
        letters = list(item)
        for at in chance.sample(range(len(item)), len(item) // 5):
            letters[at] = "x"
        texts.append("".join(letters))

    def found(some):
        return {(i, x[0]) for i, rows in leaks._matches(pa.array(texts), leaks.ItemIndex(some), 0.8) for x in rows}
    long = [x for x in items if len(x[1]) >= leaks.LONG]
    short = [x for x in items if len(x[1]) < leaks.LONG]
    assert found(items) == found(long) | found(short)
