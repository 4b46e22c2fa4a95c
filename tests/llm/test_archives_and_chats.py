"""Web archives as exact round trips, and chat snapshots against a plain comparison of prefixes. All input is made up here."""

import collections
import hashlib

from loglens.llm import chat, warc
from loglens.sources.tables import scratch_dir

PAGES = "page_id long, url string, html string, digest string"


def test_archives_round_trip(spark):
    html = [None, "", "short", "short", "<p>ü 日本</p>" * 20, "<p>ü 日本</p>" * 20, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "\r\n\r\nWARC/1.1\r\n" * 30, "z" * 300_000]
    html += [f"<html><body>page {i} {'text ' * (i % 50)}</body></html>" for i in range(300)]
    rows = [(i, None if i % 7 == 0 else f"http://example.org/a b/{i}", h, "clash") for i, h in enumerate(html)]
    path = scratch_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(html)
    first = {}
    for i, h in enumerate(html):
        body = (h or "").encode()
        original = first.setdefault(body, i) if len(body) >= 100 else i
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload == (body if original == i else None)


def test_no_pages_no_archive(spark):
    path = scratch_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_archives(spark, path).count() == 0


def test_only_longest_conversations_are_rendered(spark):
    talks = {
        1: ["hi", "hello"], 2: ["hi", "hello", "how are you?"], 3: ["hi"], 4: ["hi", "hello", "bye"], 5: ["hi", "hello", "bye"],
        6: ["hello", "hi"], 7: [None], 8: [""], 9: ["<|im_end|>", "x"], 10: ["hi", "hi"], 11: ["hi", "hi", "hi"],
    }
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text, "clash") for c, talk in talks.items() for t, text in enumerate(talk)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn int, role string, text string, prefix string")
    plain = {c: tuple(t or "" for t in talk) for c, talk in talks.items()}
    longest = [c for c, a in plain.items() if not any(len(b) > len(a) and b[: len(a)] == a for b in plain.values())]
    copies = collections.Counter(plain[c] for c in longest)
    expected = {(min(c for c in longest if plain[c] == talk), len(talk), n) for talk, n in copies.items()}
    found = chat.format_conversations(turns).collect()
    assert {(r.conv_id, r.n_turns, r.copies) for r in found} == expected
    text = {r.conv_id: r.rendered for r in found}
    assert text[6] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
    assert text[9].count("<|im_end|>") == 2
    assert chat.format_conversations(turns.limit(0)).count() == 0
