"""Benchmark overlap, conversation trie and token alignment against brute-force versions. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellforge.llm import benchmark_overlap, perfect_hash, prefix_trie, token_alignment

DOCS = "doc_id bigint, text string, overlap string"


def sentence(rng, n, letters="abcdefg"):
    return [rng.choice(letters) + str(rng.randrange(9)) for _ in range(n)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("benchmark_bytes", [1 << 26, 300])
def test_overlaps_equal_brute_force(spark, monkeypatch, benchmark_bytes):
    monkeypatch.setattr(benchmark_overlap, "BENCHMARK_BYTES", benchmark_bytes)
    monkeypatch.setattr(benchmark_overlap, "SHARD_WORDS", 500)
    rng = random.Random(3)
    items = [(1, " ".join(sentence(rng, 30))), (2, " ".join(sentence(rng, 12)).upper()), (10, "zwölf Wörter; short"), (11, None), (12, " .. "),
             (13, "yes"), (None, " ".join(sentence(rng, 11)))]
    items.append((14, items[0][1] + " and more"))
    texts = [None, "", "---", "yes", "Yes, ZWÖLF wörter short", "zwölf wörter", items[0][1] * 2, items[1][1].lower().replace(" ", "--"), items[-2][1]]
    for _ in range(40):
        item, at = words(rng.choice(items)[1] or ""), rng.randrange(12)
        texts.append(" ".join(sentence(rng, rng.randrange(30)) + item[at : at + rng.randrange(25)] + sentence(rng, 5)))
    texts.append(" ".join(sentence(rng, 2000) + words(items[0][1]) * 3))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows[tuple(w[k : k + 10])].add(i)
    found = benchmark_overlap.find_overlaps(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS),
                                            spark.createDataFrame(items, "item_id bigint, text string"))
    got = {r.doc_id: r for r in found.select("doc_id", "overlap", benchmark_overlap.hit_words().alias("n_hit")).collect()}
    for i, t in enumerate(texts):
        w, hit, ids, longest = words(t), set(), set(), 0
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    ids |= own
                    hit |= set(range(k, k + size))
        for _, item in items:
            x = words(item)
            for a in range(len(x) if hit else 0):
                for b in range(len(w)):
                    n = 0
                    while a + n < len(x) and b + n < len(w) and x[a + n] == w[b + n]:
                        n += 1
                    longest = max(longest, n if n >= 10 or n == len(x) else 0)
        o = got[i].overlap
        assert (o.n_words, got[i].n_hit, o.item_ids, o.longest.n_words if o.longest else 0) == (
            len(w), len(hit), sorted(str(x) for x in ids if x is not None), longest), t


def test_removal_keeps_clean_documents_and_their_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, "nothing of it", "b"), (3, None, "c"), (3, None, "c")], DOCS)
    item = spark.createDataFrame([("x", "Two, three.")], "item_id string, text string")
    kept = benchmark_overlap.remove_overlapping(docs, item)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 3]
    assert benchmark_overlap.remove_overlapping(docs, item.limit(0)).count() == 4
    assert benchmark_overlap.remove_overlapping(docs.limit(0), item).count() == 0


def test_suffix_array_sorts_repetitive_words():
    rng = np.random.default_rng(5)
    for size in (0, 1, 7, 300):
        w = np.append(np.tile(rng.integers(0, 3, max(1, size // 6)), 6)[:size], 0)
        got = benchmark_overlap.suffix_array(w).tolist()
        prefix = lambda i: tuple(w[i : i + list(w[i:]).index(0)].tolist())
        assert sorted(got) == np.flatnonzero(w).tolist() and [prefix(i) for i in got] == sorted(map(prefix, got))


def brute_trie(conversations):
    nodes, children = defaultdict(list), defaultdict(set)
    rebuilt = [(c, tuple((t[0] or "", t[1] or "") for t in turns or [])) for c, turns in conversations]
    for c, t in rebuilt:
        for d in range(len(t) + 1):
            nodes[t[:d]].append(c)
            if d:
                children[t[: d - 1]].add(t[:d])
    out, leaves, saved = [], {}, {}
    for t in sorted(nodes, key=len, reverse=True):
        leaves[t] = sum(leaves[x] for x in children[t]) or 1
        saved[t] = sum(saved[x] for x in children[t]) + ((len(nodes[t]) - 1) * len(t[-1][1]) if t else 0)
        ends = ",".join(map(str, sorted(c for c, full in rebuilt if full == t)))
        out.append((min(nodes[t]), len(t), min(nodes[t[:-1]]) if t else -1, len(nodes[t]), len(children[t]), leaves[t], saved[t],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("stretch, last_pass", [(1 << 18, 1 << 16), (12, 30)])
def test_trie_equals_brute_force(spark, monkeypatch, stretch, last_pass):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    monkeypatch.setattr(prefix_trie, "LAST_PASS_ROWS", last_pass)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 7)
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", "a", "bb", "ccc", None]))
    rows = [(c, [turn() for _ in range(rng.randrange(6))]) for c in range(60)]
    rows += [(100 + c, [("user", "hi")] * (1 + c % 3)) for c in range(40)] + [(7, None), (500, [("user", "long")] * 60), (501, [("user", "long")] * 58 + [("user", "x")])]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>")).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == brute_trie(rows)


def test_empty_chat_log_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id bigint, turns array<struct<role:string,text:string>>")).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    hashed = perfect_hash.PerfectHash.build(keys)
    assert sorted(hashed.numbers(keys)) == list(range(len(keys))) and len(hashed) == len(keys)
    assert len(perfect_hash.PerfectHash.build(keys[:0]).numbers(keys)) == len(keys)


@pytest.mark.parametrize("a_segment, at_once", [(1 << 16, 1 << 22), (20, 60)])
def test_alignment_equals_brute_force(spark, monkeypatch, a_segment, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_A_SEGMENT", a_segment)
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    texts = [None, "", " ", "  two  spaces \n and lines\r\n\tthen more ", "plain words", "plain words again, don't", "<|endoftext|><s> as text</s>",
             "naïve 東京 🙂🙂 é", "a▁b ▁", "=" * 300, "a" * 1000 + " " * 40 + "b", "x y   z", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    files = token_alignment.TokenizerPair.load()
    aligner, encoder = token_alignment.Aligner(files), Tokenizer.from_str(files.byte_level)
    encoder.encode_special_tokens = True

    def groups(text):
        a, b = encoder.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
        sides = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
        if any(b"".join(s) != (" " + text).encode() for s in sides):
            return []
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
        cuts, out = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *cuts], cuts):
            out.append([[i for i, e in zip(ids, own) if low < e <= high] for ids, own in zip((a, b), ends)])
        return out

    found = [groups(t) if t else [] for t in texts]
    count = Counter(p for g in found for p in {(x, y) for xs, ys in g for x in xs for y in ys})
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    got = {r.doc_id: tuple(r.alignment) for r in token_alignment.align_documents(docs, files).collect()}
    for i, g in enumerate(found):
        links = [(x, y) for xs, ys in g for x in xs for y in ys]
        written = ";".join("|".join(",".join(map(str, side)) for side in own) for own in g)
        assert got[i] == (sum(len(xs) for xs, _ in g), sum(len(ys) for _, ys in g), len(g), len(links),
                          sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
                          hashlib.sha256(written.encode()).hexdigest() if g else ""), texts[i]


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_documents(docs, token_alignment.TokenizerPair.load()).count() == 0
