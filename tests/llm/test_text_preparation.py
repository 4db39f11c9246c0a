"""Small hand-made rows against brute-force versions, round trips and held-out accuracy. All texts are made up."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.llm import (chat, html_text, mixing, near_duplicates, quality_rules, secret_scan, sharding, trees, unigram_tokenizer,
                           vector_search, warc_fixity)

DOCS = "doc_id bigint, text string, source string, extra string"


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]


def brute_groups(texts):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("hot, small_cell", [(near_duplicates.HOT, 32), (8, 2)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, hot, small_cell):
    monkeypatch.setattr(near_duplicates, "SMALL_CELL", small_cell)
    rng = random.Random(1)
    base, texts = words(rng, 120), [None, "", "  \n", "one two", "ONE  two", "a b c d e", "a b c d e f"]
    for edits in range(60):  # copies of one original, on both sides of the limit
        copy = list(base)
        for k in rng.sample(range(120), edits % 6):
            copy[k] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(base[:40] + words(rng, 100)) for _ in range(10)] + [" ".join(words(rng, 2000)) for _ in range(2)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), hot=hot).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups([(r[0], r[1]) for r in rows])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert quality_rules.keep_good(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert secret_scan.redact_secrets(docs).count() == 0
    assert vector_search.top_k(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "true").count() == 0
    assert warc_fixity.audit(*[spark.createDataFrame([], "archive string, offset bigint, content binary")] * 2).count() == 0


def test_quality_rules(spark):
    rng = random.Random(2)
    prose = " ".join(words(rng, 400))
    noise = "".join(chr(33 + rng.randrange(90)) + " " * (k % 9 == 0) for k in range(6000))
    texts = [None, "", "too short", prose, "yes we can do it again now. " * 200, noise, "x y\nx y\n\n\n#* é\x0bz", "z" * 5000 + " a b c d e f g h i j k"]
    df = spark.createDataFrame([(i, t, "s", "q") for i, t in enumerate(texts)], "doc_id bigint, text string, source string, quality string")
    rows = quality_rules.judge(df.drop("quality")).sort("doc_id").collect()
    assert [r.kept for r in rows] == [False, False, False, True, False, False, False, False]
    assert [rows[5].base_failed, rows[7].base_failed] == [False, False]  # only compression tells these
    q = rows[6].quality
    assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (7, 8, 2, 1, 0)
    assert rows[4].quality.n_repeat_words == rows[4].quality.n_words
    assert [tuple(r) for r in quality_rules.keep_good(df).collect()] == [(3, prose, "s", "q")]


@pytest.mark.parametrize("letters", [string.ascii_letters + string.digits + "+/", string.hexdigits[:16]])
def test_short_encoded_texts_go(spark, letters):
    """Random strings, made up for the test, in words of 8 to 30 characters."""
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(8, 30))) for _ in range(size // 8))[:size]
             for size in (200, 600, 1500) for _ in range(20)]
    rows = quality_rules.judge(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert not any(r.quality.in_band for r in rows)


def test_last_chunk_counts(spark):
    """4,096 bytes of prose, then random base64 made up for the test: two thirds of the text are junk."""
    rng = random.Random(7)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=rng.randint(2, 7))) for _ in range(1000))
    junk = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(8, 30))) for _ in range(1000))
    texts = [prose[:4096] + junk[:8191], prose[:4096] + junk[:3000]]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).sort("id").collect()
    assert [r.quality.bad_chunk_share for r in rows] == [8191 / 12287, 3000 / 7096]
    assert [r.quality.in_band for r in rows] == [False, True]


def test_shards(spark):
    df = spark.range(20000).withColumn("slot", F.lit("old")).unionByName(spark.sql("select cast(null as bigint) id, 'old' slot"))
    placed = sharding.number_slots(sharding.assign_shards(df, "id", [1, 1, 2], [1]), "id").toPandas()
    share = placed.groupby("shard").size() / len(placed)
    assert np.allclose(share, [0.25, 0.25, 0.5], atol=0.02)
    assert set(placed.grown_shard[placed.grown_shard != placed.shard]) == {3}
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    with pytest.raises(ValueError):
        sharding.assign_shards(df, "id", [1, 0])


def test_chat_events_fold_and_read_back(spark):
    odd = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\|"
    log = [(1, 1, 1, "open", "user", None), (1, 2, 1, "delta", None, "He"), (1, 3, 1, "delta", None, odd),
           (1, 4, 2, "open", "assistant", None), (1, 5, 2, "delta", None, "bad"), (1, 6, 2, "regenerate", None, None),
           (1, 7, 2, "delta", None, odd), (1, 8, 1, "edit", None, "new "), (1, 9, 1, "delta", None, "end"),
           (2, 1, 1, "open", "a\nb%0A", None), (2, 2, 1, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id bigint, seq bigint, message bigint, event string, role string, text string")
    chats = chat.render(chat.fold_events(events))
    rows = chats.select("conv_id", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"),
                        chat.trained_text(F.col("segments")).alias("loss")).sort("conv_id").collect()
    assert [tuple(t) for t in rows[0].turns] == [("user", "new end"), ("assistant", odd)] and rows[0].loss == odd
    assert [tuple(t) for t in rows[1].turns] == [("a\nb%0A", "")] and rows[1].loss == ""


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 20)).astype(np.float32)
    x[50:70] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [None] * 20), (1002, [float("nan")] * 20), (1003, [1.0]), (1010, [2.0])]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), "vec_id % 10 = 0", k=5).collect()
    whole, want = np.floor(1024 * x.astype(float)), [(1010, 1, 1003, 2048 * 1024)]
    for q in range(0, 300, 10):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -score)) if j != q][:5]
        want += [(q, r + 1, j, int(score[j])) for r, j in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site</div>
      <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>\n text.<p>No.<script>var a="</p>";</script><form><input>Your name</form></article>
      <aside>Other news</aside><div id="comments"><p>Nice article, I read it twice</div><footer>(c)</footer></body>"""
    rows = html_text.extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "<<a <b")], "page_id int, html string")).sort("page_id").collect()
    assert rows[0].text == "A & B\nFirst bold text.\nNo." and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text == "" and rows[1].n_chars == 0


def test_neighbours_tell_links_in_the_text_from_lists_of_links(spark):
    story = "The river rose by two metres over night and reached the lower streets of the old town before the morning came"
    link, sections = '<p><a href="/r">See the full report of the weather service</a></p>', "".join(
        f'<li><a href="/{s}">{s}</a></li>' for s in ("Sports", "Business", "Local news", "Travel"))
    unmarked = f"""<ul>{sections}</ul><h1>Flood in the old town this morning</h1><p>{story}</p>{link}<p>{story}</p><p>© 2024 The Gazette</p>"""
    marked = f"<article><h1>Flood</h1><p>{story}</p><ul>{sections}</ul><p>{story}</p>{link}<p>{story}</p><p>No one was hurt.</p></article>"
    rows = html_text.extract_main_text(spark.createDataFrame([(1, unmarked), (2, marked)], "page_id int, html string")).sort("page_id").collect()
    report = "See the full report of the weather service"
    assert rows[0].text.split("\n") == ["Flood in the old town this morning", story, report, story]
    assert rows[1].text.split("\n") == ["Flood", story, story, report, story, "No one was hurt."]


@pytest.mark.parametrize("wrapper", ['class="overflow-hidden"', 'aria-hidden="false"', 'class="content has-sidebar"', "class=no-sidebar",
                                     'class="page sidebar"', 'id="search"'])
def test_wrappers_keep_their_article(wrapper):
    page = f"""<body><div {wrapper}><div class="site-footer">Imprint</div><article><p>The text of the page</p></article>
        <div class="comments"><article>I read it twice</article></div></div><div hidden><article>Not shown</article></div>"""
    assert [(text, place) for text, _, _, place in html_text.blocks(page)] == [
        ("Imprint", -1), ("The text of the page", 1), ("I read it twice", -1), ("Not shown", -1)]


@pytest.mark.parametrize("control", ['<svg class="icon" viewBox="0 0 9 9"/>', "<button>Menu", "<select><option>One<option>Two", "<svg><path d=''>",
                                     "<button><div>Menu</div></button>", "<svg><text>Menu</text></svg>"])
def test_controls_without_end_tag_keep_the_article(control):
    page = f"<body>{control}<article><p>The text <svg/>of the page</p><button>Share</button><svg><title>x</title></svg></article></body>"
    assert [b[0] for b in html_text.blocks(page)] == ["The text of the page"]


def test_pieces_do_not_depend_on_the_batch():
    vocabulary = unigram_tokenizer.load_pieces()
    texts = [f"{a}{b} {b}{a}{b}xx{a} ababab{b}ing".encode() for a in ("in", "er", "st", "qu", "é") for b in ("on", "an", "zz", "00")]
    ids, sizes = unigram_tokenizer.Encoder(vocabulary).encode(texts)
    alone = [unigram_tokenizer.Encoder(vocabulary).encode([t])[0] for t in texts]
    assert sizes.tolist() == [len(a) for a in alone] and ids.tolist() == np.concatenate(alone).tolist()


def test_secrets(spark):
    findings = secret_scan.example_findings()
    forest = secret_scan.train_forest(spark, findings[::2])
    held_out = findings[1::2]
    x = np.array([secret_scan.describe(key, before, path) for path, before, key, _ in held_out])
    assert ((trees.score(forest, x) >= 0.5) == [label == 1 for *_, label in held_out]).mean() > 0.95
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'é set token = "{key}" here', f"commit {key}", None, ""]
    docs = spark.createDataFrame([(i, t, None, "e") for i, t in enumerate(texts)], DOCS)
    assert [r.text for r in secret_scan.redact_secrets(docs).sort("doc_id").collect()] == ['é set token = "[SECRET]" here', *texts[1:]]


def test_secrets_of_all_shapes(spark):
    """All credentials are made up for the test."""
    key = "kR7vQ2mZx9LpT4wYb8NcD3sFg6HjA1eU"
    texts = {f"set token = '{key}' first": "set token = '[SECRET]' first", f"API_KEY={key}": "API_KEY=[SECRET]",
             "my password: hunter2!Blue, he said": "my password: [SECRET], he said", 'PWD="qzxwvkjpf"': 'PWD="[SECRET]"'}
    clean = ["commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "see https://example.org/reports/annual-report-2024/summary", "password: required",
             "password = get_password(user)", "token: the smallest part of a text", "secret=${SECRET}", "password:", "token=" * 5000]
    rows = [*texts.items(), *((t, t) for t in clean)]
    for source in ("docs", "web", None):
        docs = spark.createDataFrame([(i, t, source, "e") for i, (t, _) in enumerate(rows)], DOCS)
        assert [r.text for r in secret_scan.redact_secrets(docs).sort("doc_id").collect()] == [want for _, want in rows]


def test_mixing_meets_its_quotas(spark):
    rng = random.Random(4)
    rows = [(i, "word" * rng.randrange(1, 50), rng.choice(["big"] * 12 + ["mid", "mid", None]), "e") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("tokens", mixing.count_tokens(F.col("text")))
    weights = mixing.source_weights(docs.select("source", "tokens"), max_repeats=2.0).toPandas()
    assert abs(weights.weight.sum() - 1) < 1e-9 and (weights.quota <= 2 * weights.tokens + 1).all()
    drawn = mixing.mix(docs, max_repeats=2.0).toPandas().groupby("source", dropna=False).tokens.sum()
    for source, quota in zip(weights.source, weights.quota):
        got = drawn[drawn.index.isna()].iloc[0] if source is None else drawn[source]
        assert quota <= got < quota + 50


def test_tokens_round_trip_and_match_brute_force(spark):
    vocabulary = unigram_tokenizer.load_pieces()
    texts = ["", " ", "  a  b ", "naïve 日本語 😀", "a\0b", "▁", "x" * 500, "the quick brown fox", None]
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = unigram_tokenizer.decode_texts(unigram_tokenizer.encode_texts(df, vocabulary), vocabulary).sort("doc_id").collect()
    assert [r.decoded for r in got] == [t or "" for t in texts]
    score = dict(zip(vocabulary.pieces, vocabulary.scores))
    text = b" the quick brown fox"
    best = [0.0] + [-1e9] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[a] + score.get(text[a:end], -1e9) for a in range(end))
    of_id = dict(zip(vocabulary.ids.tolist(), vocabulary.scores))
    assert sum(of_id[i] for i in got[7].token_ids) == pytest.approx(best[-1])


def test_fixity_audit_finds_every_damage(spark):
    """The second replica is deliberately corrupted."""
    records = [(f"a{i % 3}", i * 300_000, bytes([i % 250]) * 10) for i in range(300)]
    other = [(a, o, c + b"!" if o == 600_000 else c) for a, o, c in records if o != 33_000_000] + [("a1", 7, b"new")]
    ours, theirs = (spark.createDataFrame(r, "archive string, offset bigint, content binary") for r in (records, other))
    got = {tuple(r) for r in warc_fixity.audit(ours, theirs).collect()}
    assert got == {("a2", 600_000, "changed"), ("a2", 33_000_000, "missing"), ("a1", 7, "surplus")}
    assert warc_fixity.audit(ours, ours).count() == 0
    unnamed = [df.where("archive = 'a2'").withColumn("archive", F.lit(None).cast("string")) for df in (ours, theirs)]
    assert {tuple(r) for r in warc_fixity.audit(*unnamed).collect()} == {(None, 600_000, "changed"), (None, 33_000_000, "missing")}
