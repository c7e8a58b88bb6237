"""The corpus operators against plain searches, exact round trips and held-out labels.

All texts, vectors and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import time
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlens.llm import (
    bpe, chat_examples, components, main_text, queries, secret_scan, shuffled_shards, simhash, source_mix, top_scores,
    toxicity, vector_links,
)
from martlens.llm.lineage import checkpointed, ensure_checkpoint_dir
from martlens.session import fresh_location

DOCS = "doc_id long, text string, source string, ID string, size int, copies int, record int, shard int, `order` int, fp int"
LONG = "The same line again. " * 20_000


def docs_frame(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, source(i), "x", 1, 1, 1, 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, texts and sources, empty, blank and very long texts, a repeated row and names that clash."""
    rows = docs_frame(spark, [None, "", " \n\t", LONG, LONG, "one", "one two three four"])
    extra = spark.createDataFrame([(None, "no id", None, *[None] * 7), (5, "one", "s2", "x", *[1] * 6)], DOCS)
    return rows.union(extra)


def components_of(n, linked):
    """Smallest member reachable from each of 0..n-1."""
    place = list(range(n))
    for i in range(n):
        stack = [i] if place[i] == i else []
        while stack:
            a = stack.pop()
            for b in range(n):
                if place[b] > i and linked(a, b):
                    place[b] = i
                    stack.append(b)
    return place


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    edges = chain + star + [(200, 200), (201, 202), (202, 201), (202, 203), (201, 202)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.id)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 160)), [201, 202, 203]]


@pytest.mark.parametrize("pairwise", [2000, 3])
def test_simhash_links_equal_a_full_comparison(spark, pairwise):
    rnd = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        start = rnd.getrandbits(64)
        for _ in range(25):
            for _ in range(rnd.randint(1, 3)):
                start ^= 1 << rnd.randrange(64)
            prints.add(start)
    prints = sorted(prints)
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    edges = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), 3, pairwise)
    rows = components.connected_components(edges).collect()
    found = {r.id: r.component for r in rows}
    expected = components_of(len(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    same = lambda place: {tuple(i for i, p in enumerate(place) if p == q) for q in set(place)}
    assert same([found.get(s[0], s[0]) for s in signed]) == same(expected)


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "A b\tC  d e É"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e", "d e É")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("One TWO") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_duplicates_of_odd_documents(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert component[0] == component[1] == component[2] == 0
    assert component[3] == component[4] == 3 and component[5] == 5
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rnd = random.Random(1)
    letters = [chr(c) for c in [*range(0x250), *range(0x370, 0x600), *range(0x2000, 0x2070), 0x3000, 0x4E00, 0x1F600, 0x660]]
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(500)]
    texts += ["".join(rnd.choices(" \n'stlldvere1é²", k=40)) for _ in range(500)]
    texts += ["ab" * 3000, "th" * 17, "a<|endoftext|> b<|endoftext|>", " " * 99, LONG]
    docs = docs_frame(spark, texts).union(odd_docs)
    rows = docs.select("text", bpe.encoded(docs, "text", path).alias("t")).select("text", "t.*").collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_added_tokens_outlast_a_fresh_start(monkeypatch):
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    encoder = bpe.BytePairEncoder(json.loads(path.read_text(encoding="utf-8")))
    mark = encoder.encode(["<|endoftext|>"])
    assert len(mark[0]) == 4
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 1)
    encoder.encode(["a few more words"])
    assert encoder.encode(["<|endoftext|>"]) == mark


def test_secrets_equal_a_scan_without_an_index(spark, odd_docs):
    key = "AKIA" + "Q7" * 8
    texts = [
        f"Password: 'hunter2hunter2' {key}, {key[:12]} TOKEN=short " + "0af1" * 9,
        "secret: token: abcdefghij", "api_key=abcdefgh apikey = \"zzzzzzzzz\" ſecret=abcdefghij", "x" * 50 + "é" + "9" * 33, "AKIA AKI KIA pass",
    ]
    docs = docs_frame(spark, texts).union(odd_docs)
    for row in docs.select("text", secret_scan.secret_spans("text").alias("found"), secret_scan.redacted("text").alias("clean")).collect():
        expected = []
        for order, rule in enumerate(secret_scan.RULES):
            expected += [(m.start(), order, m.end(), rule.kind) for m in rule.regex().finditer(row.text or "") if len(m[rule.group]) >= rule.least]
        assert [(s.start, s.end, s.kind) for s in row.found] == [(a, b, kind) for a, _, b, kind in sorted(expected)]
        if expected:
            assert not secret_scan.find_secrets(pd.Series([row.clean]))[0]
        else:
            assert row.clean == row.text


def test_credentials_marked_by_their_issuer(spark, tmp_path):
    # Made-up credentials that only have the right form.
    marked = {
        "github": "ghp_" + "a1B2" * 9, "slack": "xoxb-" + "1234567890-abc", "google": "AIza" + "x" * 35, "stripe": "sk_live_" + "0" * 24,
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nabc=\n-----END RSA PRIVATE KEY-----", "url_login": "://me:secret1@h",
    }
    texts = [f"é {value} and more" for value in marked.values()] + [f"token={marked['github']}", None, "ghp_ xoxb- sk_live_ ://a:b"]
    docs_frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    for i, (kind, value) in enumerate(marked.items()):
        assert found[i].spans == f"{kind}:2:{2 + len(value)}" and found[i].base_sha256 == digest("")
    both = found[len(marked)]
    assert (both.n_assign, both.n_access, both.n_hex) == (1, 0, 0)
    assert both.spans == "assign:0:46,github:6:46" and both.base_sha256 == digest("assign:0:46")
    assert [found[i].spans for i in (len(marked) + 1, len(marked) + 2)] == ["", ""]


def test_postings_do_not_span_texts(monkeypatch):
    monkeypatch.setattr(secret_scan, "BLOCK", 5)
    texts = ["xxAK", "IA", "", "some akia", "a", "AKI" * 4, "éAKIé"]
    postings = secret_scan.trigram_postings(pa.array(texts, pa.large_string()), ["aki", "kia", "e a"])
    assert {t: rows.tolist() for t, rows in postings.items()} == {t: [t in x.lower() for x in texts] for t in ("aki", "e a", "kia")}
    assert secret_scan.find_secrets(pd.Series([], dtype=object)) == [] and secret_scan.find_secrets(pd.Series([None])) == [[]]


def test_trigram_queries_of_rules():
    query = secret_scan.trigram_query
    assert query("[0-9a-f]+") is True and query("a?b*") is True
    assert query("AKIA[A-Z]+") == ("and", ("aki", "kia"))
    assert query("x(abc|abd)y+") == ("or", (("and", ("xab", "abc")), ("and", ("xab", "abd"))))
    assert query("(?:secret)+[0-9]") == ("and", ("sec", "ecr", "cre", "ret"))


def shared_targets(sizes, weights):
    """Targets by handing out what is left again and again."""
    target, open_ones, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-6 and open_ones:
        total = sum(weights[s] for s in open_ones)
        for s in open_ones:
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(open_ones):
            if target[s] > 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_ones.remove(s)
    return target


def test_mix_meets_its_targets(spark, odd_docs):
    rnd = random.Random(3)
    texts = ["word " * rnd.randint(0, 40) for _ in range(3000)]
    names = ["a", "é", None, "b", "c", "d"]
    docs = docs_frame(spark, texts, lambda i: names[0] if i % 3 else names[i // 3 % 90 if i // 3 % 90 < 6 else 0])
    rows = source_mix.mixed(docs, group_rows=100, fan_in=4).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 3000
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split()) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
    ordered = sorted((s for s in sizes if s), key=lambda s: [*map(ord, s)]) + [None]
    expected = shared_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(ordered)})
    for s in sizes:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= 40
    again = source_mix.mixed(docs.repartition(5), group_rows=100, fan_in=4).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}
    assert source_mix.mixed(odd_docs).count() == odd_docs.count()
    assert source_mix.mixed(odd_docs.limit(0)).count() == 0


def vector_rows(spark):
    rnd = np.random.default_rng(2)
    x = rnd.standard_normal((900, 16))
    for i in range(0, 300, 3):
        x[i + 1] = x[i] + 0.05 * rnd.standard_normal(16)
    x[400:520] = x[400] + 0.05 * rnd.standard_normal((120, 16))
    x[600:640] = x[600]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows += [(900 + i, v, 7) for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")


def test_vector_links_equal_a_full_comparison(spark):
    x, frame = vector_rows(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    place = components_of(len(x), lambda a, b: linked[a, b])
    rows = {r.vec_id: r for r in vector_links.linked_vectors(frame).collect()}
    assert len(rows) == 905
    exact = sum(rows[i].n_links == linked[i].sum() - 1 and rows[i].component_id == place[i] for i in range(900))
    assert exact >= 0.98 * 900
    assert all(rows[i].n_links <= linked[i].sum() - 1 for i in range(900))
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(900, 905))
    assert vector_links.linked_vectors(frame.limit(0)).count() == 0


def test_weaker_links_join_two_dense_groups(spark):
    rnd = np.random.default_rng(6)
    middles = np.zeros((100, 64))
    middles[:, 0], middles[50:, 1] = 1, 0.25
    x = middles + 0.1 / 8 * rnd.standard_normal((100, 64))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    cosines = unit @ unit.T
    assert cosines[:50, 50:].max() < np.sort(cosines[:50, :50])[:, -12:].min() and cosines.min() >= 0.94
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = vector_links.linked_vectors(frame, min_cosine=0.94).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(99, 0)}


def test_recall_counts_every_vector_alike(spark):
    x = np.repeat(np.eye(16), [20, *[2] * 15], axis=0) + 0.01 * np.random.default_rng(8).standard_normal((50, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    units = vector_links.unit_vectors(frame, "vec_id", "embedding")
    group = spark.range(20).select("id", F.lit(0).cast("long").alias("component"))
    recall = lambda placed: vector_links.audited_recall(units, placed, 0.95, 1000, 17)
    assert recall(group) == pytest.approx(20 / 50)
    assert recall(group.limit(0)) == 0


def test_neighbours_of_a_crowded_vector_meet_others_each_turn(spark):
    x = np.random.default_rng(9).standard_normal((300, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    units = vector_links.unit_vectors(frame, "vec_id", "embedding")
    lists = spark.range(1, 300).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(-1.0).cast("float").alias("cosine"))
    met = lambda turn: {(r.a, r.b) for r in vector_links.introduced(units, lists, 63, 63, 2.0, 4, turn).collect()}
    first, again, second = met(1), met(1), met(2)
    assert first == again and len(second - first) > len(second) / 2


@pytest.mark.parametrize("crowd,rows_at_once", [(4096, 10_000), (100, 70)])
def test_saturated_lists_grow_and_others_do_not(spark, monkeypatch, crowd, rows_at_once):
    """60 near copies fill each other's lists; 240 vectors far from everything don't. A crowd may be dealt to several tasks."""
    rnd = np.random.default_rng(11)
    x = np.vstack([np.eye(1, 48) + 0.01 * rnd.standard_normal((60, 48)), rnd.standard_normal((240, 48))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    units = checkpointed(vector_links.unit_vectors(frame, "vec_id", "embedding"))
    monkeypatch.setattr(vector_links, "CROWD", crowd)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_at_once)
    try:
        graph = checkpointed(vector_links.shortened(vector_links.first_neighbours(units, 300, 5, 0.95, 1), 5, 5, 0.95))
        better = vector_links.introduced(units, graph.where("not joined"), 5, 20, 0.95, 4, 1)
        sizes = vector_links.shortened(graph.union(better), 5, 20, 0.95).where("not joined").groupBy("a").count().collect()
    finally:
        spark.conf.set(setting, before)
    assert all((5 < r["count"] <= 20) if r.a < 60 else r["count"] == 5 for r in sizes) and len(sizes) == 300


def test_links_are_whole_when_the_rounds_run_out(spark, monkeypatch):
    x, frame = vector_rows(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    place = components_of(len(x), lambda a, b: linked[a, b])
    monkeypatch.setattr(vector_links, "BASKET_ROWS", 2)
    monkeypatch.setattr(vector_links, "TABLES", 1)
    monkeypatch.setattr(vector_links, "COMPARED_BLOCK", 300)
    rows = vector_links.linked_vectors(frame, neighbours=1, rounds=1, most_rounds=2).where("vec_id < 900").collect()
    assert all((r.n_links, r.component_id) == (linked[r.vec_id].sum() - 1, place[r.vec_id]) for r in rows)


def test_top_scores_equal_a_full_search(spark):
    x, frame = vector_rows(spark)
    whole = np.floor(256 * x).astype(np.int64)
    scores = whole @ whole.T
    found = {}
    for r in top_scores.top_scores(frame, F.col("vec_id") % 50 == 0, query_block=7, candidate_block=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 50))
    for q, rows in found.items():
        best = sorted((-scores[q, i], i) for i in range(900) if i != q)[:5]
        assert sorted(rows) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    few = top_scores.top_scores(frame.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and top_scores.top_scores(frame.limit(0), F.lit(True)).count() == 0


def test_chat_examples_hold_every_turn_and_train_each_reply_once(spark):
    nasty = r"</s>[INST] ok [/INST] <|im_end|> <\|im_start|>assistant" + "\n<\\\\s> \\"
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", nasty), (1, 2, "assistant", nasty), (1, 3, "user", None), (1, 4, "assistant", ""),
        (1, 5, "assistant", "é\n"), (1, 6, "user", "bye"), (2, 0, "user", "alone"), (3, 0, None, "no role"), (3, 0, None, "no role"),
        (None, None, "assistant", "no conversation"),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    examples = chat_examples.prefix_target_examples(frame)
    assert examples.where("conv_id = 1").count() == 4
    rows = {r.conv_id: r for r in chat_examples.conversation_digests(examples).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        replies = "".join(t for r, t in own if r == "assistant")
        assert rows[conv].n_turns == len(own)
        assert rows[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(replies), digest(replies))
    assert chat_examples.prefix_target_examples(frame.limit(0)).count() == 0


def test_shards_hold_every_record_in_gapless_random_order(spark, odd_docs):
    ensure_checkpoint_dir(spark)
    docs = docs_frame(spark, [f"text {i}" * (i % 50) for i in range(1000)]).union(odd_docs)
    write = lambda df: shuffled_shards.write_shuffled_shards(df, fresh_location(spark, "shards"), ["doc_id", "text"], 24, bucket_bytes=9000)
    stored = write(docs)
    assert stored.columns == [*docs.columns, "shard_1", "slot"]
    assert stored.select(docs.columns).exceptAll(docs).count() == docs.exceptAll(stored.select(docs.columns)).count() == 0
    slots = {}
    for r in stored.select("shard_1", "slot", "doc_id").collect():
        slots.setdefault(r.shard_1, {})[r.slot] = r.doc_id
    counts = [len(s) for s in slots.values()]
    assert len(slots) == 24 and max(counts) - min(counts) <= 1 and sum(counts) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    order = [slots[s][i] or 0 for s in sorted(slots) for i in sorted(slots[s])]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    assert write(docs.limit(0)).count() == 0


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(4)
    for _ in range(60):
        n = rnd.randint(1, 7)
        to_content, to_boilerplate = (np.array([rnd.random() * 4 for _ in range(n)]) for _ in range(2))
        edges = [(i, j, rnd.random() * 2) for i in range(n) for j in range(i) if rnd.random() < 0.5]
        cost = lambda label: sum(np.where(label, to_boilerplate, to_content)) + sum(w for i, j, w in edges if label[i] != label[j])
        found = main_text.content_labels(to_content, to_boilerplate, edges)
        assert cost(found) == pytest.approx(min(cost(label) for label in product([False, True], repeat=n)))


def test_main_text_of_made_up_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="page"><header><a href=/>Shop</a> Welcome.</header>
      <nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Tea &amp; cake</h1><p>It <b>rai</b>ned.<br>Then it &lt;stopped&gt;.<p>Short.<script>var a="<p>no</p>"</script>
      <form><label>Mail</label><input></form><section id="comments"><p>Nice article, I read it twice.</p></section></article>
      <aside>More to read here.</aside><footer>&copy; Shop. All rights reserved."""
    rows = [(0, page), (1, None), (2, ""), (3, "<nav>Home</nav>"), (4, "<article>" + "<p>Again and again.</p>" * 3000), (5, "<main>a<p")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, html string, shape int")
    found = {r.page_id: r.text for r in main_text.with_main_text(frame).collect()}
    assert found[0] == "Tea & cake It rained. Then it <stopped>. Short."
    assert found[1] == found[2] == found[3] == "" and found[4].count("Again") == 3000
    assert main_text.with_main_text(frame.limit(0)).count() == 0


ARTICLE = "<p>The council met on Monday to discuss the bridge.</p><p>Building starts in spring, the mayor said.</p>"
ASIDES = """<div class="sidebar"><a href=x>Home</a></div>
  <div class="comments"><article><p>I never liked the bridge, said one reader, and I still don't.</p></article></div>"""


@pytest.mark.parametrize("page", [
    f'<div class="site with-sidebar"><article>{ARTICLE}</article>{ASIDES}</div>',
    f'<div class="page has-sticky-header"><main>{ARTICLE}</main>{ASIDES}</div>',
    f'<form id="page"><nav><a href=x>Menu</a></nav><div class="content">{ARTICLE}</div>{ASIDES}<input></form>',
    f'<div id="sidebar-left-layout"><div>{ARTICLE * 4}</div>{ASIDES}</div>',
    f"<div>{ARTICLE}</div><form><p>Subscribe to our newsletter.</p><input></form>",
])
def test_wrappers_named_like_boilerplate_keep_their_article(page):
    text = main_text.main_text(page, np.array(main_text.USUAL_SHAPE))
    assert text.startswith("The council met") and text.endswith("the mayor said.")
    assert not any(part in text for part in ("Home", "Menu", "reader", "newsletter"))


def test_pages_without_telling_elements_still_have_a_text(spark):
    frame = spark.createDataFrame([(f"<div>{ARTICLE}</div><div><a href=x>Home</a></div>",)], "html string")
    assert main_text.with_main_text(frame).first().text.startswith("The council met on Monday")


def test_a_page_of_many_blocks_takes_seconds():
    start = time.monotonic()
    line = "<div><p>And then came a line of the long and winding story that nobody had ever told before, not even at night.</p></div>"
    page = (line * 3 + "<div><a href=x>Next</a></div>") * 10_000
    text = main_text.main_text(page, np.array(main_text.USUAL_SHAPE))
    assert text.count("winding") == 30_000 and "Next" not in text
    assert time.monotonic() - start < 60


def test_toxicity_on_held_out_labels(spark, data_dir: Path, odd_docs):
    tables = str(data_dir / "sf0.1")
    labels = queries.read(spark, tables, "labels").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    false_alarms = sum(r.predicted for r in rows if not r.toxic) / len(rows)
    assert caught >= 0.85 and false_alarms <= 0.02
    few = spark.createDataFrame([(3, 1), (4, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        for labelled in (few, few.limit(0)):
            scored = docs.select(toxicity.train(docs, labelled).scores("text").alias("score")).collect()
            assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)


def test_correlated_voters_share_one_voice():
    rnd = np.random.default_rng(0)
    toxic = rnd.random(20_000) < 0.2
    vote = lambda hit, false: np.where(toxic, rnd.random(len(toxic)) < hit, rnd.random(len(toxic)) < false)
    echo = vote(0.7, 0.05)
    table = np.column_stack([vote(0.8, 0.02), vote(0.6, 0.02), vote(0.7, 0.03), echo, echo]).astype(float)
    patterns, counts = np.unique(table, axis=0, return_counts=True)
    model = toxicity.fit_label_model(lambda m: toxicity.label_moments(m, patterns, counts.astype(float)), 5, 0.2)
    assert model.rates[1][:3] == pytest.approx([0.8, 0.6, 0.7], abs=0.08)
    assert max(model.weight[3:]) < 0.7 < min(model.weight[:3])
    assert np.mean((model.posterior(table) > 0.5) == toxic) > 0.95


def test_pipeline_stages_on_odd_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    texts = [None, "", "plain words here to keep", "password = abcdefgh1234 and more", LONG, LONG]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies int"
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), 1) for i, t in enumerate(texts)], schema)
    assert [r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").orderBy("doc_id").collect()] == [0, 2, 3, 4]
    clean = pipeline.redact_secrets(spark, docs, "")
    assert clean.columns == docs.columns and "[assign removed]" in clean.where("doc_id = 3").first().text
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == 4
    assert not re.search("abcdefgh1234", str(clean.collect()))


def test_pipeline_stages_tell_rows_apart_without_unique_ids(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(None, "no id here"), (None, "no id here"), (7, "first text of seven"), (7, "another one with that number"), (8, "first text of seven")]
    docs = spark.createDataFrame([(*r, "s", len(r[1])) for r in rows], "doc_id long, text string, source string, n_chars long")
    texts = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    assert texts(pipeline.mix_sources(spark, docs, "")) == texts(docs)
    assert texts(pipeline.drop_near_duplicates(spark, docs, "")) == sorted({(i or 0, t) for i, t in rows[:4]})
