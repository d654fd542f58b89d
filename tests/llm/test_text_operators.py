"""Text-corpus operators against brute force, round trips and held-out rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import string
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import (decontamination, page_text, pieces, quality_rules, repeats, secrets, sharding, simhash,
                            token_files, warc)
from ledgerline.llm.shared import join_counted

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo", "zi") for b in ("ban", "del", "gor", "pim", "sat")]
SCHEMA = "doc_id bigint, text string, fp int, words string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, blanks, nulls and odd characters."""
    base, long = prose(1, 120), prose(2, 6000)
    near = base.replace(base.split()[60], "changed")
    texts = [base, base, near, long, long[:40_000], None, "", " \t\n", "one", "two words", prose(3, 60),
             "é　日本 \U0001f600 don't\r\n\n  x  ", "a a a a a a a\nb\nb\n\nb", prose(4, 70) + " " + prose(3, 60)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, base, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_measures(spark, docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for row in docs.collect():
        words = (row.text or "").encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set()
        lines = [line for line in (row.text or "").split("\n") if line.encode().split()]
        r = got[row.doc_id]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_stop_words_are_asked_of_listed_languages_only(spark):
    r = random.Random(6)
    text = " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(80))
    langs = ["pl", "en", None, "de-AT", "FR", "pt_BR", "und"]
    rows = spark.createDataFrame([(k, text, lang) for k, lang in enumerate(langs)], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in quality_rules.judge(rows).where("kept").collect()} == {0, 5}
    assert {r.lang for r in quality_rules.keep_good(rows).collect()} == {"pl", "pt_BR"}


def test_near_duplicates_match_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    ids = np.array([10**6 if r.doc_id is None else r.doc_id for r in rows])
    for _ in ids:
        ids = np.array([ids[n].min() for n in near])
    assert [r.component_id for r in rows] == ids.tolist()
    kept = simhash.keep_first(docs.unionByName(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(ids.tolist()))


@pytest.mark.parametrize("bits", [0, 3, 8, 11])
def test_links_of_any_radius_match_brute_force(spark, bits):
    r = np.random.default_rng(bits)
    # Pairs whose differing bits are spread evenly over the fingerprint.
    one = r.integers(0, 2**63, 100, dtype=np.uint64)
    spread = sum(1 << (k * 64 // max(bits, 1)) for k in range(bits))
    values = np.unique(np.concatenate([one, one ^ np.uint64(spread)]))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= bits
    rows = spark.createDataFrame([(int(v), k) for k, v in enumerate(values.view(np.int64))], "fp bigint, first_id bigint")
    got = {(min(x), max(x)) for x in simhash.near_links(rows, bits).collect()}
    assert got == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b}


def test_tree_links_connect_dense_clouds():
    r = np.random.default_rng(5)
    centre = r.integers(0, 2**63, 4, dtype=np.uint64)
    flips = np.uint64(1) << r.integers(0, 64, (300, 4), dtype=np.uint64)
    values = np.unique(r.choice(centre, 300) ^ np.bitwise_xor.reduce(flips, axis=1))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3

    def groups(adjacent):
        label = np.arange(len(values))
        for _ in label:
            label = np.array([label[a].min() for a in adjacent])
        return label.tolist()

    linked = np.eye(len(values), dtype=bool)
    for a, b in simhash.BKTree(values, 3).link_all():
        assert near[a, b]
        linked[a, b] = linked[b, a] = True
    assert groups(linked) == groups(near)


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, prose(3, 60)), (2, prose(9, 30)), (3, None), (4, ""), (5, "two words"),
                                   (6, " ".join(prose(2, 6000).split()[5000:5400]))], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(10, 1), (13, 1), (9, 5), (3, 6)}
    assert decontamination.drop_leaking(docs, items).where("doc_id IN (3, 9, 10, 13)").count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_a_search_of_all_pairs(spark):
    # Made-up items and documents that share one phrase, some with parts of an item.
    phrase = "which of the following is the best answer to it"
    items = [f"{phrase} {prose(i, 12)}" for i in range(100)] + [phrase]
    docs = [f"{prose(1000 + i, 30)} {phrase} " + " ".join(items[i % 101].split()[i % 7:]) * (i % 3 == 0) for i in range(200)]

    def shingles(text):
        words = text.split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    held = [shingles(d) for d in docs]
    want = {(d, i) for i, item in enumerate(items) for d, found in enumerate(held)
            if len(shingles(item) & found) >= 0.8 * len(shingles(item))}
    frames = [spark.createDataFrame(list(enumerate(texts)), f"{name} bigint, text string")
              for texts, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(*frames).collect()} == want and len(want) > 230


def test_a_stock_phrase_makes_no_candidates(spark):
    # Made-up items that share one phrase of nine words.
    phrase = "which of the following is the best answer to"
    rows = spark.createDataFrame([(i, f"{phrase} {prose(i, 25)}") for i in range(1000)], "item_id bigint, text string")
    hashed = decontamination.shingle_rows(rows, "item_id", "text", True)
    common = decontamination.shingle_rows(spark.createDataFrame([(1, phrase)], "id bigint, text string"), "id", "text", True)
    assert decontamination.signatures(hashed).join(common, "shingle").count() == 0


def test_shards(spark):
    rows = spark.createDataFrame([(i, prose(i, 20 + i % 9)) for i in range(3000)] + [(9999, None)], "doc_id bigint, text string")
    out = sharding.assign(rows, 8).collect()
    load = [sum(r["size"] for r in out if r.shard == k) for k in range(8)]
    assert max(load) < 1.01 * min(load)
    for k in range(8):
        assert sorted(r.slot for r in out if r.shard == k) == list(range(sum(r.shard == k for r in out)))
    sizes = {s: 10 + s % 7 for s in range(100)}
    first = sharding.rebalance(sizes, 4)
    grown = sharding.rebalance(sizes, 5, first)
    assert all(grown[s] in (first[s], 4) or sizes[s] for s in sizes) and len(set(grown.values())) == 5


def test_archives(spark, tmp_path):
    # Made-up pages, one with text that looks like the end of a record.
    html = ["<p>a</p>", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "", None, "é"]
    pages = spark.createDataFrame([(i, f"http://e.org/{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    warc.write_archives(warc.resolve(pages), f"{tmp_path}/w")
    got = {r.page_id: tuple(r)[1:] for r in warc.payload_index(warc.read_archives(spark, f"{tmp_path}/w")).collect()}
    refers = {0: 1, 3: 4}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert got[i] == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                          "revisit" if i in refers else "response", refers.get(i))


def test_page_text(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><div class='cookie-notice'>We use cookies</div>"
            "<nav><ul><li><a href='/'>Home</a></ul></nav><main><h1>Title &amp; more</h1><p>First  line<br>goes\non.<p>Second "
            "<b>one</b>.<script>var t='</p>';</script></main><section id=comments><p>Nice post!</p></section>"
            "<footer>&copy; 2020</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract(pages).collect()}
    text = "Title & more\nFirst line goes on.\nSecond one."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("wrapper", ["<form id=aspnetForm>", "<div class='page has-sidebar'>", "<div class='with-nav'><form>"])
@pytest.mark.parametrize("story", ["article", "main", "div"])
def test_page_wrappers_are_no_furniture(wrapper, story):
    words = [f"{prose(k, 40)}." for k in range(3)]
    page = (f"<body>{wrapper}<nav><a href='/'>Home</a></nav><{story}><p>{words[0]}</p><p>{words[1]}</p><p>{words[2]}</p></{story}>"
            "<div class=sidebar><p>Other things to read here.</p></div>"
            "<div class=related-posts><article><p>Another story.</p></article></div>"
            "<section id=comments><article><p>Nice post!</p></article></section></body>")
    if story == "div":
        page = page.replace("article", "div")
    assert page_text.main_text(page, page_text.PRIOR) == "\n".join(words)


def test_minimum_cut_is_cheapest():
    r = random.Random(3)
    for _ in range(40):
        n = r.randint(1, 8)
        lean = [r.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, r.uniform(0, 1)) for a in range(n) for b in range(a) if r.random() < 0.5]

        def cost(keep):
            return (sum(max(0, v) for v, k in zip(lean, keep) if not k) + sum(max(0, -v) for v, k in zip(lean, keep) if k)
                    + sum(w for a, b, w in edges if keep[a] != keep[b]))

        best = min(cost([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert cost(page_text.cut(lean, edges)) == pytest.approx(best)


@pytest.mark.parametrize("page", [
    '<nav>Home About</nav><article class="post tag-cookies category-search">{}</article><footer>Imprint</footer>',
    "<article><img alt=it's src=x>{}</article>", "<article><svg/>{}<svg><text>no</text></svg></article>",
    '<article><a title="x>y" href=z></a>{}</article>', "<article><object data=x>{}</article>", "<main>{}<select><option>no</select></main>"])
def test_articles_survive_ordinary_markup(page):
    story = "This made-up sentence stands for the article and is long enough to be kept."
    assert page_text.main_text(page.format(f"<p>{story}</p><p>{story}</p>"), page_text.PRIOR) == f"{story}\n{story}"


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<div class=nav>x", '<a x="', "<b><li>", "<i></p>", "<object>", "<!x", "<p>Word. "])
def test_broken_pages_take_linear_time(part):
    # One megabyte of broken markup; a method that rescans it takes minutes.
    start = time.process_time()
    page_text.main_text(part * (1_000_000 // len(part)), page_text.PRIOR)
    assert time.process_time() - start < 15


def test_pieces_match_the_library(docs):
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.round_trip(docs, path).collect():
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
    decoded = pieces.decode(pieces.encode(docs, path), path).collect()
    assert sorted(r.text for r in decoded) == sorted(r.text or "" for r in docs.collect())


def test_token_files(spark, docs, tmp_path):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    named = docs.where("doc_id IS NOT NULL")
    token_files.write_files(named, f"{tmp_path}/t", path)
    library, start = Tokenizer.from_file(path), 0
    got = token_files.index_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    for r, want in zip(got, named.orderBy("doc_id").collect(), strict=True):
        ids = np.array(library.encode(want.text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert tuple(r) == (want.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_ids_of_odd_texts():
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(open(path, encoding="utf-8").read())
    texts = ["", " ", "\n", "hello <|endoftext|> world", "a  b", "a   b\n\n\nc", "don't,'s .5 3.5 1,2 a.b ...", "\0a.", ".a", "_. x",
             "a\x1c b\x85c", "a\n b", "Ⅷ. ²,x", "é　日本 \U0001f600 don't\r\n\n  x  ", prose(9, 300)]
    counts, ids = encoder.encode(pa.array(texts))
    for text, count, found in zip(texts, counts, ids.to_pylist(), strict=True):
        want = library.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(found, dtype="<u2").tolist() == want and count == len(want)


def check_passages(docs):
    texts = {r.doc_id: (r.text or "").encode().split() for r in docs.where("doc_id IS NOT NULL").collect()}
    places: dict = {}
    for i, words in texts.items():
        for k in range(len(words) - 49):
            places.setdefault(tuple(words[k:k + 50]), set()).add((i, k))
    want = {(i, k + j) for p in places.values() if len({i for i, _ in p}) > 1 for i, k in p for j in range(50)}
    got = repeats.repeated_passages(docs).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.first_word, r.first_word + r.n_words)} == want


def test_repeated_passages_match_brute_force(spark, docs):
    check_passages(docs)
    # In each group two texts share 50 words split around a run of 25; the
    # others share that run and what lies on one side of it, under 50 in all.
    texts = []
    for g in range(0, 100_000, 1000):
        left, seed, right = prose(g, 5), prose(g + 1, 25), prose(g + 2, 20)
        for k in range(22):
            before = left if k % 2 or k < 2 else prose(g + 100 + k, 5)
            after = right if k % 2 == 0 or k < 2 else prose(g + 200 + k, 20)
            texts.append(" ".join([prose(g + 300 + k, 3), before, seed, after, prose(g + 400 + k, 3)]))
    check_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    # Pairs that share a line all texts have and the ten words before it, in many tasks.
    line = prose(23, 40)
    texts = [" ".join([prose(5000 + k, 30), prose(7000 + k // 2, 10), line, prose(9000 + k, 30)]) for k in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_keys_join_like_others(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") < 25_000, 1).otherwise(F.col("id")).alias("key"), "id")
    facts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("key % 3 <> 0")
    want = rows.join(facts.drop("n"), "key")
    got = join_counted(rows, facts, "key")
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert join_counted(rows, facts.limit(0), "key").count() == 0


def test_secret_forest_on_held_out_findings(spark, docs):
    words = secrets.read_words(f"{VOCABULARIES}/word_bpe_49k.json")
    model = secrets.train(secrets.example_findings(spark, words, 3000, seed=1), words)
    # Values are made up; each stands in a text of its own.
    held = secrets.example_findings(spark, words, 600, seed=2).withColumn("doc_id", F.monotonically_increasing_id())
    texts = held.select("doc_id", F.concat("before", "value", "after").alias("text"))
    found = {r.doc_id for r in secrets.scan(texts, words, model).select("doc_id").distinct().collect()}
    truth = {r.doc_id: r.secret for r in held.collect()}
    assert np.mean([(k in found) == bool(s) for k, s in truth.items()]) > 0.9
    assert secrets.scan(docs, words, model).count() == 0
    one = spark.createDataFrame([(1, 'x token = "0f3a9c77be12d4e8a6b5c4d3e2f1a0b9" y', 45)], "doc_id bigint, text string, n_chars bigint")
    assert secrets.redact(one, secrets.scan(one, words, model)).first().text == 'x token = "[SECRET]" y'


def test_secrets_are_found_in_every_form(spark):
    words = secrets.read_words(f"{VOCABULARIES}/word_bpe_49k.json")
    model = secrets.train(secrets.example_findings(spark, words), words)
    r = random.Random(4)
    of = lambda chars, n: "".join(r.choices(chars, k=n))
    key, letters = string.ascii_letters + string.digits, string.ascii_letters
    # All credentials are made up for this test.
    forms = {
        "line": lambda: ("# settings\nAWS_SECRET_ACCESS_KEY=", of(key + "/+", 40), "\nREGION=eu"),
        "unquoted": lambda: ("run it with api_key=", of(key, 32), " and wait"),
        "parameter": lambda: ("see https://example.org/v1/items?access_token=", of(key, 32), "&page=2 for more"),
        "letters": lambda: ("the file says password: ", of(letters, 16), "\nand no more"),
        "symbols": lambda: ('login with password = "', of(key, 5) + "!" + of(key, 4) + "@" + of(key, 3), '" first'),
        "short": lambda: ("DB_PASSWORD=", of(letters, 5) + of(string.digits, 3) + "!", "\n"),
    }
    rows = [(k, form, *make()) for k, (form, make) in enumerate((f, m) for f, m in forms.items() for _ in range(100))]
    texts = spark.createDataFrame([(k, before + value + after) for k, _, before, value, after in rows], "doc_id bigint, text string")
    clean = {d.doc_id: d.text for d in secrets.redact(texts, secrets.scan(texts, words, model)).collect()}
    for form in forms:
        whole = [clean[k] == f"{before}[SECRET]{after}" for k, f, before, _, after in rows if f == form]
        assert np.mean(whole) > 0.9, form
    # Sentences about credentials hold none.
    plain = ["Enter your password to continue.", "The token expired yesterday.", "author: Kowalski", "password: required",
             "The secret garden is open.", "token = get_token()", "password=${DB_PASSWORD}"]
    none = spark.createDataFrame(list(enumerate(plain)), "doc_id bigint, text string")
    assert secrets.scan(none, words, model).count() == 0


def test_rows_without_an_id_are_cleaned_too(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", VOCABULARIES)
    # The credential is made up for this test.
    texts = ['x token = "0f3a9c77be12d4e8a6b5c4d3e2f1a0b9" y', prose(3, 60), prose(4, 60)]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, texts[1])], "item_id bigint, text string")
    kept = decontamination.drop_leaking(rows, items)
    assert {r.text for r in kept.collect()} == {texts[0], texts[2]}
    assert {r.text for r in corpus_pipeline.redact_secrets(spark, kept, "").collect()} == {'x token = "[SECRET]" y', texts[2]}


def test_short_secrets_leave_longer_words_whole(spark):
    one = spark.createDataFrame([(1, "password=ma.n1 ma.n12 (ma.n1)")], "doc_id bigint, text string")
    found = spark.createDataFrame([(1, 9, "ma.n1")], "doc_id bigint, start bigint, value string")
    assert secrets.redact(one, found).first().text == "password=[SECRET] ma.n12 ([SECRET])"
