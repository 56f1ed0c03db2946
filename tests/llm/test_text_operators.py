"""Each text operator against a brute-force version, on rows that the tests make up."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rxsavings.llm import (benchmark_leaks, byte_pairs, language_model, near_duplicates, page_text,
                           personal_data, quality, repeated_lines, repeated_passages, vector_search)

DOCS = "doc_id long, text string, source string, key string, block string, spans string, n string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(words))


def corpus() -> dict[int, str | None]:
    """Invented texts: copies, edited copies, shared passages, very short and odd ones."""
    base, passage = prose(1, 120), prose(2, 60)
    edited = base.split()
    edited[60] = "changed"
    texts = {1: base, 2: base, 3: " ".join(edited), 4: None, 5: "", 6: " \n\t", 7: "one", 8: "one", 9: "A b", 10: "a B"}
    texts |= {20 + i: f"{prose(30 + i, 40)} {passage} {prose(60 + i, 40)}" for i in range(5)}
    lines = [prose(200 + i, 6) for i in range(40)]
    texts |= {40: "\n".join(lines), 41: "\n".join(["first", *lines[5:35], "last\r"]), 42: "ab" * 3000, 43: "\n\n\nB\nC"}
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "k", "b", "x", "n") for i, t in corpus().items()], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_personal_data_matches_the_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def valid(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found.split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                or kind == 3 and 10 <= len(digits) <= 15)

    r = random.Random(3)
    # Random strings of pieces that look like parts of personal data.
    pieces = ["a", "b.", "@", "1", "23", "0", ".", " ", "-", "+", "(", "4", "@c.d", "255", "1.2.3.4", "4539578763621486"]
    for _ in range(5000):
        text = "".join(r.choices(pieces, k=r.randrange(30)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns)
                          for m in re.finditer(p, text) if valid(k, m[0]))
        assert personal_data.personal_spans(text) == expected, text


def test_words_that_disclose_personal_data(spark, no_docs):
    # The address is made up; "zebrafish" stands near it only, "the" everywhere.
    rows = [(i, f"{prose(i, 30)} the zebrafish x{i} the.man@mail.example.com the {prose(99 + i, 30)}") for i in range(4)]
    rows += [(100 + i, f"the {prose(300 + i, 30)} the") for i in range(60)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    texts = dict(rows)
    for i in range(4):
        assert {texts[i][t.start:t.end] for t in found[i].terms} == {"zebrafish"}
    assert all(not found[i].spans and not found[i].terms for i in found if i >= 100)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "[email]" in clean[0] and "zebrafish" not in clean[0] and clean[100] == texts[100] and clean[200] is None
    assert personal_data.personal_data_report(no_docs).count() == 0


def test_names_far_from_an_address_disclose_it(spark):
    # An invented person, named at the start and the end of texts that hold the address in the middle.
    rows = [(i, f"Mrs Quillfeather {prose(i, 80)} p{i} jq@mail.example.com {prose(99 + i, 80)} quillfeather", "x") for i in range(3)]
    rows += [(100 + i, f"mrs {prose(300 + i, 60)}", "x") for i in range(60)] + [(None, "a@b.example.com", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string")
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == len(rows) and clean[0]._id == "x" and clean[None].text == "[email]"
    for i in range(3):
        assert "quillfeather" not in clean[i].text.lower() and "Mrs" in clean[i].text and prose(i, 80) in clean[i].text


def test_words_are_counted_before_they_are_sent(spark):
    # Addresses made up for the test.
    docs = spark.createDataFrame([(i, f"word{i} anna writes to a@b.org about matter {i}") for i in range(9)], "doc_id long, text string")
    holders = docs.selectExpr("doc_id", "'email:a@b.org' AS entity", "doc_id AS passage")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = personal_data.disclosures(holders, docs, 0.0, 3)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # No join that sorts and sends its sides stands between the single words and their count.
    counted = plan[plan.rindex("HashAggregate(keys=[term", 0, plan.index("Generate explode")):plan.index("Generate explode")]
    assert "BroadcastHashJoin" in counted and "SortMergeJoin" not in counted


def test_byte_pairs_equal_the_library_and_decode_back(docs):
    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(5)
    texts = ["".join(chr(r.choice([r.randrange(128), r.randrange(0xD000), 32, 10, 97])) for _ in range(r.randrange(60)))
             for _ in range(3000)] + ["a" * 20000, " " * 5000, "<|endoftext|>", "\x1c\x85  x", "½²", ""]
    pairs = byte_pairs.BytePairs(ranks)
    encoded = list(pairs.encode(texts))
    assert encoded == library.encode_ordinary_batch(texts)
    assert [pairs.decode(ids).decode() for ids in encoded] == texts
    assert [pairs.merge_word(t.encode()) for t in texts[:200] if t] == [
        w for t in texts[:200] if t for w in pairs.replay_merges([t.encode()])]
    tokens = byte_pairs.encode_documents(docs, ranks)
    decoded = {r.doc_id: bytes(r.data).decode() for r in byte_pairs.decode_documents(tokens, ranks).collect()}
    assert decoded == {i: t or "" for i, t in corpus().items()}


def test_repeated_lines_leave_one_copy(docs, no_docs):
    out = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    texts = corpus()
    assert {i: t for i, t in out.items() if i != 41} == {i: t for i, t in texts.items() if i != 41}
    left, lines = out[41].split("\n"), texts[41].split("\n")
    assert left[0] == "first" and left[-1] == "last\r" and len(left) < len(lines)
    assert set(texts[41].split("\n")[1:-1]) <= set(out[40].split("\n"))
    assert repeated_lines.remove_repeated_lines(no_docs).count() == 0


def test_short_repeated_passages_go_completely(spark):
    # Invented passages of one long line and of 2 to 5 lines, each between lines of its own.
    passages = [[prose(500, 60)]] + [[prose(500 + 10 * n + k, 5) for k in range(n)] for n in range(2, 6)]
    rows, expected = [], {}
    for copy in range(3):
        for n, passage in enumerate(passages):
            i = 10 * copy + n
            before, after = prose(1000 + i, 6), prose(2000 + i, 6)
            rows.append((i, "\n".join([before, *passage, "", after])))
            expected[i] = rows[-1][1] if copy == 0 else f"{before}\n{after}"
    # The first copy of lines a and b stays whole, although z and a are in an earlier text.
    z, a, b, c = (prose(3000 + i, 10) for i in range(4))
    rows += [(100, f"{z}\n{a}"), (101, f"{z}\n{a}\n{b}"), (102, f"{a}\n{b}\n{c}"), (103, None)]
    expected |= {100: f"{z}\n{a}", 101: f"{a}\n{b}", 102: c, 103: None}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == expected


def test_ordinary_short_lines_stay(spark):
    # Invented code and dialogue that share closing braces and short answers.
    code = "def {0}() {{\n  if (x) {{\n    {0} = 1;\n  }}\n}}\n"
    talk = "{0} asked.\nYes.\nNo.\n{0} left.\nYes.\nNo."
    texts = {i: form.format(prose(i, 1)) for i, form in enumerate([code, code, talk, talk])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == texts


def test_passages_inside_copies_of_whole_texts_are_found(spark):
    # Texts 1 and 2 are copies up to one line; text 3 shares a passage from their middle.
    lines = [prose(4000 + i, 7) for i in range(60)]
    texts = {1: lines, 2: [*lines[:30], "changed", *lines[31:]], 3: [prose(1, 9), *lines[10:14], prose(2, 9)]}
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == {1: "\n".join(lines), 2: "changed", 3: f"{texts[3][0]}\n{texts[3][-1]}"}
    assert {r.doc_id for r in repeated_lines.remove_repeated_lines(docs, 0.25).collect()} == {1, 3}


def test_quality_learns_the_labels_and_scores_every_text(spark, no_docs):
    # Invented good prose and shouting; the label follows the kind.
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None)], "doc_id long, quality int")
    found = quality.score_documents(docs, labels).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert {r.doc_id for r in found if r.held_out} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(no_docs, labels).count() == 0


def test_benchmark_leaks_with_and_without_edits(spark, no_docs):
    item = prose(7, 40)
    edited = [w if i % 6 else "other" for i, w in enumerate(item.split())]
    rows = [(1, f"{prose(8, 50)} {item.upper()}, {prose(9, 50)}"), (2, f"{prose(10, 50)} {' '.join(edited)} {prose(11, 50)}"),
            (3, prose(12, 100)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, prose(13, 40)), (3, None), (4, "two words"), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks.leaked_items(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1)} and found[1, 1] == 1 and found[2, 1] < 1
    assert benchmark_leaks.leaked_items(no_docs, items).count() == 0
    assert benchmark_leaks.leaked_items(docs, items.limit(0)).count() == 0


def test_edited_leaks_are_found_beside_exact_copies(spark):
    # Invented items; each is copied once exactly, and three times with the same words changed.
    texts, rows, expected = {}, [], set()
    for item_id, (n, changes) in enumerate([(30, 3), (30, 5), (40, 8), (40, 12)]):
        texts[item_id] = prose(700 + item_id, n)
        edited = texts[item_id].split()
        for k in range(changes):
            edited[(2 * k + 1) * n // (2 * changes)] = "other"
        for copy in [texts[item_id], *[" ".join(edited)] * 3]:
            rows.append((len(rows), f"{prose(3000 + len(rows), 50)} {copy} {prose(4000 + len(rows), 50)}"))
            expected.add((rows[-1][0], item_id))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(docs, items).collect()} == expected


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates_equal_all_pairs(docs, no_docs, block_shingles):
    sets, group = {}, {}
    for i, text in corpus().items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[i] = i
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]))[::-1]
            group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, block_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("shard_stretches", [repeated_passages.SHARD_STRETCHES, 1])
def test_repeated_passages_equal_a_count_of_all_strings(docs, shard_stretches):
    texts = {i: (t or "").encode() for i, t in corpus().items()}
    seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeated_passages(docs, shard_stretches).collect()}
    for i, text in texts.items():
        gone = set()
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert found[i] == bytes(b for k, b in enumerate(text) if k not in gone), i


def test_scores_count_tokens_and_improve_on_word_frequencies(spark, no_docs):
    vocabulary = prose(1, 300).split()
    r = random.Random(2)
    rows = []
    for i in range(300):  # each invented text keeps to a few words
        own = r.sample(vocabulary, 20)
        rows.append((i, " ".join(r.choices(own, k=80))))
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    learned = Counter(w for i, t in rows if i % 5 != 1 for w in language_model.tokens(t))
    total = sum(learned.values())
    for row in found:
        words = language_model.tokens(dict(rows)[row.doc_id])
        base = sum(np.log10((learned[w] + 0.5) / (total + 0.5 * (len(learned) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(learned[w] > 0 for w in words), total)
        assert abs(row.base_score - base) < 1e-6
    held = [row for row in found if row.held_out and row.n_tokens > 1]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_document_probabilities_sum_to_one():
    # Three outcomes; after two tokens the chances of all possible third ones add up.
    parent = np.array([0.5, 0.3, 0.2])
    start = language_model.log_probability(np.array([0, 1]), parent[[0, 1]])
    whole = sum(10 ** language_model.log_probability(np.array([0, 1, k]), parent[[0, 1, k]]) for k in range(3))
    assert abs(whole / 10 ** start - 1) < 1e-9


def test_chances_of_all_words_after_a_context_sum_to_one():
    # Three outcomes and two contexts, one of which was never seen.
    parent, count = np.array([0.5, 0.3, 0.2]), np.array([7, 1, 0, 0, 0, 0])
    context, word = np.divmod(np.arange(6), 3)
    p = language_model.predictive(context, word, count, parent, np.random.default_rng(1))
    assert np.allclose([p[:3].sum(), p[3:].sum()], 1) and np.allclose(p[3:], parent)
    assert p[0] > parent[0] and p[2] < parent[2]


def test_one_table_gives_the_exact_chance():
    # A pair seen once has one table, whatever the seating, so the formula can be worked out by hand.
    p = language_model.predictive(np.array([0, 0]), np.array([0, 1]), np.array([1, 0]), np.array([0.4, 0.6]), np.random.default_rng(1))
    d, s = language_model.DISCOUNT, language_model.STRENGTH
    assert np.allclose(p, [(1 - d + (s + d) * 0.4) / (s + 1), (s + d) * 0.6 / (s + 1)])


def test_order_of_words_matters(spark):
    # Invented sentences in which each word has few successors; the last texts are the same words, shuffled.
    follow = {i: [(7 * i + k) % 200 for k in (1, 2, 3)] for i in range(200)}
    r, texts = random.Random(5), []
    for _ in range(300):
        words = [r.randrange(200)]
        while len(words) < 60:
            words.append(r.choice(follow[words[-1]]))
        texts.append([f"w{w}" for w in words])
    shuffled = [r.sample(words, len(words)) for words in texts[:30]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts + shuffled)], "doc_id long, text string")
    score = {row.doc_id: row.score for row in language_model.score_texts(docs, (F.col("doc_id") < 30) | (F.col("doc_id") >= 300)).collect()}
    assert all(score[i] > score[300 + i] + 30 for i in range(30))


def test_word_pairs_are_learned_from_all_blocks(spark, monkeypatch):
    # Invented texts that share one long sentence of words which also occur in any other order.
    words = prose(7, 60).split()
    sentence, r = " ".join(words), random.Random(8)
    rows = [(i, f"{sentence} x{i}") for i in range(40)] + [(40 + i, " ".join(r.sample(words, 60))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {row.doc_id: row for row in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 700)
    dealt = {row.doc_id: row for row in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    for i, row in whole.items():
        assert dealt[i][:5] == row[:5] and abs(dealt[i].base_score - row.base_score) < 1e-6
        assert abs(dealt[i].score - row.score) < 0.05 * abs(row.score)


def test_texts_are_scored_without_being_sent(spark):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(20)], "doc_id long, text string")
    plan = language_model.score_texts(docs, F.col("doc_id") % 5 == 1)._jdf.queryExecution().sparkPlan().toString()
    assert "words#" in plan and "text#" not in plan


def test_main_text_of_pages(spark):
    def page(i: int, body: str) -> str:
        return (f"<html><head><title>t</title><script>var a='</p>';</script><body><nav><a href=x>Menu {i}</a></nav>"
                f"<div class='post-{i}'>{body}</div><div class=comments>I disagree strongly with this article, sir.</div>"
                "<footer>&copy; us</footer>")

    rows = [(i, "http://a.example.com/x", page(i, f"<h1>Head</h1><p>Some <b>bo</b>ld text &amp; more,\n no {i}.<p>End")) for i in range(3)]
    rows += [(10, None, None), (11, "http://a.example.com/", ""), (12, "no url", "<p>Plain text<br>here")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Head Some bold text & more, no {i}. End" for i in range(3)}, 10: "", 11: "", 12: "Plain text here"}


@pytest.mark.parametrize("article, expected", [
    ("<h1>Head</h1><p>Intro.</p><section><p>{0}</section><section><p>{0}</section>", "Head Intro. {0} {0}"),
    ("<p>Intro.</p><ul><li>{0}<li>{0}</ul><p>End.</p>", "Intro. {0} {0} End."),
    ("<p>Intro.</p><table><tr><td>{0}<td>{0}</table><p>End.</p>", "Intro. {0} {0} End.")])
def test_articles_keep_text_around_inner_containers(article, expected):
    long = prose(5, 60)
    for tag in ("article", "main", "div class=text"):
        page = f"<body><nav>Menu</nav><{tag}>{article.format(long)}</{tag.split()[0]}><footer>Us</footer>"
        if tag.startswith("div"):
            page = page.replace("Intro.", f"Intro. {long}")
        found = page_text.text_at(page, page_text.best_container(page))
        assert found == (expected.replace("Intro.", f"Intro. {long}") if tag.startswith("div") else expected).format(long)


@pytest.mark.parametrize("start", ["div class='content no-sidebar'", "article class='post category-social'"])
def test_articles_in_wrappers_named_like_other_parts(start):
    text, comment = prose(6, 60), prose(7, 90)
    page = (f"<body><div>Top</div><{start}><h1>Head</h1><p>{text}</p><div class=comments>{comment}</div>"
            f"</{start.split()[0]}><div class=sidebar>{comment}</div>")
    found = page_text.text_at(page, page_text.best_container(page))
    assert f"Head {text}" in found and comment not in found


@pytest.mark.parametrize("start", ["section id=social-policy", "div class=related-work", "table class='share-prices'"])
def test_parts_of_an_article_named_like_others_stay(start):
    text, links = prose(8, 60), f"<a href=x>{prose(9, 9)}</a>"
    page = (f"<body><article><h1>Head</h1><p>{text}</p><{start}><tr><td>{text}</{start.split()[0]}><div class=related-posts>{text}</div>"
            f"<div class=related-news>{links}</div><p class=newsletter>Sign<br>up<p>un<strike>believ</strike>able</article>")
    assert page_text.text_at(page, page_text.best_container(page)) == f"Head {text} {text} unbelievable"


def test_nearest_vectors_equal_all_products(spark):
    r = random.Random(4)
    rows = [(i, [r.gauss(0, 0.3) for _ in range(8)]) for i in range(300)] + [(400 + i, [0.5] * 8) for i in range(30)]
    rows += [(500, None), (510, [None] * 8), (520, [float("nan")] * 8), (530, [0.1] * 3)]
    vectors = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, v in rows if i not in (500, 510, 520)}
    expected = set()
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(map(int.__mul__, vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert set(map(tuple, vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect())) == expected
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
