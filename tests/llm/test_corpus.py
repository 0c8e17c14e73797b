"""Corpus operators against plain versions, on small rows made up for the tests."""

import random
import re
import time

import numpy as np
import pytest

from changemart.llm import language, mixing, neighbours, pages, personal, quality, simhash, tokens, topk, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with an extra column whose name an operator uses itself."""
    rows = [(k, t, "en", sources[k % len(sources)], len(t or ""), "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 6))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [words(rng, rng.randrange(1, 200)) for _ in range(40)]
    near = [f"{text} {words(rng, 1)}" for text in base[:20] for _ in range(3)]
    return [None, "", " \n", "One", "one two", "x" * 30_000, *base, *near, *base[:5]]


@pytest.mark.parametrize("limit", [1, 64])
def test_groups_match_all_pairs(spark, texts, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    group = {k: k for k in prints}
    for _ in prints:
        moved = {k: min(group[j] for j in prints if (prints[j] ^ prints[k]).bit_count() <= 2) for k in prints}
        if moved == group:
            break
        group = moved
    assert {r.doc_id: r.component_id for r in found} == group
    kept = simhash.keep_one_of_each_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_any_cut_gives_the_same_tokens(monkeypatch):
    vocabulary = tokens.Vocabulary(tokens.read_ranks())
    monkeypatch.setattr(tokens, "PART_CHARS", 5)
    rng = random.Random(2)
    pieces = ["'", "'re", "s", " ", "  ", "\n", "　", "\x1c", "a", "the", "é", "12", "!", "😀"]
    for _ in range(1500):
        text = "".join(rng.choices(pieces, k=rng.randrange(50)))
        ids = vocabulary.encode(text)
        assert ids.tolist() == vocabulary.encoder.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_texts_survive_encoding(spark, texts):
    docs, ranks = documents(spark, texts), tokens.read_ranks()
    back = tokens.decode_ids(tokens.encode_texts(docs, ranks), ranks)
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(texts))


def test_mixture_meets_its_targets(spark, texts):
    docs = documents(spark, texts)
    rows = mixing.mixture(docs, mixing.length_weight(docs.text)).collect()
    size = {k: len((t or "").split()) for k, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in rows} == size
    for source in range(3):
        own = [r for r in rows if r.doc_id % 3 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(size.values())
        assert own[0].target <= 3 * own[0].source_size and all(r.taken <= 3 * r.size for r in own)
    assert sum({r.doc_id % 3: r.target for r in rows}.values()) == pytest.approx(sum(size.values()))
    assert {c for c in mixing.mixed(docs, mixing.length_weight(docs.text)).columns} == set(docs.columns)


def test_personal_data_patterns_and_tagger(spark):
    # Invented addresses and numbers.
    text = "ask a.b@mail.example.com or 10.0.0.1, +1 (269) 555-3296 4524132264652876 and 300.1.1.1"
    rows = personal.personal_data(documents(spark, [None, "", text, "nothing 12345 here"])).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].spans == found[1].spans == found[3].spans == ""
    assert (found[2].n_email, found[2].n_ip, found[2].n_card, found[2].n_phone) == (1, 1, 0, 0)
    assert {s.split(":")[0] for s in found[2].spans.split(",")} == {"email", "ip", "phone", "card"}
    masked = personal.mask_personal_data(documents(spark, [text])).first()
    assert masked.text.startswith("ask <email> or <ip>,") and masked.n_chars == len(masked.text)


def test_pattern_spans_equal_a_plain_search():
    # Invented numbers; digits passing the checks are made often enough by chance.
    patterns = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        if kind == "phone":
            return 9 <= len(digits) <= 15
        doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0

    rng, seen = random.Random(9), set()
    for _ in range(6000):
        text = "".join(rng.choices("0123456789 -.+()a", [3] * 10 + [1, 1, 2, 1, 0.3, 0.3, 0.5], k=40))
        expected = [(*m.span(), kind) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if fits(kind, m[0])]
        assert sorted(personal.pattern_spans(text)) == sorted(expected)
        seen |= {kind for *_, kind in expected}
    assert seen == set(patterns)


def test_national_numbers_are_masked(spark):
    # Invented numbers.
    masked = personal.mask_personal_data(documents(spark, ["please call 555-123-4567 for it, order 2024-01-05"])).first()
    assert masked.text == "please call <phone> for it, order 2024-01-05"


def test_exact_copies_leave_one_row(spark):
    rows = [(7, "the very same text here"), (7, "the very same text here"), (7, "the very same text here"), (None, "the very same text here"), (None, "the very same text here"), (1, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in simhash.keep_one_of_each_group(docs).collect()) == ["other words", "the very same text here"]


def test_copies_of_a_near_row_take_one_place(spark):
    rows = [(0, [0.0, 1.0])] + [(1, [0.1, 1.0])] * 12 + [(k, [float(k), 1.0]) for k in range(2, 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r.vec_id for r in neighbours.nearest(table.where("vec_id = 0"), table, k=5, recall=1.0).orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_queries_are_sent_to_parts_instead_of_to_each_bucket(spark):
    made = np.random.default_rng(8).normal(size=(600, 12)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made)], "id long, vector array<float>").coalesce(1)
    index = neighbours.fit(made.astype(float), 1, 10, 2, 64)
    blocks = neighbours._probes(table, index, np.arange(600), made.astype(float), 5).collect()
    sent = [k for block in blocks for k in np.frombuffer(block.ids, np.int64)]
    visited = sum(np.unpackbits(np.frombuffer(block.visits, np.uint8)).sum() for block in blocks)
    assert len(blocks) == 64 and len(sent) == 64 * 600 and visited == 1024 * 600


def test_every_query_finds_as_many_rows_as_wanted(spark):
    made = np.random.default_rng(9).normal(size=(5000, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made)], "vec_id long, embedding array<float>")
    assert neighbours.nearest(table.where("vec_id % 10 = 0"), table, k=10, functions=6).count() == 5000


def test_near_copies_in_any_number_leave_the_smallest_ids(spark):
    rows = [(k, [1.0, 2.0]) for k in range(500)] + [(k, [float(k), 1.0]) for k in range(500, 520)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    near = neighbours.nearest(table.where("vec_id IN (3, 400)"), table, k=4, recall=1.0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in near] == [(3, k, 0.0) for k in (0, 1, 2, 4)] + [(400, k, 0.0) for k in range(4)]


def test_email_search_equals_its_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("a.@- b", k=25))
        assert [s[:2] for s in personal._emails(text)] == [m.span() for m in pattern.finditer(text)]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def test_searches_match_brute_force(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(size=(300, 8)).astype(np.float32)
    made[40:60] = made[40]
    nan = float("nan")
    rows = [(k, v.tolist(), "x") for k, v in enumerate(made)] + [(900, None, "x"), (901, [nan] * 8, "x"), (902, [None] * 8, "x"), (903, [], "x")]
    table = vectors(spark, rows)
    best = topk.exact_top_k(table.where("vec_id % 20 = 0"), table, k=5).collect()
    whole = np.floor(made.astype(float) * 64).astype(int)
    near = neighbours.nearest(table.where("vec_id % 20 = 0"), table, k=5).collect()
    hits = 0
    for query in range(0, 300, 20):
        scores, distances = whole @ whole[query], np.sqrt(((made.astype(float) - made[query]) ** 2).sum(1))
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        assert [(r.vec_id, r.score) for r in sorted(best, key=lambda r: r.rank) if r.query_id == query] == [(k, scores[k]) for k in order]
        close = [k for k in np.lexsort((np.arange(300), distances)) if k != query][:5]
        hits += len({r.vec_id for r in near if r.query_id == query} & set(close))
    assert hits >= 0.9 * 75
    assert topk.exact_top_k(table.limit(0), table.limit(0)).count() == neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_quality_keeps_trusted_text_and_drops_noise(spark):
    rng = random.Random(5)
    good, noise = [words(rng, 80) for _ in range(60)], ["$#! %% QX** " * 30, None, ""]
    docs = documents(spark, good + noise)
    labels = spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_well_formed(docs, labels).collect()}
    assert len(kept) >= 58 and not kept & {60, 61, 62}
    assert quality.judge(docs, labels.limit(0)).where("kept").count() == 61


def test_quality_drops_each_kind_of_bad_text(spark):
    # Made-up prose, and the same words repeated, in capitals, in cells and with symbols.
    rng = random.Random(6)
    common = "of the and to in a is that it for on was with as be by are this from".split()
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else words(rng, 1) for _ in range(150))
    good, unseen = [prose() for _ in range(80)], [prose() for _ in range(20)]
    repeated = ["of " * 150, "the and " * 100, " ".join(f"{word} " * 12 for word in common[:8])]
    others = [" !! ".join(prose().upper().split()), " | ".join(prose().split()), "&&& ".join(prose().split())]
    labels = spark.createDataFrame([(k, 1) for k in range(80)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_well_formed(documents(spark, good + unseen + repeated + others), labels).collect()}
    assert len(kept & set(range(80))) >= 78 and len(kept & set(range(80, 100))) >= 18 and max(kept) < 100


def test_page_text_leaves_out_what_is_not_the_article(spark):
    page = """<html lang=en><nav><a>x</a></nav><div class="cookie-notice">ok?</div><div><h1>A &amp; B</h1><p>It was the best of
    times, it was<br>the worst of times, and so on for a while in the book.</p></div><div id=comments><p>First!</p></div>"""
    assert pages.main_text(page) == "A & B\nIt was the best of times, it was the worst of times, and so on for a while in the book."
    rows = [(1, None, page), (2, "http://a.example", None), (3, "", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.n_chars for r in pages.page_texts(table).orderBy("page_id").collect()][1:] == [0, 0]
    docs = spark.createDataFrame([(1, "en", "it was the best of times " * 9), (2, "de", "es war die beste der zeiten " * 9)], "doc_id long, lang string, text string")
    assert language.identify(table, docs).where("page_id = 1").first().language == "en"


def test_page_text_keeps_what_only_looks_like_boilerplate():
    story = "It was the best of times, it was the worst of times, and so on for a while in the book."
    for name in ("site has-sidebar", "no-sidebar", "widget"):
        assert pages.main_text(f"<div class='{name}'><article><p>{story}</p></article></div>") == story
    for notice in ("<p class=notice>Old<p>", "<ul><li class=menu>Old<li>", "<ul><li class=menu><p>Old</ul><p>", "<table><tr><td class=ad>Old<td>"):
        assert pages.main_text(f"<article>{notice}{story}</article>") == story
    assert pages.main_text(f"<hr class=ad><p>{story}</p><p class=notice>Old") == story
    assert pages.main_text(f"<article><p>{story}</p><div id=comments><article>First!</article></div></article>") == story


@pytest.mark.parametrize("name", """related-posts related-articles user-comments reader-comments comment-thread comment-form cookie-policy share-buttons
    promo-text sidebar-widgets advert-label site-notice-text relatedPosts""".split())
def test_page_text_leaves_out_named_boilerplate(name):
    story = "It was the best of times, it was the worst of times, and so on for a while in the book."
    other = "You can read all about it here, and it is what we said that it would be for you and for us."
    assert pages.main_text(f"<article><p>{story}</p><div class='{name}'><p>{other}</p></div></article>") == story
    assert pages.main_text(f"<body><div class='{name}'>{other}</div><div class='ad-free no-comments'>{story}</div>") == story


def test_article_keeps_its_linked_paragraphs():
    story = "It was the best of times, it was the worst of times, and so on for a while in the book."
    links = "".join(f"<li><a href=/{k}>Another story, number {k}</a></li>" for k in range(4))
    page = f"<article><p>{story}</p><p><a href=/x>The whole book</a></p><p>{story}</p><ul>{links}</ul></article>"
    assert pages.main_text(page) == f"{story}\nThe whole book\n{story}"


def test_tags_without_an_end_take_no_time():
    start = time.process_time()
    assert pages.main_text("<p>text" + "<a " * 350_000) == "text"
    assert time.process_time() - start < 1


def test_rare_language_has_a_model(spark):
    rows = [(k, "en", "it was the best of times") for k in range(20_000)] + [(20_000, "de", "x " * 2000 + "es war die beste der zeiten " * 99)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    page = "<html lang=de><p>" + "es war die beste der zeiten " * 9
    table = spark.createDataFrame([(1, "http://a.example", page)], "page_id long, url string, html string")
    assert language.identify(table, docs).first().language == "de"


def test_longest_rule_decides(spark):
    addresses = ["HTTP://Www.Example.NET/en/1?q", "http://a.net/x", "http://a.net", "http://b.example.com/de/", "nothing", None, "http://casino-1.example.com/#a"]
    table = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    found = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge(table, rules).collect()}
    assert found[0] == ("www.example.net", "/en/1", "example.net/en/")
    assert [found[k][2] for k in range(1, 7)] == ["net/", None, "example.com/de/", None, None, None]
    assert found[4][:2] == found[5][:2] == ("", "") and found[6][1] == "/"
