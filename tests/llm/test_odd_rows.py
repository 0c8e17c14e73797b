"""Every corpus operator on empty tables and on odd rows made up for the tests."""

import pytest

from changemart.llm import alignment, language, mixing, neighbours, pages, personal, quality, repeats, simhash, tokens, topk, urls

# Extra columns named like those the operators add or use on the way.
CLASHING = ("name", "key", "size", "span", "count", "doc", "copy", "surprise", "typical", "most", "kept", "ids", "fingerprint",
            "component_id", "host", "path", "rule", "verdict", "declared", "language", "rank", "score", "low", "id", "features",
            "runs", "place", "part", "fragment", "groups", "pairs", "links", "times", "first", "second", "n")
EXTRA = ", ".join(f"{name} string" for name in CLASHING)
DOCS = f"doc_id long, text string, lang string, source string, {EXTRA}"
PAGES = f"page_id long, url string, html string, {EXTRA}"
VECTORS = f"vec_id long, embedding array<float>, {EXTRA}"
LABELS = f"doc_id long, quality int, {EXTRA}"

DOC_ROWS = [(1, None, None, None), (2, "", "en", "a"), (3, "same words here", "en", "a"), (3, "same words here", "en", "a"),
            (4, "same words here", None, "b"), (5, "word " * 50_000, "de", ""), (6, "\x00 � 😀", "xx", None)]
PAGE_ROWS = [(1, None, None), (2, "", ""), (3, "http://", "<"), (4, "http://a.b/c", "<p>" + "word " * 50_000), (4, "http://a.b/c", "<p>" + "word " * 50_000),
             (5, "://x?y#z", "</div></div><p>&#x110000;&bogus;")]
VECTOR_ROWS = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [1.0]), (7, [float("inf"), 1.0])]


def table(spark, rows, schema):
    return spark.createDataFrame([(*row, *["x"] * len(CLASHING)) for row in rows], schema)


def weight(docs):
    return mixing.length_weight(docs.text)


DOC_OPERATORS = {
    "groups": lambda docs, labels: simhash.near_duplicates(docs),
    "tokens": lambda docs, labels: tokens.token_digests(docs, tokens.read_ranks()),
    "mixture": lambda docs, labels: mixing.mixture(docs, weight(docs)),
    "quality": lambda docs, labels: quality.judge(docs, labels),
    "personal": lambda docs, labels: personal.personal_data(docs),
    "runs": lambda docs, labels: repeats.collapse_runs(docs),
    "alignment": lambda docs, labels: alignment.with_link_counts(alignment.align(docs, alignment.read_vocabularies())),
}
DOC_STAGES = {
    "quality": lambda docs, labels: quality.keep_well_formed(docs, labels),
    "groups": lambda docs, labels: simhash.keep_one_of_each_group(docs),
    "personal": lambda docs, labels: personal.mask_personal_data(docs),
    "mixture": lambda docs, labels: mixing.mixed(docs, weight(docs)),
}


@pytest.mark.parametrize("name", DOC_OPERATORS)
def test_every_document_has_its_row(spark, name):
    docs, labels = table(spark, DOC_ROWS, DOCS), table(spark, [(3, 1), (5, 1), (5, None), (None, 1)], LABELS)
    found = DOC_OPERATORS[name](docs, labels).collect()
    assert sorted(r.doc_id for r in found) == [row[0] for row in DOC_ROWS]
    first, again = (r for r in found if r.doc_id == 3)
    assert first == again
    assert DOC_OPERATORS[name](docs.limit(0), labels.limit(0)).collect() == []


@pytest.mark.parametrize("name", DOC_STAGES)
def test_stages_keep_the_columns(spark, name):
    docs, labels = table(spark, DOC_ROWS, DOCS), table(spark, [(3, 1), (5, 1)], LABELS)
    kept = DOC_STAGES[name](docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} <= {row[0] for row in DOC_ROWS}
    assert DOC_STAGES[name](docs.limit(0), labels.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["texts", "languages", "addresses"])
def test_every_page_has_its_row(spark, name):
    operator = {
        "texts": lambda rows, docs: pages.page_texts(rows),
        "languages": language.identify,
        "addresses": lambda rows, docs: urls.judge(rows, [("b", "/", "block")]),
    }[name]
    rows, docs = table(spark, PAGE_ROWS, PAGES), table(spark, DOC_ROWS, DOCS)
    found = operator(rows, docs).collect()
    assert sorted(r.page_id for r in found) == [row[0] for row in PAGE_ROWS]
    assert operator(rows, docs.limit(0)).count() == len(PAGE_ROWS)
    assert operator(rows.limit(0), docs).collect() == []


def test_searches_skip_unusable_vectors(spark):
    rows = table(spark, VECTOR_ROWS, VECTORS)
    best = topk.exact_top_k(rows, rows, k=3).collect()
    assert {r.query_id for r in best} == {0, 1, 4}
    near = neighbours.nearest(rows, rows, k=3).collect()
    assert {r.query_id for r in near} == {0, 1} and all(r.query_id != r.vec_id for r in near)
