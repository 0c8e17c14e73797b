"""The url filter with given labels, on addresses made up for the test."""

from changemart.llm import urls


def test_labels_teach_the_filter_about_hosts_it_has_not_seen(spark):
    # Unwanted hosts have digits and hyphens; all labels share one page id.
    label = lambda i: (1, f"http://x{i}-{i * 7}-{i * 13}.example/p?a={i}&b={i}" if i % 2 else f"http://{'abcdefgh'[i % 8]}site.test/about", i % 2)
    labelled = spark.createDataFrame([label(i) for i in range(200)], "page_id long, url string, blocked int")
    pages = spark.createDataFrame(
        [(1, "http://x901-6307-11713.invalid/p?a=9&b=9"), (2, "http://zsite.org/about"), (3, None)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in urls.judge(pages, [], labelled).collect()}
    assert (verdicts[1], verdicts[2]) == ("block", "allow") and verdicts.keys() == {1, 2, 3}
