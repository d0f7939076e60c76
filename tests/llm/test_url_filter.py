"""Tests for the URL filter. All hosts and labels are synthetic."""

from pyspark.sql import functions as F

from stockwright.llm.jobs import URL_RULES, url_verdicts
from stockwright.llm.url_filter import UrlRule, TreeSettings, classify_urls
from tests.llm.samples import table, with_conflicting_columns


def run_url_filter(spark, labelled_paths, host="site.test", settings=TreeSettings()):
    rows = [
        (page_id, f"http://{host}{path}", is_bad)
        for page_id, (path, is_bad) in enumerate(labelled_paths)
    ]
    result = classify_urls(
        table(spark, "page_id long, url string, bad boolean", rows),
        (),
        F.col("bad"),
        settings,
    )
    return {row.path: row for row in result.collect()}


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/en/17?x=/es/#y": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/a\nb#c": ("com", "/de/a\nb", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (1, "http://example.org/en/27"), (None, "")]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string", rows),
        "host",
        "path",
        "verdict",
        "label",
        "shape",
    )
    result = classify_urls(pages_df, URL_RULES).collect()
    assert sorted((row[:5] for row in result), key=str) == sorted(
        ((n, *expected[url]) for n, url in rows), key=str
    )


def test_blocks_template_by_smoothed_purity(spark):
    result = run_url_filter(
        spark,
        [(f"/tag/{i}.html", True if i < 8 else None) for i in range(12)]
        + [(f"/news/2024-01-{i}/deadbeef0{i}", i == 0) for i in range(10)]
        + [("/rare/1", True), ("/rare/2", None)],
    )
    assert (result["/tag/11.html"].template, result["/tag/11.html"].verdict) == (
        "/tag/*",
        "block",
    )
    assert result["/tag/11.html"].purity == (8 + 1) / (8 + 2)
    assert result["/news/2024-01-0/deadbeef00"][4:6] == ("allow", "/news/*/*")
    # One bad label is not enough evidence.
    assert result["/rare/2"][4:] == ("allow", "/rare/*", 2 / 3)


def test_rare_segments_collapse_to_wildcard_and_pool_subtree_labels(spark):
    users = ["ann", "bob", "cy", "di", "ed", "flo"]
    paths = [
        (f"/u/{user}/{page}", page == "offers")
        for user in users
        for page in ("offers", "posts")
    ]
    result = run_url_filter(
        spark, [*paths, ("/u/new/offers", None), ("/u/new/posts", None)]
    )
    assert result["/u/new/offers"][4:6] == ("block", "/u/*/offers")
    assert result["/u/new/posts"][4:6] == ("allow", "/u/*/posts")


def test_merges_only_similar_branches(spark):
    def build_branch(name, size, bad, good):
        return [
            (f"/{name}/{n}", True if n < bad else False if n < bad + good else None)
            for n in range(size)
        ]

    similar_paths = [
        row for i in range(12) for row in build_branch(f"shop{i}", 6, bad=2, good=0)
    ]
    result = run_url_filter(
        spark,
        [
            *similar_paths,
            *build_branch("forum", 200, bad=110, good=90),
            *build_branch("help", 6, bad=0, good=0),
        ],
    )
    assert result["/shop3/5"][4:6] == ("block", "/{unwanted}/*")
    assert result["/forum/5"][4:6] == ("allow", "/forum/*")
    assert result["/help/5"][4:] == ("allow", "/help/*", 0.5)


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    paths = [
        (f"/a/b/{i}/{page}", page == "offers")
        for i in range(8)
        for page in ("offers", "posts")
    ]
    result = run_url_filter(spark, paths, settings=TreeSettings(levels=1))
    assert result["/a/b/7/offers"][4:6] == ("block", "/a/b/*/offers")
    assert result["/a/b/7/posts"][4:6] == ("allow", "/a/b/*/posts")


def test_very_long_url_with_tied_rules(spark):
    pages_df = table(
        spark, "page_id long, url string", [(1, "http://a.test" + "/x" * 50_000)]
    )
    rules = [UrlRule("allow", "a.test", "/x"), UrlRule("block", "a.test", "/x")]
    (row,) = classify_urls(pages_df, rules, settings=TreeSettings(levels=1)).collect()
    assert (len(row.path), row.verdict, row.template) == (
        100_000,
        "block",
        "/x" * 50_000,
    )


def test_empty_input(spark):
    assert (
        classify_urls(table(spark, "page_id long, url string", []), URL_RULES).collect()
        == []
    )


def test_tree_blocks_only_hyphenated_hosts_in_sample_data(spark, data_dir):
    rows = url_verdicts(spark, data_dir / "sf0.1").collect()
    pages_df = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    assert len({row.page_id for row in rows}) == len(rows) == pages_df.count()
    blocked_hosts = {
        row.host for row in rows if row.rule is None and row.verdict == "block"
    }
    assert len(blocked_hosts) >= 3
    assert all("-" in host for host in blocked_hosts)
