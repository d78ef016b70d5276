from itertools import product

from lakedock.llm import urls
from lakedock.llm.queries import SITE_RULES
from lakedock.llm.urls import (
    ALLOW,
    BLOCK,
    JUNK_RULES,
    UrlRule,
    apply_url_rules,
    create_rule_table,
)
from tests.llm import plain
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import bag, create_df


def pages(spark, rows):
    return create_df(spark, rows, "page_id bigint, url string")


def test_site_rules_match_reference(spark):
    hosts = "net a.NET example.net x.example.net myexample.net example.net. example.com:80 u@a.org İ.org".split()
    hosts += ["a\n.net", "net\n", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/fr/1?a=/de/",
        "/de/#x",
        "?/en/",
        "/x/en/",
        "/en/\n",
    ]
    page_urls = list(
        map("".join, product(["http://", "://", "", "a?b=x://"], hosts, paths))
    )
    result_df = apply_url_rules(
        pages(spark, enumerate(page_urls)),
        create_rule_table(spark, SITE_RULES),
        default="none",
    )
    actual = {
        row.page_id: (row.host, row.path, row.rule, row.rule and row.verdict)
        for row in result_df.collect()
    }
    assert actual == dict(enumerate(map(plain.site_rule, page_urls)))


def test_rule_wildcards_boundaries_and_precedence(spark):
    rules = [*JUNK_RULES, UrlRule(ALLOW, "Casino.example"), UrlRule(BLOCK, "*track*")]
    rules += [UrlRule(BLOCK, "a.b", "/(x)+/*.pdf")]
    rules += [UrlRule(ALLOW, "tie.example"), UrlRule(BLOCK, "tie.example")]
    expected = {
        "www.casino-win.example/": BLOCK,
        "casino.example/": ALLOW,
        "casinos.example/casino": ALLOW,
        "soundtracks.example": BLOCK,
        "a.b/(x)+/y/z.pdf": BLOCK,
        "a.b/xx/z.pdf": ALLOW,
        "shop.example/en/cart.php": BLOCK,
        "shop.example/en/cartoon": ALLOW,
        "tie.example": BLOCK,
    }
    result_df = apply_url_rules(
        pages(spark, enumerate(f"https://{url}" for url in expected)),
        create_rule_table(spark, rules),
    )
    assert collect_by_id(result_df, "verdict") == dict(enumerate(expected.values()))


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    rules = [
        UrlRule(BLOCK, "shop.example.com", "/en/cart"),
        UrlRule(BLOCK, "*ads*"),
        UrlRule(BLOCK, "unseen.com"),
    ]
    tokens = (
        [("com",)] * 9
        + [("example",)] * 5
        + [("shop",)] * 4
        + [("/en",)] * 3
        + [("/cart",)]
    )
    index_df = urls._build_rule_index(
        create_rule_table(spark, rules), create_df(spark, tokens, "token string")
    )
    assert bag(index_df.select("rank.rule", "token")) == {
        ("shop.example.com/en/cart", "/en"): 1,
        ("*ads*", ""): 1,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    long_path = "/" + "a/" * 50_000
    page_rows = [
        (1, None),
        (2, ""),
        *[(None, "x://a.net/")] * 2,
        (3, f"x://a.net{long_path}"),
        (3, "x://b.org"),
    ]
    rule_rows = [
        (BLOCK, "net", None, None),
        (BLOCK, "net", None, None),
        (None, "org", "", 0),
        (BLOCK, None, "", 0),
    ]
    rules_df = create_df(
        spark, rule_rows, "action string, host string, path string, priority int"
    )
    pages_df = with_conflicting_columns(pages(spark, page_rows))
    assert bag(
        apply_url_rules(pages_df, rules_df.withColumn("token", rules_df.host)).drop(
            "priority"
        )
    ) == {
        (1, "", "", None, ALLOW): 1,
        (2, "", "", None, ALLOW): 1,
        (None, "a.net", "/", "net", BLOCK): 2,
        (3, "a.net", long_path, "net", BLOCK): 1,
        (3, "b.org", "", None, ALLOW): 1,
    }
    assert bag(
        apply_url_rules(pages_df, create_rule_table(spark, [])).select("verdict")
    ) == {(ALLOW,): 6}
    assert apply_url_rules(pages(spark, []), rules_df).isEmpty()
