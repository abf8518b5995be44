"""Url rules and chat logs on small rows made up for the test."""

from adrank.llm import chats, urls


def test_url_rules(spark):
    rules = [urls.Rule("com/", "allow", 1), urls.Rule("example.com/en/", "block", 1), urls.Rule("*/login/", "block")]
    pages = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "example.com/en/", "block"),
        "https://other.com/en/": ("other.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://notexample.com:80/en/": ("notexample.com:80", "/en/", None, "allow"),
        "ftp://a.net/x/login/#top": ("a.net", "/x/login/", "*/login/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = urls.judged(spark.createDataFrame([(u,) for u in [*pages, None]], "url string"), urls.rule_table(spark, rules)).collect()
    assert len(found) == len(pages) + 1
    assert {r.url: (r.host, r.path, r.pattern, r.verdict) for r in found} == pages


def test_only_the_longest_log_of_a_conversation_stays(spark):
    long = [("user", f"turn {i}") for i in range(600)]
    logs = {1: long[:2], 2: long[:300], 3: long, 4: long, 5: [("user", "turn 0"), ("user", "other")], 6: [(None, None)], 7: long[1:3]}
    turns = [(c, i, *t) for c, log in logs.items() for i, t in enumerate(log)]
    found = chats.maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.n_logs) for r in found} == {(3, 600, 2), (5, 2, 1), (6, 1, 1), (7, 2, 1)}
    parts = [r.text for r in sorted(found, key=lambda r: (r.conv_id, r.part)) if r.conv_id == 3]
    assert len(parts) == 3 and "".join(parts) == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in long)


def test_a_long_list_of_rules(spark):
    """Fifty thousand rules from a table give what trying the fitting ones by hand gives."""
    rules = spark.range(50_000).selectExpr(
        "concat('site', id % 5000, '.com/', if(id % 7 = 0, '*', ''), 'p', id, '/') AS pattern", "if(id % 2 = 0, 'block', 'allow') AS verdict", "0 AS rank"
    )
    rules = rules.union(urls.rule_table(spark, [urls.Rule("site3.com/", "block"), urls.Rule("com/", "allow"), urls.Rule("com/", "allow")]))
    pages = spark.range(20_000).selectExpr("id", "concat('http://www.site', id % 5000, '.com/', if(id % 3 = 0, 'x/', ''), 'p', id, '/a') AS url")
    found = {r.id: (r.pattern, r.verdict) for r in urls.judged(pages, rules, default="none").collect()}
    for i in range(20_000):
        fits = i % 3 != 0 or i % 7 == 0
        other = ("site3.com/", "block") if i % 5000 == 3 else ("com/", "allow")
        star = "*" if i % 7 == 0 else ""
        assert found[i] == ((f"site{i % 5000}.com/{star}p{i}/", "allow" if i % 2 else "block") if fits else other)


def test_site_rules_decide_before_others(spark):
    from adrank.llm import queries

    pages = ["http://net/es/a", "https://a.net/fr/", "http://anet/es/", "http://WWW.example.com/en/x?q", "http://example.com/en/", "http://b.example.com/en", "x", None, "http://shop.org/cart/1", "http://x.com/cart/"]
    rules = urls.rule_table(spark, queries.SITES + urls.WITHOUT_TEXT)
    found = {r.url: (r.pattern, r.verdict) for r in urls.judged(spark.createDataFrame([(p,) for p in pages], "url string"), rules).collect()}
    assert [found[p] for p in pages] == [
        ("net/es/", "block"), ("net/fr/", "block"), (None, "allow"), ("www.example.com/en/", "allow"), ("example.com/en/", "block"),
        ("com/", "allow"), (None, "allow"), (None, "allow"), ("*/cart/", "block"), ("com/", "allow"),
    ]
