"""URL rules and host scores against plain Python."""

import pytest

from reviewlens.llm import host_trust

RULES = {"net/": "block", "example.net/en/": "allow", "good.test/": "allow", "bad.test/": "block"}


def test_longest_rule_decides_and_urls_are_cut_as_documented(spark):
    cases = [  # url, host, path, rule
        ("http://Example.NET/en/1?x#y", "example.net", "/en/1", "example.net/en/"),
        ("https://m.example.net/EN/1", "m.example.net", "/EN/1", "net/"),
        ("x://myexample.net/en/?http://a/b", "myexample.net", "/en/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://internet/", "internet", "/", None),
        ("http://h?a/b", "h", "", None),
        ("http:///en/", "", "/en/", None),
        ("example.net/en/", "", "", None),
        ("a\n://É.net/\n/p", "É.net", "/\n/p", "net/"),
        ("", "", "", None), (None, "", "", None),
    ]
    df = spark.createDataFrame([(k, url, None, "x") for k, (url, *_) in enumerate(cases)] + [(None, cases[0][0], "", "x")] * 2, "page_id long, url string, html string, host string")
    judged = host_trust.judge_urls(df, RULES).collect()
    assert len(judged) == len(cases) + 2 and sum(r.page_id is None for r in judged) == 2
    for r in judged:
        _, host, path, rule = cases[r.page_id or 0]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == ("allow" if rule is None else RULES[rule])
    assert host_trust.judge_urls(df.limit(0), RULES).isEmpty()


def page_rank(links, seeds, damping=0.85, steps=20):
    targets = {host: sorted({b for a, b in links if a == host}) or [host] for host in {h for link in links for h in link} | set(seeds)}
    scores = dict(seeds)
    for _ in range(steps):
        moved = {host: (1 - damping) * seeds.get(host, 0) for host in targets}
        for host, score in scores.items():
            for target in targets[host]:
                moved[target] += damping * score / len(targets[host])
        scores = moved
    return scores


def test_scores_follow_links_from_trusted_and_to_blocked_hosts(spark):
    links = [("good.test", "friend.test"), ("friend.test", "good.test"), ("farm.test", "bad.test"), ("farm.test", "www.bad.test"), ("bad.test", "victim.test"), ("victim.test", "good.test")]
    hosts = sorted({h for link in links for h in link} | {"alone.test"})
    html = {h: "".join(f'<a class=x HREF="https://{b.upper()}/p">l</a><a href=/own>o</a><link href="//cdn.test/x.css">' for a, b in links if a == h) for h in hosts}
    df = spark.createDataFrame([(k, f"http://{h}/", html[h]) for k, h in enumerate(hosts)], "page_id long, url string, html string")
    got = {r.host: r for r in host_trust.judge_urls(df, RULES, threshold=0.3).collect()}
    ties = [("www.bad.test", "bad.test"), ("bad.test", "www.bad.test")]
    for kind, graph, seeds in (("trust", links + ties, {"good.test"}), ("distrust", [(b, a) for a, b in links] + ties, {"bad.test", "www.bad.test"})):
        found = page_rank(graph, {h: float(h in seeds) for h in hosts})
        whole = page_rank(graph, dict.fromkeys(hosts, 1.0))
        for h in hosts:
            assert got[h][kind] == pytest.approx(found[h] / whole[h], abs=1e-6), (kind, h)
    assert {h for h in hosts if got[h].verdict == "block"} == {"bad.test", "www.bad.test", "farm.test"}
