import re

import pytest
from pyspark.sql import functions as F

from strata.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.b/x": "block", "b/x/y": "allow"}
URLS = ["http://Blog.Example.NET/en/1?x", "https://example.net/de/", "https://myexample.net", "http://x.net/", "http://xexample.com/de/",
        "http://www.example.com/de/1#top", "https://q.org/fr/a?b", "https://q.org/FR/a", "http://a.b/x/y", None, "", "no scheme/de/",
        "http://", "x://y://example.net/en/", "http://example.com:80/de/", "http://a.b/x?/y", "http://ünï.net/ü", "http://net/en/" + "z" * 90_000,
        "http://" + "a." * 50_000 + "example.net/en/", "http://" + "a" * 100_000 + "/", "http://sample.net/", "http://a.b.net/"]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES for h, _, p in [r.partition("/")] if (f".{host}").endswith(f".{h}") and path.startswith("/" + p)]
    rule = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_verdicts_equal_trying_every_rule(spark):
    rows = [(i, u, "clash") for i, u in enumerate([*URLS, URLS[0]])]
    frame = spark.createDataFrame(rows, "page_id int, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(frame, RULES).collect()}
    assert got == {i: plain(u) for i, u, _ in rows}
    kept = url_filter.allowed(frame, RULES)
    assert kept.columns == frame.columns
    assert {r.page_id for r in kept.collect()} == {i for i, u, _ in rows if plain(u)[3] == "allow"}
    assert url_filter.judge_urls(frame.where(F.lit(False)), RULES).collect() == []


def test_colliding_hashes_do_no_harm(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter, "_digest", lambda text: len(text) % 2)
    url_filter.write(str(tmp_path / "r"), RULES)
    rules = url_filter.Rules(str(tmp_path / "r"))
    hosts, paths, want = zip(*[(h, p, r) for h, p, r, _ in map(plain, URLS)])
    assert [f and f[0] for f in rules.judge(list(hosts), list(paths))] == list(want)


def test_a_rule_without_a_path_is_refused(tmp_path):
    with pytest.raises(ValueError, match="path"):
        url_filter.write(str(tmp_path / "r"), {"example.net": "block"})
    url_filter.write(str(tmp_path / "none"), {})
    assert url_filter.Rules(str(tmp_path / "none")).judge(["a"], ["/"]) == [None]
