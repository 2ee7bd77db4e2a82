import random
import re

from tessera.llm.host_reputation import judge_urls, with_domains

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")


def rule_for(host, path):
    fits = [r for r in RULES for name, start in [r.split("/", 1)]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return max(fits, key=len, default=None)


def test_rules_equal_a_plain_loop_and_reputation_blocks_bad_hosts(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?q#f", "http://example.com", "http://a.net/es/1",
            "x://b://c.com/p", "http://notexample.com/en/", "http://É.net/fr/\nx", "http://com/en/", "http://[::1]/x", "http://.../a"]
    urls += [f"https://{h}.example.org/{rng.choice(['en', 'fr'])}/{i}" for i in range(300) for h in [rng.choice(["good", "spam", "other"])]]
    pages = spark.createDataFrame([*enumerate(urls), (5, urls[5]), (None, urls[20])], "page_id bigint, url string")
    outcomes = spark.createDataFrame([(i, int("spam" not in (u or ""))) for i, u in enumerate(urls) if i % 2] + [(None, 1), (3, None), (10**6, 0)],
                                     "page_id bigint, good int")
    rows = judge_urls(pages, outcomes, RULES).collect()
    assert len(rows) == len(urls) + 2
    for row in rows:
        if row.page_id is not None:
            host, path = parts(urls[row.page_id])
            assert (row.host, row.path, row.rule) == (host, path, rule_for(host, path))
            expected = RULES.get(row.rule) or ("block" if host == "spam.example.org" else "allow")
            assert row.verdict == expected, row
    assert judge_urls(pages, outcomes.limit(0), {}).where("verdict != 'allow'").count() == 0
    assert judge_urls(pages.limit(0), outcomes, RULES).count() == 0


def test_sites_under_one_suffix_are_judged_apart(spark):
    names = {"a.b.spam.co.uk": ("co.uk", "spam.co.uk"), "x.example.org": ("org", "example.org"), "co.uk": ("co.uk", "co.uk"), "": ("", ""),
             "a.b.c.ck": ("c.ck", "b.c.ck"), "a.www.ck": ("ck", "www.ck"), "x.y.pvt.k12.ma.us": ("pvt.k12.ma.us", "y.pvt.k12.ma.us")}
    found = with_domains(spark.createDataFrame([(name,) for name in names], "host string")).collect()
    assert {r.host: (r.suffix, r.domain) for r in found} == names
    hosts = [f"{h}.{site}.co.uk" for site in ("spam", "shop", "news", "blog", "club") for h in ("a", "b", "c") for _ in range(20)]
    pages = spark.createDataFrame([*enumerate(f"http://{h}/" for h in [*hosts, "new.spam.co.uk", "new.shop.co.uk"])], "page_id bigint, url string")
    outcomes = spark.createDataFrame([(i, int("spam" not in h)) for i, h in enumerate(hosts)], "page_id bigint, good int")
    verdicts = {r.host: r.verdict for r in judge_urls(pages, outcomes, {}).collect()}
    assert (verdicts["new.spam.co.uk"], verdicts["new.shop.co.uk"]) == ("block", "allow")
