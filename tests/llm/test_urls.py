"""Test URL rule matching with memory-mapped and sharded rule sets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries, urls
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import sort_rows, read_rows

RULES = [
    *queries.URL_RULES,
    ("allow", "Both.test", None),
    ("block", "both.test", ""),
    ("allow", "a.tie", "/"),
    ("block", "tie", "/ab"),
    ("block", None, "/"),
    (None, "org", "/"),
]
CASES = [
    (
        "https://WWW.Example.NET/en/A?x=/de/#y",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "x://É.example.com/de/é\n://org/fr/",
        "É.example.com",
        "/de/é\n://org/fr/",
        "example.com/de/",
        "block",
    ),
    ("ftp://both.test#/", "both.test", "", "both.test", "block"),
    ("http://a.tie/abc", "a.tie", "/abc", "a.tie/", "allow"),
    (f"http://{'a.' * 3000}org/fr/", f"{'a.' * 3000}org", "/fr/", "org/fr/", "allow"),
    ("example.net/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("max_mapped_bytes", [urls.MAX_MAPPED_BYTES, 100])
def test_longest_matching_rule_takes_precedence(spark, max_mapped_bytes):
    pages_df = create_literal_df(spark, [case[:1] for case in CASES * 2], "url string")
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "shard", "page")}
    )
    rules_df = create_literal_df(
        spark, RULES, "verdict string, host string, path string"
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, rules_df, max_mapped_bytes=max_mapped_bytes
    )
    actual = (
        verdicts_df.where("shard = page")
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(CASES * 2)


def test_uses_default_verdict_when_rules_are_empty(spark):
    rules_df = create_literal_df(spark, [], "verdict string, host string, path string")
    pages_df = create_literal_df(spark, [("http://example.org/",)], "url string")
    assert urls.apply_url_rules(pages_df, rules_df, default="block").first()[-2:] == (
        None,
        "block",
    )


def test_resolves_digest_collisions(monkeypatch):
    monkeypatch.setattr(
        urls, "digests_of", lambda keys: np.array(list(map(len, keys)), np.uint64)
    )
    rules = pa.table(
        {"host": ["aa", "bb", "cc"], "path": ["/"] * 3, "blocks": [False, True, False]}
    )
    digest_array = urls.DigestArray(
        np.frombuffer(urls.DigestArray.build(rules), np.uint8)
    )
    matches = digest_array.best_matches(
        pa.array(["cc", "bb", "dd"]), pa.array(["/"] * 3)
    )
    assert [match and match[2:] for match in matches] == [
        ("cc/", "allow"),
        ("bb/", "block"),
        None,
    ]


def test_url_verdicts_report_matches_reference(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    assert len(actual) == len(read_rows(sample_dir, "pages", "url"))
    for row in actual:
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert row[-2:] == max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
