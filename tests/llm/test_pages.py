import glob
import gzip
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from carelens.expected import load_expected_sql
from carelens.llm.queries import SITE_RULES, archived_pages, url_verdicts
from carelens.llm.url_rules import evaluate_url_rules, build_rule_index
from carelens.llm.warc import read_archives, resolve_revisits, write_archives
from carelens.session import create_literal_df
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    read_stored_rows,
    with_conflicting_columns,
)

RESOLVED_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def make_pages_df(spark, rows):
    pages_df = create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return with_conflicting_columns(pages_df)


def make_rules_df(spark, rules):
    return create_literal_df(spark, rules, "rule string, kind string, verdict string")


def expected_records(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_archive_round_trip_preserves_all_pages(spark, output, setting, broadcast_rows):
    setting("spark.carelens.broadcastRows", broadcast_rows)
    # Synthetic test data: a page body and a URL that mimic WARC record framing.
    warc_like_body = (
        "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
    )
    bodies = [*EDGE_CASE_TEXTS, warc_like_body, "é" * 50, "b" * 99] * 2 + [
        "hot " * 50
    ] * 130
    rows = [(500 - n, f"http://example.com/{n}", body) for n, body in enumerate(bodies)]
    rows += [
        (None, None, warc_like_body),
        (1, "http://x/ é\r\nWARC-Type: revisit", "y" * (17 << 20)),
    ]
    rows += [rows[0], rows[40]]
    write_archives(make_pages_df(spark, rows), output, records_per_file=20)
    resolved_df = resolve_revisits(read_archives(spark, output), with_payloads=True)
    assert_same_rows(resolved_df.select(RESOLVED_COLUMNS), expected_records(rows))
    assert resolved_df.where("sha2(payload, 256) = payload_digest").count() == len(rows)


def test_each_record_is_one_gzip_member_and_revisit_references_response(spark, output):
    rows = [(2, "http://b.example/", "x" * 200), (1, "http://a.example/", "x" * 200)]
    write_archives(
        make_pages_df(spark, rows), output, datetime(2024, 5, 6, 7, tzinfo=UTC)
    )
    records_by_type = {}
    for remaining in (
        Path(path).read_bytes() for path in glob.glob(f"{output}/*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = (
                decompressor.decompress(remaining).decode().partition("\r\n\r\n")
            )
            fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
            assert decompressor.eof and len(block) == int(fields["Content-Length"]) + 4
            records_by_type[fields["WARC-Type"]], remaining = (
                fields | {"block": block},
                decompressor.unused_data,
            )
    assert (
        records_by_type["revisit"]["WARC-Refers-To"]
        == records_by_type["response"]["WARC-Record-ID"]
    )
    assert (
        records_by_type["revisit"]["WARC-Refers-To-Target-URI"] == "http://a.example/"
    )
    assert records_by_type["revisit"]["WARC-Date"] == "2024-05-06T07:00:00Z"
    assert (
        "xx" in records_by_type["response"]["block"]
        and "xx" not in records_by_type["revisit"]["block"]
    )


def test_external_archives_with_orphaned_revisit_or_truncated_record(spark, tmp_path):
    # Synthetic test data; the second file is intentionally corrupt.
    revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        revisit.replace(b"revisit", b"warcinfo") + revisit
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_same_rows(
        resolved_df.select(RESOLVED_COLUMNS), [(None, None, None, "revisit", None)]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(revisit.replace(b": 0", b": 99"))
    )
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_tables(spark, output):
    write_archives(make_pages_df(spark, []), output)
    assert resolve_revisits(read_archives(spark, output)).count() == 0
    rules_df = make_rules_df(spark, [("a", "site", "block")])
    assert evaluate_url_rules(make_pages_df(spark, []), rules_df).count() == 0
    verdicts_df = evaluate_url_rules(
        make_pages_df(spark, [(1, "x://A/b", "")]), make_rules_df(spark, []), "block"
    )
    assert_same_rows(verdicts_df, [(1, "a", "/b", None, None, "block")])


def test_archive_report_on_sample_pages(spark, small):
    report_df = archived_pages(spark, small)
    assert_same_rows(
        report_df,
        expected_records(read_stored_rows(small, "pages", "page_id", "url", "html")),
    )
    assert_matches_sql(report_df, small, load_expected_sql("archived_pages"))


def expected_verdict(url, rules):
    """Return the URL's host, path, rule, kind and verdict by evaluating every rule."""
    address = (url or "").partition("://")[2].partition("#")[0]
    host, slash, rest = address.partition("?")[0].partition("/")
    host, path = host.encode().lower().decode(), slash + rest

    def matches_rule(rule, kind, verdict):
        if kind == "site":
            rule_host, slash, rest = rule.partition("/")
            return f".{host}".endswith(f".{rule_host.lower()}") and path.startswith(
                slash + rest
            )
        boundary = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
        end = 0
        for part in rule.split("*"):
            regex = re.compile(
                boundary.join(map(re.escape, part.split("^"))), re.ASCII | re.IGNORECASE
            )
            if not (match := regex.search(address, end)):
                return False
            end = match.end()
        return True

    matching_rules = [rule for rule in rules if all(rule) and matches_rule(*rule)]
    best_rule = max(
        matching_rules,
        key=lambda r: (r[1] == "site", len(r[0]), r[2], r[0]),
        default=None,
    )
    return host, path, *(best_rule or (None, None, "allow"))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_verdicts_match_brute_force(spark, setting, broadcast_rows):
    setting("spark.carelens.broadcastRows", broadcast_rows)
    rng = random.Random(3)

    def make_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["ad", "Ad", "s", ".", ".", "-", "é"]
    path_parts = ["/", "/", "ad", "A", "1", ".", "+", "\\"]
    urls = [
        f"http://{make_string(host_parts, 5)}{make_string([*path_parts, '?', '#', ':', chr(10)], 7)}"
        for _ in range(900)
    ]
    urls += [
        None,
        "",
        "no scheme",
        "://",
        "a://ad://s/",
        "x://s/" + "long/" * 9000,
        *urls[:1] * 90,
    ]
    rules = [
        (f"{make_string(host_parts, 3)}/{make_string(path_parts, 3)}", "site")
        for _ in range(150)
    ] + [("s.s", "site")]
    rules += [
        (
            make_string([*path_parts, "*", "^"], 3)
            + make_string([*host_parts, "^"], 3),
            "pattern",
        )
        for _ in range(60)
    ]
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in rules]
    rules += [
        (None, "site", "block"),
        ("", "pattern", "block"),
        ("ad", "pattern", None),
        rules[0],
    ]
    rows = [(n % 800 or None, url, None) for n, url in enumerate(urls)]
    expected = [(page_id, *expected_verdict(url, rules)) for page_id, url, _ in rows]
    assert {row[4] for row in expected} == {"site", "pattern", None}
    assert_same_rows(
        evaluate_url_rules(make_pages_df(spark, rows), make_rules_df(spark, rules)),
        expected,
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [("example.org/en/1", "site", "block"), ("/ads/*.gif", "pattern", "block")]
    tokens_df = create_literal_df(
        spark, zip(["example", "example", "org", "org", "en"]), "token string"
    )
    index_df = build_rule_index(
        make_rules_df(spark, [*rules, ("pill", "pattern", "block")]), tokens_df
    )
    expected = [("example.org/en/1", "en"), ("/ads/*.gif", "ads"), ("pill", "")]
    assert_same_rows(index_df.select("rule", "token"), expected)


def test_url_rules_are_evaluated_without_python_udfs(spark, tiny, stored_plans, output):
    url_verdicts(spark, tiny).write.parquet(output)
    assert stored_plans and not any(
        re.search("Python|Arrow|Pandas", plan) for plan in stored_plans
    )


def test_url_report_on_sample_pages(spark, small):
    site_rules = [(rule, "site", verdict) for rule, verdict in SITE_RULES.items()]
    rows_by_page_id = {row.page_id: row for row in url_verdicts(spark, small).collect()}
    for page_id, url in read_stored_rows(small, "pages", "page_id", "url"):
        host, path, rule, _, verdict = expected_verdict(url, site_rules)
        row = rows_by_page_id.pop(page_id)
        assert row[1:5] == (host, path, rule, "block" if row.pattern else verdict)
        assert rule or "casino" not in host or row.verdict == "block"
    assert not rows_by_page_id
