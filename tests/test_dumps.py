"""Dump parsing against DuckDB SQL and against Python's XML parser on every line."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from forumlens.plans import ingest_jobs as jobs
from forumlens.sources import dumps
from tests.conftest import assert_frames_match, duck_query, sf_dir

CASES = [
    ("row_lines", jobs.dump_row_lines, dumps.DUMP_ROW_LINES_SQL, ["file", "line_no"]),
    ("posts", jobs.ingest_posts_dump, dumps.INGEST_POSTS_SQL, None),
    ("posts_signed", jobs.ingest_posts_dump_signed, dumps.INGEST_POSTS_SIGNED_SQL, None),
    ("votes", jobs.ingest_votes_dump, dumps.INGEST_VOTES_SQL, None),
    ("quarantine", jobs.quarantine_bad_dump_lines, dumps.QUARANTINE_SQL, ["source", "file", "line_no"]),
    ("features_from_dumps", jobs.user_features_from_dumps, jobs.USER_FEATURES_FROM_DUMPS_SQL, ["Id"]),
    ("decay_from_dumps", jobs.upvote_decay_from_dumps, jobs.UPVOTE_DECAY_FROM_DUMPS_SQL, ["day"]),
    ("extract_all", jobs.extract_all_dumps, jobs.EXTRACT_ALL_DUMPS_SQL, ["table_name"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, scale, name, job, sql, key):
    folder = sf_dir(scale)
    assert_frames_match(job(spark, folder), duck_query(sql, folder), key=key)


def _complete(line: str) -> bool:
    s = line.strip()
    return s.startswith("<row") and len(s) > 4 and s[4].isspace() and s.endswith("/>")


def _etree_attrs(line: str) -> dict | None:
    try:
        return dict(ET.fromstring(line.strip()).attrib)
    except ET.ParseError:
        return None


def test_attributes_match_xml_parser(spark):
    folder = sf_dir("sf0.01")
    got = {(r.file, r.line_no): r.attrs for r in jobs.xml_row_attributes(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/user_lines.parquet").collect()
    expected = {}
    for r in lines:
        if _complete(r.value):
            attrs = _etree_attrs(r.value)
            if attrs is not None:
                expected[(r.file, r.line_no)] = attrs
    assert set(expected) <= set(got)
    assert len(got) == sum(1 for r in lines if _complete(r.value))
    for k, attrs in expected.items():
        assert got[k] == attrs, k


def _int_or_none(text):
    if text is None:
        return None
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    return int(t) if body.isdigit() and body.isascii() else None


def _time_or_none(text):
    import datetime as dt

    try:
        return dt.datetime.fromisoformat(text) if text else None
    except ValueError:
        return None


def _lower_first(attrs: dict) -> dict:
    out = {}
    for k, v in attrs.items():
        out.setdefault(k.lower(), v)
    return out


def _expected_rows(spark, folder, table, build):
    rows = []
    for r in spark.read.parquet(f"{folder}/{table}.parquet").collect():
        if _complete(r.value):
            attrs = _etree_attrs(r.value)
            assert attrs is not None, r.value
            rows.append(build(_lower_first(attrs)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_users_and_badges_match_xml_parser(spark, scale):
    folder = sf_dir(scale)
    users = _expected_rows(spark, folder, "user_lines", lambda a: (
        _int_or_none(a.get("id")), _int_or_none(a.get("reputation")), _time_or_none(a.get("creationdate")),
        a.get("displayname"), _int_or_none(a.get("views")), _int_or_none(a.get("upvotes")),
        _int_or_none(a.get("downvotes")), _int_or_none(a.get("accountid"))))
    got = [tuple(r) for r in jobs.ingest_users_dump(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(users, key=repr)

    def last_token(v):
        parts = (v or "").split()
        return _int_or_none(parts[-1]) if parts else None

    badges = _expected_rows(spark, folder, "badge_lines", lambda a: (
        _int_or_none(a.get("id")), _int_or_none(a.get("userid")), a.get("name"),
        _time_or_none(a.get("date")), last_token(a.get("class"))))
    got = [tuple(r) for r in jobs.ingest_badges_dump(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(badges, key=repr)


def test_edge_lines(spark):
    # Made-up dump lines: signs, a missing blank before '/>', a cut line, escapes and framing.
    lines = spark.createDataFrame(
        [
            ("f", 1, '<?xml version="1.0" encoding="utf-8"?>'),
            ("f", 2, "<posts>"),
            ("f", 3, '  <row Id="1" PostTypeId="1" CreationDate="2020-01-01T10:00:00.250" Score="7" '
                     'Body="&lt;p&gt;Let $x+y$ be even&lt;/p&gt;&#xA;" OwnerUserId="3" />'),
            ("f", 4, '  <row Id="2" PostTypeId="2" ParentId="1" CreationDate="2020-01-01T11:00:00.000" '
                     'Score="-3" Body="" OwnerUserId="-1" />'),
            ("f", 5, '  <row ParentId="1" Id="3" PostTypeId="2" CommentCount="4"/>'),
            ("f", 6, '  <row Id="4" PostTypeId="1" Body="cut sh'),
            ("f", 7, ""),
            ("f", 8, "  <!-- comment -->"),
            ("f", 9, "</posts>"),
        ],
        "file string, line_no long, value string",
    )
    posts = {r.Id: r for r in dumps.parse_posts(lines).collect()}
    assert sorted(posts) == [1, 2, 3, 4]
    assert posts[1].PostLength == 5 and posts[1].MathRatio == pytest.approx(0.6)
    assert posts[2].Score is None and posts[2].OwnerUserId is None
    assert posts[2].PostLength == 0 and posts[2].MathRatio is None
    assert posts[3].CommentCount is None and posts[3].PostLength is None
    signed = {r.Id: r for r in dumps.parse_posts(lines, signed=True).collect()}
    assert signed[2].Score == -3 and signed[2].OwnerUserId == -1
    bad = [r.line_no for r in dumps.quarantine_lines(lines, "post_lines").collect()]
    assert sorted(bad) == [6, 7, 8]


def test_raw_dump_files_round_trip(spark, scratch_dir):
    # A made-up two-file dump written to disk, read back as lines and as XML rows.
    first = ['<?xml version="1.0" encoding="utf-8"?>', "<users>",
             '  <row Id="1" Reputation="10" CreationDate="2014-03-01T08:30:00.250" DisplayName="A &amp; B" />']
    second = ['  <row Id="2" Reputation="20" CreationDate="2015-03-01T08:30:00.000" DisplayName=" ß " />', "</users>"]
    for name, lines in (("Users-000.xml", first), ("Users-001.xml", second)):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    lines = dumps.read_dump_lines(spark, scratch_dir)
    assert lines.count() == 5
    users = {r.Id: r for r in dumps.parse_users(lines).collect()}
    assert users[1].DisplayName == "A & B" and users[2].DisplayName == " ß " and users[2].Reputation == 20
    xml = dumps.read_xml_rows(spark, f"{scratch_dir}/Users-000.xml", "_Id long, _DisplayName string").collect()
    assert [(r._Id, r._DisplayName) for r in xml] == [(1, "A & B")]
