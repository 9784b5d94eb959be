"""Secret spans against a plain reading of the patterns, and learned formats. All credentials are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from forumlens.llm.secrets import LEARNED, infer_automaton, learn_formats, redacted, secret_spans

PATTERNS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 18),
    ("hex", r"[0-9a-f]+", 0, 0, 16),
]


def plain_spans(text):
    found = [(m.start(), number, kind, m.end()) for number, (kind, pattern, flags, group, least) in enumerate(PATTERNS)
             for m in re.finditer(pattern, text or "", flags) if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_texts():
    draw = random.Random(5)
    word = lambda letters, size: "".join(draw.choice(letters) for _ in range(size))
    pieces = [
        lambda: "token = " + word("abcXYZ019+/", draw.randint(8, 20)), lambda: 'API_KEY": "' + word("ABC012_-", 14) + '"',
        lambda: "AKIA" + word("ABCDEFGH0123", draw.randint(10, 18)), lambda: word("0123456789abcdef", draw.randint(12, 40)),
        lambda: "naïve 🔑 größer", lambda: "password password: short", lambda: "plain words\nand lines",
    ]
    return [" ".join(draw.choice(pieces)() for _ in range(draw.randint(1, 12))) for _ in range(150)] + [None, "", "secret=", "AKIA"]


def test_pattern_spans_match_a_plain_reading_and_redaction_removes_them(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.withColumn("spans", secret_spans(F.col("text"), learn_formats(docs)))
    rows = found.select("doc_id", "text", "spans", redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.spans if s.kind != LEARNED] == plain_spans(row.text)
        kept, at = "", 0
        for span in row.spans:
            if span.start >= at:
                kept += row.text[at:span.start] + "[secret]"
            at = max(at, span.end)
        assert row.clean == (kept + row.text[at:] if row.spans else row.text)


def test_learned_format_finds_a_credential_without_its_name(spark):
    draw = random.Random(6)
    make = lambda: "-".join("".join(draw.choice("0123456789") for _ in range(6)) + draw.choice("QWRT") for _ in range(5))
    words = [f"{a}{b}" for a in ("international", "unquestionable", "straightforward") for b in ("", "ly", "ness", "s")]
    lines = [f"token: {make()} {' '.join(draw.choices(words, k=6))}" for _ in range(300)]
    docs = spark.createDataFrame([(line,) for line in lines], "text string")
    bare = f"see {make()} for {words[0]} use"
    found = spark.createDataFrame([(bare,)], "text string").select(secret_spans(F.col("text"), learn_formats(docs)).alias("s")).first().s
    assert [(s.kind, s.start, s.end) for s in found] == [(LEARNED, 4, 4 + len(bare.split()[1]))]


def test_formats_do_not_depend_on_partitioning(spark):
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefgh.XYZ") for _ in range(draw.randint(12, 20))) for _ in range(3_000)]
    lines = [f"{' '.join(draw.choices(words, k=20))} token: k{draw.randrange(10 ** 14)}q" for _ in range(600)]  # made-up credentials
    docs = spark.createDataFrame([(line,) for line in lines], "text string")
    one, many = (learn_formats(docs.repartition(n), examples=50, ordinary=200) for n in (1, 7))
    assert one.keys() == many.keys() == {"assign", LEARNED}
    assert all((one[k].cost == many[k].cost).all() and (one[k].step == many[k].step).all() for k in one)


def test_no_documents_give_no_formats(spark):
    assert learn_formats(spark.createDataFrame([], "text string")) == {}


def test_automaton_merges_repeating_states():
    examples = [b"1a" * n for n in range(1, 9) for _ in range(20)]
    assert len(infer_automaton(examples).step) < 9
