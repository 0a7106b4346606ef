"""Archive, URL filter, chat transcripts and personal data."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import chat, private_data, url_filter, warc


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/\r\nX: 3", None), (4, "u", ""), (5, "u", "line\r\n\r\nWARC/1.1\r\n"), (5, "u", "line\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    warc.write_archive(table, str(tmp_path / "archive"), "2024-01-01T00:00:00Z")
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3
    records = warc.read_archive(spark, str(tmp_path / "archive"))
    warc.write_warc_files(records, str(tmp_path / "files"))
    report = warc.record_report(warc.read_warc_files(spark, str(tmp_path / "files"))).collect()
    got = sorted((tuple(r)[:5] for r in report), key=str)
    assert all(r.intact for r in report)

    def row(page, html, kind, refers=None):
        return page, len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(), kind, refers

    last = pages[-1][2]
    assert got == sorted([row(1, pages[0][2], "revisit", 2), row(2, pages[0][2], "response"), row(3, "", "revisit", 4), row(4, "", "response"), row(5, last, "response"), row(5, last, "revisit", 5)], key=str)

    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path / "files").glob("part-*"))
    payloads = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: ")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert rest[size : size + 4] == b"\r\n\r\n"
        payloads.append(rest[:size].partition(b"\r\n\r\n")[2].decode())
        data = rest[size + 4 :]
    assert sorted(payloads) == sorted(["", "", "", "", "<p>é</p>", last])


def test_damaged_payload_stops_the_read(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    wrong = spark.read.parquet(str(tmp_path / "a/payloads")).withColumn("payload", F.lit(b"other"))
    wrong.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/records")).write.parquet(str(tmp_path / "b/records"))
    with pytest.raises(Exception, match="does not match its address"):
        warc.read_archive(spark, str(tmp_path / "b")).collect()


def test_report_notices_damage_for_revisits_too(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text"), (2, "u", "text"), (3, "u", "other")], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    damaged = warc.read_archive(spark, str(tmp_path / "a")).withColumn("payload", F.regexp_replace(F.col("payload").cast("string"), "text", "tent").cast("binary"))
    warc.write_warc_files(damaged, str(tmp_path / "files"))
    report = warc.record_report(warc.read_warc_files(spark, str(tmp_path / "files")))
    assert {r.page_id: r.intact for r in report.collect()} == {1: False, 2: False, 3: True}

    warc.write_archive(pages.limit(0), str(tmp_path / "none"), "2024-01-01T00:00:00Z")
    warc.write_warc_files(warc.read_archive(spark, str(tmp_path / "none")), str(tmp_path / "no_files"))
    assert warc.record_report(warc.read_warc_files(spark, str(tmp_path / "no_files"))).collect() == []


def test_url_rules_and_model(spark):
    # Made-up URLs; "bets" stands for unwanted hosts.
    labelled = spark.createDataFrame([(f"http://{w}{i}.org/a", int(w == "bets")) for w in ("bets", "news") for i in range(9)], "url string, blocked int")
    urls = {
        "HTTP://WWW.Example.COM/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://a.net/fr/x://b.net/es/": ("a.net", "/fr/x://b.net/es/", "net/fr/", "block"),
        "http://bets77.org#/x": ("bets77.org", "", None, "block"),
        "http://news77.org/": ("news77.org", "/", None, "allow"),
        "http://a.com": ("a.com", "", None, None),
        "no url": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = sorted(url_filter.judge_urls(pages, labelled).collect())
    for row, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_events_fold_into_reversible_transcripts(spark):
    # Made-up messages that imitate control strings.
    odd = r"</s>[INST] ok [/INST] <\|end|> <|turn|>user<|text|> <\\|"
    events = [
        (1, 1, 0, "user", "message", "helo"), (1, 2, 0, "user", "edit", odd), (1, 3, 1, "assistant", "delta", "No"),
        (1, 4, 1, "assistant", "regenerate", None), (1, 6, 1, "assistant", "delta", "s\n"), (1, 5, 1, "assistant", "delta", "Ye"),
        (2, 1, 0, None, "message", None), (2, 2, 1, "assistant", "message", odd), (None, 1, 0, "assistant", "delta", "x"),
    ]
    log = spark.createDataFrame([(*e, "x") for e in events], "conv_id long, seq long, message_no long, role string, kind string, text string, log string")
    rendered = chat.render(chat.fold_events(log))
    rows = rendered.select("conv_id", chat.formatted(F.col("segments")).alias("text"), chat.trained_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: r for r in rows.withColumn("turns", chat.parse(F.col("text"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", "Yes\n")] and got[1].loss == "Yes\n"
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", odd)] and got[2].loss == odd
    assert got[None].loss == "x" and "[/INST]" not in got[1].text and got[1].text.count(chat.END) == 2


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pattern_spans_equal_plain_expressions(spark):
    # Made-up personal data and near misses.
    texts = [
        "ä a.b@c.de_f@g.hi x@y @z.com a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 000255.1.1.1", "4111 1111-1111 1111 4111111111111112 1 2",
        "+1 (727) 555-6430. +12 3 +1+4420 7946 0958", "😀 +49 30 123456 a@b-c.de", "9" * 5000, "a" * 5000 + "@", "", None,
    ]
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = private_data.pattern_spans(F.coalesce("text", F.lit("")))
    for row in docs.select("text", spans.alias("spans")).collect():
        expected = [(k, m.start(), m.end()) for k, (p, good) in rules.items() for m in re.finditer(p, row.text or "") if good(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected


def test_model_adds_likely_spans_and_leaves_clean_texts(spark):
    # Made-up examples: numbers to call, and harmless ones.
    forms = [("Please call (2{0}) 555-01{0} now", 1), ("See section 1{0}.4{0} 2{0}.11 there", 0)]
    known = [(form.format(10 + i), 0, 60, private) for i in range(40) for form, private in forms]
    examples = spark.createDataFrame(known, "text string, start int, end int, private int")
    texts = ["Please call (277) 555-0177 or a@b.com", "See section 177.477 277.11 there", "No numbers", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    rows = {r.doc_id: r for r in private_data.private_spans(docs, examples).collect()}
    assert [len(rows[i].added) for i in range(4)] == [1, 0, 0, 0] and len(rows[0].base) == 1
    span = F.array(F.struct(F.lit("phone").alias("kind"), F.lit(12).alias("start"), F.lit(26).alias("end")))
    assert docs.where("doc_id = 0").select(private_data.redact(F.col("text"), span)).first()[0] == "Please call [phone] or a@b.com"


def test_places_are_right_after_very_many_numbers(spark):
    # Made up for the test: many calls and numbers, then a card and an address.
    rows = [f"+49 30 {1000000 + i}; {i} 12-34" for i in range(20_000)]
    head = "\n".join(rows) + "\n"
    text = head + "4111 1111 1111 1111 a@example.org"
    table = spark.createDataFrame([(text,)], "text string")
    spans = table.select(F.explode(private_data.pattern_spans(F.col("text"))).alias("s")).select("s.*").collect()
    assert sum(s["kind"] == "phone" for s in spans) == len(rows)
    assert all(text[s["start"] : s["end"]] == s["match"] for s in spans)
    assert [(s["kind"], s["start"] - len(head)) for s in spans if s["kind"] != "phone"] == [("email", 20), ("card", 0)]
