"""Reports over the whole document table, against plain restatements of what they promise."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from churnlens.llm import (compression_quality, decontamination, language_divergence, secret_scan,
                           warc_archive)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def same_rows(found, wanted):
    assert Counter(map(tuple, found)) == Counter(wanted)


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_plain_secret_spans(spark, folder):
    kinds = {"assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                                  r"""(?P<long>[A-Za-z0-9+/_.=-]+)"""),
             "access": re.compile(r"(?P<long>AKIA[A-Z0-9]+)"), "hex": re.compile(r"(?P<long>[0-9a-f]+)")}
    least = {"assign": 6, "access": 20, "hex": 24}
    wanted = []
    for doc_id, text in table(spark, folder, "documents", "doc_id", "text"):
        spans = [(m.start(), i, kind, m.end()) for i, kind in enumerate(kinds)
                 for m in kinds[kind].finditer(text or "") if len(m["long"]) >= least[kind]]
        counts = Counter(kind for _, _, kind, _ in spans)
        wanted.append((doc_id, *(counts[k] for k in kinds),
                       digest(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))))
    found = secret_scan.run_secret_spans(spark, folder).drop("spans")
    same_rows(found.collect(), wanted)


def test_benchmark_report(spark, folder):
    def words(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item_id, text in table(spark, folder, "benchmark", "item_id", "text"):
        item = words(text)
        for i in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[i:i + 10])].add(item_id)
    widths = {len(w) for w in windows}
    wanted = []
    for doc_id, text in table(spark, folder, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for width in widths:
            for i in range(len(own) - width + 1):
                if (window := tuple(own[i:i + width])) in windows:
                    hit.update(range(i, i + width))
                    items |= windows[window]
        items = sorted(str(i) for i in items if i is not None)
        wanted.append((doc_id, len(own), len(hit), len(items), digest(items), bool(hit)))
    same_rows(decontamination.run_benchmark_overlap(spark, folder).collect(), wanted)


def test_quality_scores_hold_on_unseen_documents(spark, sf001):
    labels = dict(table(spark, sf001, "labels", "doc_id", "quality"))
    rows = compression_quality.run_quality_scores(spark, sf001).collect()
    assert len(rows) == len(table(spark, sf001, "documents", "doc_id"))
    unseen = []
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.held_out and labels.get(r.doc_id) is not None:
            unseen.append(r.predicted == labels[r.doc_id])
    assert unseen and sum(unseen) / len(unseen) > 0.9


def test_archive_report(spark, sf001):
    payloads = {i: (html or "").encode()
                for i, html in table(spark, sf001, "pages", "page_id", "html")}
    newest = {}
    for page_id, payload in payloads.items():
        newest[payload] = max(page_id, newest.get(payload, page_id))
    wanted = []
    for page_id, payload in payloads.items():
        first = newest[payload] == page_id
        wanted.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                       "response" if first else "revisit", None if first else newest[payload]))
    same_rows(warc_archive.run_archive_pages(spark, sf001).collect(), wanted)


def test_text_rules_report(spark, folder):
    wanted = []
    for doc_id, text in table(spark, folder, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        seen, again = set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        wanted.append((doc_id, len(words), sum(map(len, words)),
                       len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    found = language_divergence.run_text_rules(spark, folder).collect()
    assert not any(r.kept and r.base_failed for r in found)
    same_rows([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) for r in found], wanted)
