"""Corpus operators against plain restatements, on small rows that hold odd cases.

All texts, numbers, names and credentials here are made up for the tests.
"""

import base64
import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.llm import (backoff_scores, compression_quality, decontamination,
                           language_divergence, passage_dedup, secret_scan, sequence_packing,
                           similarity_join, surrogates, warc_archive)

WORDS = [f"{a}{b}" for a, b in itertools.product("ba ce di fo gu ha ke".split(), "ln rt st m".split())]
DRAW = random.Random(3)


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


BASE = prose(120)
PASSAGE = prose(60)
TEXTS = [BASE, BASE, BASE.replace(" ", "\n", 3).upper(), BASE + " " + prose(12), prose(300),
         prose(40) + " " + PASSAGE + " " + prose(40), PASSAGE + ". " + prose(80), None, "", " \n\t ",
         "one", "a b c d", "a b c d", "x" * 5000, "é漢字 " * 400, prose(6000), "la " * 200,
         "tail\r\n\r\nWARC/1.1   text", "two  blanks   here"]


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column with the name of a result, a null id, and ids that don't follow the rows.
    rows = [(None if i == 12 else 100 - i, t, "en", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY_FILE)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_similarity_groups(docs, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {100 - i: shingles(t) for i, t in enumerate(TEXTS) if i != 12}
    smallest = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = by_id(similarity_join.link_similar(docs))
    assert {d: (found[d]["n_shingles"], found[d]["component_id"]) for d in sets} == {
        d: (len(s), smallest[d]) for d, s in sets.items()}
    assert similarity_join.link_similar(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    # A chain, a star around its largest node, a link of a node to itself and repeated links.
    links = [(i, i + 1) for i in range(20)] + [(99, i) for i in range(50, 60)] + [(70, 70), (3, 2), (3, 2)]
    found = similarity_join.components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == (
        dict.fromkeys(range(1, 21), 0) | dict.fromkeys([*range(51, 60), 99], 50))
    assert similarity_join.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_large_signature_groups_are_compared_in_parts(spark):
    # One signature with a large component and many small ones, and one with few members.
    members = ([(1, i, 0) for i in range(300)] + [(1, i, i // 2) for i in range(1000, 1150)]
               + [(2, i, i) for i in range(5)])
    rows = similarity_join.part_pairs(spark.createDataFrame(
        members, "signature long, node long, component long"), part_members=50).collect()
    tasks = {}
    for r in rows:
        tasks.setdefault((r["signature"], r["low"], r["high"]), []).append(r)
    assert max(map(len, tasks.values())) < 200
    met = Counter((s, *sorted((a["node"], b["node"]))) for (s, low, high), group in tasks.items()
                  for a, b in itertools.combinations(group, 2)
                  if a["component"] != b["component"] and (low == high or a["part"] != b["part"]))
    assert met == Counter((s, *sorted((a, b))) for (s, a, c), (t, b, d) in itertools.combinations(members, 2)
                          if s == t and c != d)


def test_parts_give_the_same_groups(docs, monkeypatch):
    wanted = sorted(map(str, similarity_join.link_similar(docs).collect()))
    monkeypatch.setattr(similarity_join, "PIVOT_ROUNDS", 0)
    monkeypatch.setattr(similarity_join, "PART_MEMBERS", 1)
    assert sorted(map(str, similarity_join.link_similar(docs).collect())) == wanted


def test_packing_is_whole_and_gapless(docs, empty, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sequence_packing.pack_documents(docs, vocabulary, size=256).select("document.n_words", "*").collect()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in rows if r["n_words"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [0, *itertools.accumulate(r["length"] for r in pieces)][:-1]
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 256 for r in pieces[1:])
        for r in pieces:
            part = array("I", ids[r["start"]:r["start"] + r["length"]]).tobytes()
            assert zlib.crc32(part) == r["ids_crc32"]
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 256) + 1
    assert sequence_packing.pack_documents(empty, vocabulary).count() == 0


def test_each_document_gets_the_smallest_gap_left(spark):
    draw = random.Random(5)
    gaps = [draw.randint(1, 40) for _ in range(60)]
    texts = [draw.randint(1, 50) for _ in range(80)]
    units = spark.createDataFrame([(0, 0, i, 0, n) for i, n in enumerate(gaps)]
                                  + [(0, 1, i, 0, n) for i, n in enumerate(texts)],
                                  "part int, kind int, id long, slot int, size long")
    rows = sequence_packing.match_round(units).collect()
    found = sorted((r["size"], gaps[r["sequence_id"]]) for r in rows if r["sequence_id"] is not None)
    free, wanted = sorted(gaps), []
    for size in sorted(texts, reverse=True):
        fit = next((g for g in free if g >= size), None)
        if fit:
            free.remove(fit)
            wanted.append((size, fit))
    assert found == sorted(wanted)
    left = sum(r["size"] for r in rows if r["kind"] == 0)
    assert left == sum(gaps) - sum(size for size, _ in wanted)


def test_packing_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PART_ROWS", 300)
    draw = random.Random(6)
    lengths = [min(256, int(draw.lognormvariate(3.5, 1)) + 1) for _ in range(3000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    rows = sequence_packing.best_fit(items, 256).collect()
    assert sorted(r["id"] for r in rows) == list(range(3000))
    filled = Counter()
    for r in rows:
        filled[r["sequence_id"]] += lengths[r["id"]]
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.03 * sum(lengths) / 256


def test_added_tokens_keep_their_ids(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = sequence_packing.WordTokens(open(vocabulary, "rb").read(),
                                        sequence_packing.added_tokens(vocabulary))
    mark = "<|endoftext|>"
    for text in (mark, f"one {mark} two", f"one{mark}two", f" {mark}{mark}  two  \n{mark} ", f"a  {mark}\n b",
                 f"<|endoftext|{mark}|>", "<|endoftext| >"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(words.text_ids(text)).cast("I")) == ids
    parts = [mark, " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\xa0", "\u3000", "one", "<|", "|>", "'s", "7", "é"]
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=8))
        assert list(memoryview(words.text_ids(text)).cast("I")) == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_benchmark_windows(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, "A, b! c"), (3, None), (4, "..."), (None, "one"),
                                   (5, prose(11))], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    wanted = {}
    for i, text in enumerate(TEXTS):
        own, hit, ids = words(text), set(), set()
        for item, body in items.collect():
            w = words(body)
            size = min(10, len(w))
            windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids |= {str(item)} if item else set()
        wanted[i] = (len(own), len(hit), sorted(ids))
    for set_chars in (decontamination.SET_CHARS, 200, 80):  # one set, two and at least four
        found = decontamination.scan_benchmark(docs, items, set_chars=set_chars).select(
            "document.n_words", F.col("n_words").alias("n"), decontamination.hit_words().alias("hit"), "items")
        assert {r[0]: (r[1], r[2], r[3]) for r in found.collect()} == wanted
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r["n_words"] for r in kept.collect()} == {i for i, w in wanted.items() if not w[1]}
    assert decontamination.drop_contaminated(empty, items).count() == 0


def test_secrets_are_confirmed_by_structure():
    inner = b"\x02\x01\x00" + b"\x04\x20" + bytes(range(32)) + b"\x02\x10" + bytes(range(1, 17))
    key = base64.b64encode(b"\x30" + bytes([len(inner)]) + inner).decode()
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    text = (f"é Password: hunter22 password: token: abcdefgh ſecret=abcdefgh {key} "
            f"{base64.b64encode(bytes(60)).decode()} {header}.e30.c2ln AKIA{'Z' * 16} {'0af1' * 6}")
    spans = secret_scan.find_secrets(text)
    assert [s[0] for s in spans] == ["assign", "encoded_key", "signed_token", "access", "hex"]
    assert text[spans[0][1]:spans[0][2]] == "Password: hunter22"
    assert text[spans[1][1]:spans[1][2]] == key
    clean = secret_scan.redact(text, spans)
    assert "hunter22" not in clean and key not in clean and "abcdefgh" in clean


def test_keys_in_wrapped_and_escaped_lines():
    # Made-up bytes in the form of a key.
    body = bytes(random.Random(1).randbytes(300))
    inner = b"\x02\x01\x00" + b"\x04\x82" + len(body).to_bytes(2, "big") + body
    for extra in range(60):  # last lines of all lengths, with and without padding
        data = inner + b"\x04" + bytes([extra]) + bytes(extra)
        key = base64.b64encode(b"\x30\x82" + len(data).to_bytes(2, "big") + data).decode()
        for width, line_break in itertools.product((64, 76), ("\n", "\r\n", "\n    ", "\\n", "\\r\\n", "\\\\n")):
            lines = line_break.join(key[i:i + width] for i in range(0, len(key), width))
            for before, after in (('key: "', '"'), (f"Here{line_break}", f"{line_break}Hello world"),
                                  (f"is:{line_break}{line_break}", f"{line_break}{line_break}end")):
                text = before + lines + after
                assert secret_scan.find_secrets(text) == [
                    ("encoded_key", len(before), len(before) + len(lines))]
            pem = f"-----BEGIN PRIVATE KEY-----{line_break}{lines}{line_break}-----END PRIVATE KEY-----"
            assert secret_scan.find_secrets(f'"{pem}{line_break}"') == [("private_key", 1, 1 + len(pem))]
    other = base64.encodebytes(random.Random(2).randbytes(3000)).decode()
    assert secret_scan.find_secrets(other + other.replace("\n", "\\n")) == []


def test_long_runs_are_searched_once():
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    token = f"{header}.e30.c2ln"  # made up for the test
    started = time.process_time()
    assert secret_scan.find_secrets("eyJ" * 350_000 + " " + token)[-1][0] == "signed_token"
    assert time.process_time() - started < 5
    for before in ("", " ", "=", "/", "%20", "%3D"):
        assert secret_scan.find_secrets(before + token) == [("signed_token", len(before), len(before + token))]


def test_one_row_of_each_group_stays(spark):
    other, third = prose(50), prose(50)
    rows = [(1, BASE, 0), (1, BASE, 1), (None, BASE, 2), (4, BASE + " end", 3), (1, other, 4), (None, third, 5),
            (None, third, 6), (1, None, 7), (1, "", 8), (1, "", 9), (7, " \n", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int")
    kept = similarity_join.keep_first_of_similar(docs)
    assert kept.columns == docs.columns
    found = [r["copies"] for r in kept.collect()]
    groups = [{0, 1}, {4}, {5, 6}, {7}, {8}, {9}, {10}]
    assert len(found) == len(groups) and all(len(g & set(found)) == 1 for g in groups)
    assert similarity_join.keep_first_of_similar(docs.limit(0)).count() == 0


def test_redaction_keeps_columns(docs, empty):
    clean = secret_scan.redact_secrets(docs)
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))
    assert secret_scan.redact_secrets(empty).count() == 0


def test_compression_scores_separate_junk():
    good = [prose(80) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(80).split()) for _ in range(60)]
    model = compression_quality.fit_compression_model(good[:40], bad[:40])
    assert min(map(model.score, good[40:])) > 0.5 > max(map(model.score, bad[40:]))
    assert 0 <= model.score(None) <= 1 and model.score("") == model.score(None)
    assert compression_quality.fit_compression_model([], []).score("any") == 0.5


def test_text_measures(docs, empty):
    rows = language_divergence.judge_texts(docs).select("document.n_words", F.struct(
        F.col("n_words").alias("n"), "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").alias("m"))
    for i, m in rows.collect():
        text = TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1
                    for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(m) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(repeated))
    assert language_divergence.judge_texts(empty).count() == 0


def test_repeated_passages(docs, empty):
    found = passage_dedup.repeated_passages(docs.select("doc_id", "text")).collect()
    holders = {r["doc_id"] for r in found}
    assert {95, 94, 100, 99} <= holders and 96 not in holders
    for text, chunks in zip(TEXTS, passage_dedup.cut_texts(TEXTS).to_pylist()):
        assert sum(c["length"] for c in chunks) == len(text or "")
    assert passage_dedup.repeated_passages(empty).count() == 0


def test_passages_of_51_words_are_found_to_their_ends(spark):
    draw = random.Random(11)

    def fresh(n):
        return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n))

    passages = [fresh(51) for _ in range(300)]
    rows = [(2 * i + k, f"{fresh(20)}{'<('[k]}{p}{'>)'[k]}{fresh(20)}") for i, p in enumerate(passages)
            for k in (0, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {tuple(r) for r in passage_dedup.repeated_passages(frame).collect()}
    assert found == {(2 * i + k, 120, 305, 2 * i, k == 1) for i in range(300) for k in (0, 1)}


def test_every_passage_of_the_shortest_length_is_found(spark):
    draw = random.Random(13)

    def fresh(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    rows = [(2 * i + k, f"{fresh(150)}{'<('[k]}{p}{'>)'[k]}{fresh(90)}")
            for i, p in enumerate(fresh(passage_dedup.PASSAGE_CHARS) for _ in range(1000)) for k in (0, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = Counter((r["doc_id"], r["start"], r["length"])
                    for r in passage_dedup.repeated_passages(frame).collect())
    assert found == Counter((d, 151, 120) for d in range(2000))


def test_each_stretch_has_its_own_verdict(spark):
    draw = random.Random(12)
    licence, own, other = (" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))
                           for n in (90, 40, 30))
    rows = [(0, f"{other} {licence}"), (1, f"{licence}|{own}"), (2, f"{licence}|{own}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted(map(tuple, passage_dedup.repeated_passages(frame).collect()))
    size = len(licence)
    assert found[0] == (0, len(other) + 1, size, 0, False)
    assert found[1] == (1, 0, size, 0, True)
    assert found[2] == (1, size, len(own) + 1, 1, False)
    assert {r[0] for r in found[3:]} == {2} and all(r[4] for r in found[3:])
    assert found[3][1] == 0 and max(r[1] + r[2] for r in found[3:]) == len(rows[2][1])


def test_surrogates_are_consistent_and_distinct(spark, empty):
    texts = ["Mrs. Jane Smith wrote to jo.b1@mail.com from 10.1.2.3, then Mr. Smith called.",
             "jo.b1@mail.com, (499) 555-6503; version 4.0.", None, "", "Госпожа Анна Иванова"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r[0]: r[1] for r in surrogates.replace_personal_data(rows, "key").select(
        "document.doc_id", "clean").collect()}
    assert clean[2] is None and clean[3] == ""
    for private in ("Smith", "jo.b1", "10.1.2.3,", "555-6503"):
        assert private not in clean[0] + clean[1]
    mail = re.search(r"\S+@example.org", clean[0])[0]
    assert clean[1].startswith(mail) and clean[1].endswith("; version 4.0.")
    first, surname = re.match(r"Mrs\. (\w+) (\w+) wrote", clean[0]).groups()
    assert first in surrogates.FEMALE_NAMES and f"Mr. {surname} called" in clean[0]
    assert clean[4].split()[0] == "Госпожа" and clean[4].split()[1].split("-")[0] in surrogates.CYRILLIC_FEMALE_NAMES
    many = spark.range(20_000).select(F.format_string("(%03d) 555-%04d", F.col("id") % 100 + 100,
                                                      F.col("id") % 10_000).alias("text"), F.col("id").alias("doc_id"))
    new = surrogates.replace_personal_data(many, "key").select("clean").distinct().count()
    assert new == many.select("text").distinct().count()
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def private_texts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r[0] for r in surrogates.replace_personal_data(rows, "key").orderBy("document.doc_id")
            .select("clean").collect()]


def test_all_forms_of_personal_data_are_replaced(spark):
    # Made-up numbers in every form that is recognised, each with the digits' places kept.
    numbers = ["212-555-0187", "212.555.0187", "(212) 555-0187", "+49 30 1234 5678", "078-05-1120",
               "3782 822463 10005", "4000-1234-5678-9017", "4000123456789017"]
    found = private_texts(spark, [f"a {n}, b" for n in numbers])
    shapes = [re.sub("[0-9]", "0", f"a {n}, b") for n in numbers]
    assert [re.sub("[0-9]", "0", t) for t in found] == shapes
    assert not any(n in t for n, t in zip(numbers, found))
    digits = [re.sub("[^0-9]", "", t) for t in found]
    assert digits[0] == digits[1] == digits[2] and digits[6] == digits[7] and len(set(digits)) == 5
    plain = ["at 1515151515151 ms", "version 1.20.300", "2017-12-31 and 1-2-3", "The Old Bridge", "12-345-678"]
    assert private_texts(spark, plain) == plain


def test_people_keep_one_name_each(spark):
    texts = ["John Smith met Mrs. Jane Smith. Smith's dog bit Jane, not Smithson or the smith.",
             "Dr. O'Neil-Brown and Mary Q. Jones; later O'Neil-Brown left with Jones",
             "Jo@Mail.com or jo@mail.com", "Mr. J. Smith", "Smith without a person"]
    found = private_texts(spark, texts)
    name = r"[\w-]+"
    first = re.fullmatch(rf"({name}) ({name}) met Mrs\. ({name}) ({name})\. ({name})'s dog bit ({name}), "
                         r"not Smithson or the smith\.", found[0]).groups()
    assert first[1] == first[3] == first[4] != "Smith" and first[2] == first[5] != "Jane"
    assert first[0].split("-")[0] in surrogates.MALE_NAMES and first[0] != "John"
    second = re.fullmatch(rf"Dr\. ({name}) and ({name}) Q\. ({name}); later ({name}) left with ({name})",
                          found[1]).groups()
    assert second[0] == second[3] != second[2] == second[4]
    assert len(set(found[2].split(" or "))) == 1 and found[3] == f"Mr. J. {first[1]}"
    assert found[4] == texts[4]


def test_many_given_names_stay_apart(spark):
    names = ["".join(p).capitalize() for p in itertools.product("bcdfg", "aeiou", "klmn", "aeiou")]
    found = private_texts(spark, [f"Mrs {n} Miller" for n in names])
    assert len(set(found)) == len(names) and len({t.split()[2] for t in found}) == 1


def test_backoff_scores(docs, vocabulary):
    words = backoff_scores.WordTokens(open(vocabulary, "rb").read())
    tokens = {i: list(memoryview(words.text_ids(t or "")).cast("I")) for i, t in enumerate(TEXTS)}
    single, pairs = Counter(), Counter()
    for t in tokens.values():
        single.update([-1] * bool(t) + t)
        pairs.update(zip([-1] + t, t))
    total = sum(single.values()) - single[-1]
    rows = backoff_scores.score_texts(docs.select(F.col("n_words").alias("doc_id"), "text"), vocabulary)
    for r in rows.collect():
        t = tokens[r["doc_id"]]
        score = sum(math.log(pairs[a, b] / single[a]) if pairs[a, b] > 1 else
                    math.log(0.4 * single[b] / total) for a, b in zip([-1] + t, t))
        assert r["n_tokens"] == len(t) and math.isclose(r["log_score"], score, rel_tol=1e-5, abs_tol=1e-5)


def test_archives_round_trip(spark, docs, tmp_path):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.b/\r\nx").alias("url"),
                        F.col("text").alias("html"))
    full, compact = str(tmp_path / "full"), str(tmp_path / "compact")
    warc_archive.write_archive(warc_archive.page_records(pages), full)
    assert Counter(r["payload"] for r in warc_archive.read_archive(spark, full).collect()) == Counter(
        t or "" for t in TEXTS)
    warc_archive.deduplicate_archive(spark, full, compact)
    rows = warc_archive.read_archive(spark, compact).collect()
    assert len(rows) == len(TEXTS)
    originals = {r["payload"]: r["page_id"] for r in rows if r["record_type"] == "response"}
    assert len(originals) == len({t or "" for t in TEXTS})
    for r in rows:
        text = TEXTS[100 - r["page_id"]] or "" if r["page_id"] else TEXTS[12]
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (r["payload_digest"], r["payload_bytes"]) == (digest, len(text.encode()))
        if r["record_type"] == "revisit":
            assert r["refers_to"] == originals[text] and r["payload"] == ""
