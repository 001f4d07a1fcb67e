"""Personal data against plain regular expressions; all of it is made up for these tests."""

import hashlib
import re

from starlens.llm.personal_data import find_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(t - 9 * (t > 9) for t in twice) % 10 == 0


def _plain(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    tests = [
        ("email", EMAIL, lambda m: True),
        ("ip", IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", CARD, lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    ]
    spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, ok) in enumerate(tests) for m in re.finditer(p, text or "") if ok(m)]
    counts = [sum(k == i for _, k, _ in spans) for i in range(4)]
    return *counts, hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()


def test_formats(spark, data_dir):
    texts = [
        None, "", "x", "a@b.com_x@c.org, d@e@f.gg h@i j@k..l", "😀é me@x.io 1.2.3.4.5.6.7.8 001.2.3.0255 256.1.1.1",
        "4111 1111 1111 1111 4111-1111-1111-1112 +1 (743) 555-3824. +12 +123456789", "1" * 5000, "a." * 20_000 + "@b.c",
        "x@" + "a." * 20_000 + "b", "+1" + " " * 20_000 + "2345678 ip 10.0.0.1",
    ]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (3, texts[3])]
    docs += [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()]
    got = find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(((d, *_plain(t)) for d, t in docs), key=str)


def test_identifiers_in_known_phrases(spark):
    """Nine people give an e-mail address after the same words; the tenth writes it unusually."""
    texts = [f"You can write to anna{i}@mail.example about it" for i in range(9)] + ["You can write to anna#10(at)mail12345 now", "It cost 1234567 then"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in got.collect()}
    assert spans[0] == "email:17:35" and spans[9] == "context:17:37" and spans[10] == ""
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_identifiers_close_to_each_other(spark):
    """Contacts that follow another identifier or begin the text; the last of each kind is written unusually."""
    texts = [f"number 1234{i} contact anna{i}@mail.example" for i in range(9)] + ["number 12349 contact 5551234"]
    texts += [f"mail bert{i}@mail.example" for i in range(9)] + ["mail 5559876"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in got.collect()}
    assert spans[9] == "context:21:28" and spans[19] == "context:5:12"


def test_a_pattern_does_not_confirm_itself(spark):
    """Half of the identifiers after "code number" are known formats, so the others stay unreported; made-up texts."""
    rows = [f"the code number anna{i}@mail.example here" if i % 2 else f"the code number 98765{i} here" for i in range(40)]
    got = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert not any("context" in r.spans for r in got)


def test_long_words_and_many_identifiers(spark):
    """Patterns keep long words whole; one text with 60,000 addresses takes time in proportion. Made-up texts."""
    words = ["a" * 120 + "x", "b" * 120 + "x"]
    rows = [f"{words[0]} is bert{i}@mail.example" for i in range(9)] + [f"{words[0]} is 5551234", f"{words[1]} is 5551234"]
    rows.append(" ".join(f"10.0.{i % 250}.1" for i in range(60_000)))
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(rows)], "doc_id long, text string, kind string, row int")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[9].spans == "context:125:132" and got[10].spans == "" and got[11].n_ip == 60_000
