import hashlib
import re

from lagcast.llm.pii import STRICT, find_personal_data, reliabilities

# All names, addresses and numbers below are made up for the tests.
TEXTS = [
    None, "", "nothing here", "write to ana.b@mail.example.com or x@y z@q.r%s@t.u-v, @a.b a@b..c",
    "+1 (555) 010-7788 and +12 or +1-2-3-4-5-6-7-8-9-0 , +1 555 010 7788 9 9 9 9 9", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 5500000000000004 12 3", "\U0001F600é 4111111111111111 a@b.c",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "a" * 30000 + "@", "9" * 30000, "a@b" + ".c" * 20000, "1." * 9000, "+" * 9000,
    "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 a@b.c\n1.2.3.4", "a@b.c " * 300]


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict_spans(text):
    found = []
    digits = lambda s: re.sub("[^0-9]", "", s)
    for rank, (pattern, fits) in enumerate([
            (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in s.split("."))),
            (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
            (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]):
        if rank == 0 and "@" not in text[:-1] or rank == 1 and len(set(text)) == 1:
            continue  # the plain pattern is slow on these
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if fits(m[0])]
    return sorted(found)


def test_strict_spans_match_the_plain_patterns(spark, corpus, texts):
    made_up = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    every = texts | {10_000 + i: t for i, t in enumerate(TEXTS)}
    rows = find_personal_data(corpus.select("doc_id", "text").unionByName(made_up)).collect()
    assert len(rows) == len(every)
    for row in rows:
        spans = strict_spans(every[row.doc_id] or "")
        written = [f"{STRICT[k]}:{a}:{b}" for a, k, b in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest(), row.doc_id
        assert [row[f"n_{k}"] for k in STRICT] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert set(written) <= set(filter(None, row.spans.split(",")))
    assert {r.doc_id: r.spans for r in rows}[10_008] == "secret:9:49"


def test_real_sized_table_matches_too(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    every = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    for row in find_personal_data(docs).collect():
        written = [f"{STRICT[k]}:{a}:{b}" for a, k, b in strict_spans(every[row.doc_id] or "")]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()


def test_unreliable_labelers_are_outvoted():
    def pattern(form, context, n):
        return {"kind": "card", "form": form, "gazetteer": form, "context": context, "setting": form, "n": n}
    belief = reliabilities([pattern(1, 1, 50), pattern(1, -1, 50), pattern(-1, 1, 50), pattern(-1, -1, 50)])
    assert min(belief[:2]) > 0.9 and max(belief[2:]) < 0.1


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    assert find_personal_data(odd_documents).count() == 5 and find_personal_data(no_documents).count() == 0
