"""Personal data: strict patterns against plain ones, and what the trees add. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from skytrace.llm.jobs import document_personal_data
from skytrace.llm.personal_data import KINDS, find_personal_data, fit_finder, luhn, redacted, strict_spans

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return [True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]

    return sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if valid(k, m[0]))


def test_strict_patterns_find_what_plain_ones_do():
    rng = random.Random(1)
    for alphabet in ("a1.@-+ 2(9_%5é", "0123456789. -+@a", "09.", "0123456789- "):
        for _ in range(4_000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 50)))
            assert strict_spans(text) == plain_spans(text), text
    assert strict_spans("0" * 9_000 + "1.2.3.4") == [(0, 1, 9_007)]
    assert [strict_spans(c * 1_000_000) for c in ("a", "a@", "1", "+", "+1 ")] == [[]] * 5


def card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def corpus(spark, rng):
    words = "and the of a letter was sent by her on this day with some more".split()
    rows = []
    for k in range(600):
        text = rng.choices(words, k=30)
        if k % 2:
            text[rng.randint(5, 25)] = rng.choice([f"jo.{k}@mail{k % 7}.example.com", f"10.{k % 256}.3.{k % 200}", card(rng), f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"])
        rows.append((k, " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_trees_add_other_spellings_and_leave_numbers_alone(spark):
    rng = random.Random(2)
    finder = fit_finder(corpus(spark, rng))
    new = card(rng)
    personal = [f"sent by {new[:4]}/{new[4:8]}/{new[8:12]}/{new[12:]} on this", "was sent (443) 555-5793 with some", "more of 10.1.2[.]7 on this day"]
    harmless = [f"was {new[:-1]}{(int(new[-1]) + 1) % 10} and", "on this 2024-05-06 12:30:11 day", "a letter at home.Then more", "version 1.2.3 of 12 500 000"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(personal + harmless)] + [(7, None), (8, "")], "k int, t string")
    got = {r.k: r for r in rows.select("k", find_personal_data(spark, finder, F.col("t")).alias("s"), "t").withColumn("clean", redacted(F.col("t"), F.col("s"))).collect()}
    assert [[(s.kind, s.strict) for s in got[k].s] for k in range(9)] == [[("card", False)], [("phone", False)], [("ip", False)], *[[]] * 6]
    assert [got[k].clean for k in (0, 1, 7, 8)] == ["sent by [card] on this", "was sent [phone] with some", None, ""]


def test_documents_with_their_spans(spark, tmp_path):
    rows = [(1, "é a@b.cd +49 170 5550199x"), (2, None), (3, ""), (4, "nothing 12"), (4, "nothing 12")]
    spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_personal_data(spark, str(tmp_path)).collect()
    spans = {1: "email:2:8,phone:9:24"}
    assert sorted((r.doc_id, r.spans, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got) == sorted((k, spans.get(k, ""), k == 1, 0, 0, k == 1) for k, _ in rows)
    assert {r.doc_id: r.base_sha256 for r in got} == {k: hashlib.sha256(spans.get(k, "").encode()).hexdigest() for k, _ in rows}
    assert len(KINDS) == 4
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_personal_data(spark, f"{tmp_path}/none").count() == 0
