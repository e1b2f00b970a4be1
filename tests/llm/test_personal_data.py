"""Personal data against Python's regular expressions.  All addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

from tradeflow.llm import queries
from tradeflow.llm.personal_data import find_personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_base_spans_and_their_digest_match_python(spark, tmp_path):
    rng = random.Random(4)
    pieces = ["1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "007.0.0.1", "ann@ex-ample.org", "a@b", "x@y.z@u.v", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+1 (555) 010-2030", "+49.30.1234567", "12", ".", "é", " ", "-", "@", "日本", "+", "(", "9" * 17]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(800)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.personal_data_report(spark, str(tmp_path)).collect():
        spans = [(kind, m.start(), m.end()) for kind, pattern in BASE.items()
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if confirmed(kind, m[0])]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in BASE]
        assert row.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()


def test_tax_numbers_need_a_word_nearby(spark):
    texts = ["SSN 219-09-9999", "part 219-09-9999", "your tax id: 219-09-9999.", "tax 000-09-9999", "ssn 219-09-99991"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.kind, s.start) for s in r.personal_data] for r in rows} == {
        0: [("tax_id", 4)], 1: [], 2: [("tax_id", 13)], 3: [], 4: []}


def test_a_million_digits_take_seconds(spark):
    texts = ["7" * 1_000_000, "7." * 60_000, "7 " * 300_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    find_personal_data(frame.limit(1)).collect()
    began = time.monotonic()
    rows = find_personal_data(frame).collect()
    assert time.monotonic() - began < 60
    assert len(rows[1].personal_data) == 15_000 and not rows[0].personal_data
