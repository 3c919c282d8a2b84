"""All addresses and numbers here are made up."""

import hashlib
import random
import re
import time

import pytest

from docland.llm.personal_data import KINDS, _spoken_mails, disguised_spans, document_personal_data, personal_data, plain_spans
from tests.llm.rows import documents, odd_texts


def _by_pattern(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.findall("[0-9]", m.group())][::-1]
        if 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.findall("[0-9]", m.group())) <= 15]
    return sorted(found)


@pytest.mark.parametrize("signs", ["a.@-1 ", "0123456789.", "+123 -().", "a@b.c-@@..", "1 2-34567890"])
def test_plain_spans_match_the_patterns(signs):
    chosen = random.Random(4)
    for _ in range(20_000):
        text = "".join(chosen.choice(signs) for _ in range(chosen.randrange(40)))
        assert [tuple(span) for span in plain_spans(text)] == _by_pattern(text), text


@pytest.mark.parametrize("text, kind, source", [
    ("write to john dot smith at example dot com today", "email", "john dot smith at example dot com"),
    ("bob [at] mail (dot) org", "email", "bob [at] mail (dot) org"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("mail john AT example DOT com now", "email", "john AT example DOT com"),
    ("host 192 dot 168 dot 1 dot 1 is up", "ip", "192 dot 168 dot 1 dot 1"),
    ("host 192 DOT 168 [dot] 1 dot 1.", "ip", "192 DOT 168 [dot] 1 dot 1"),
    ("at one nine two dot one six eight dot one dot one today", "ip", "one nine two dot one six eight dot one dot one"),
    ("plus one (five five five) (zero one zero) (nine nine nine nine)", "phone",
     "plus one (five five five) (zero one zero) (nine nine nine nine"),
    ("call +1 (five five five) 010 9999", "phone", "+1 (five five five) 010 9999"),
    ("call +1 555 zero one zero 9999", "phone", "+1 555 zero one zero 9999"),
    ("call plus one two three four five six seven eight nine zero", "phone", "plus one two three four five six seven eight nine zero"),
    ("card ４１１１ １１１１ １１１１ １１１１!", "card", "４１１１ １１１１ １１１１ １１１１"),
])
def test_disguises_map_back_to_the_source(text, kind, source):
    (span,) = disguised_spans(text, plain_spans(text))
    assert (KINDS[span.kind], text[span.start:span.end]) == (kind, source)


@pytest.mark.parametrize("text", ["look at example.com", "one two three", "a dot in the sky", "un un un un un", "a@b.com at home"])
def test_ordinary_text_is_left_alone(text):
    assert disguised_spans(text, plain_spans(text)) == []


def test_long_runs_take_no_longer_than_their_length():
    assert plain_spans("a" * 200_000 + " " + "1" * 200_000 + "." * 1000) == []
    began = time.monotonic()
    for run in ("a" * 1_000_000, "a." * 500_000, "a dot " * 150_000, "a at " * 200_000, "a@" * 500_000, "one two " * 100_000, "+1(" * 300_000,
                "1.1" * 300_000, "a at b." * 150_000, "(at) " * 200_000):
        text = f"one dot {run} dot one"
        disguised_spans(text, plain_spans(text))
    assert time.monotonic() - began < 120


def test_spoken_addresses_match_their_pattern():
    """Searching from the signs outwards finds what a plain search from the left does."""
    pattern = re.compile(r"[A-Za-z0-9_%+-]+(?:(?: dot |\.)[A-Za-z0-9_%+-]+)*(?: at |@)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?: dot [A-Za-z0-9-]+)+",
                         re.IGNORECASE)
    chosen = random.Random(8)
    parts = ["a", "b-c", " at ", " AT ", "@", " dot ", ".", " ", "%", "at", "dot", "é"]
    for _ in range(40_000):
        text = "".join(chosen.choice(parts) for _ in range(chosen.randrange(4, 16)))
        assert list(_spoken_mails(text)) == [m.span() for m in pattern.finditer(text)], text


def test_columns_of_the_documents_job(spark, tmp_path):
    texts = ["x a@b.com y +1 (555) 010-9999", "bob [at] mail (dot) org, c@d.org", None, "1.2.3.4; 4111 1111 1111 1111"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    listed = ["email:2:9,phone:12:29", "email:25:32", "", "ip:0:7,card:9:28"]
    expected = [(0, 1, 0, 0, 1, listed[0]), (1, 1, 0, 0, 0, "email:0:23," + listed[1]), (2, 0, 0, 0, 0, ""), (3, 0, 1, 1, 0, listed[3])]
    found = document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in found] == expected
    assert [r.base_sha256 for r in found] == [hashlib.sha256(text.encode()).hexdigest() for text in listed]


def test_every_row_is_answered(spark):
    texts = odd_texts() + ["x a@b.com y +1 (555) 010-9999"]
    rows = {r.doc_id: r.spans for r in personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and [s.kind for s in rows[len(texts) - 1]] == ["email", "phone"]
    assert rows[0] == [] and personal_data(documents(spark, texts).limit(0)).collect() == []
