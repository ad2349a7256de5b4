"""Personal data on small rows.  All names, addresses and numbers are made up for the test."""

import random
import re

import pytest

from crease.llm import privacy

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
ODD = [None, "", "4111 1111-1111 1111", "4111111111111112", "a@b.c_d@e.f.g@h.i", "x@y", "+1 (555) 010-0199 or +12", "1.2.3.4.5.6.7.8",
       "999.1.1.1 and 0255.001.1.1", "😀 é ann@x.org 漢 10.0.0.1", "5" * 60_000, "a." * 40_000 + "@x.org", "+" * 30 + "1 2 3 4 5 6 7 8 9",
       "@", "+49 30 4111111111111111", " ".join(f"p{i}@mail.example 10.0.{i % 300}.1" for i in range(700))]


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text: str | None) -> list:
    return [(kind, m.start(), m.end()) for kind, rule in RULES.items() for m in re.finditer(rule, text or "") if is_valid(kind, m[0])]


def frame(spark, texts: list):
    """Texts with columns that have the operator's own names, and a repeated row without an id."""
    rows = [(i, text, "own", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *[(None, "ann@x.org", None, None)] * 2] if rows else [], "doc_id long, text string, words string, spans int")


def test_identifiers_equal_plain_matching(spark):
    chosen = random.Random(5)
    # The email rule takes quadratic time on a long run in plain form, so that text is left to the next test.
    texts = [t for t in ODD if not t or len(t) < 50_000] + ["".join(chosen.choices("0123456789.-+ @a(%\n", k=300)) for _ in range(400)]
    found = privacy.sanitised(frame(spark, texts)).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        assert [tuple(s) for s in row.spans] == spans(row.row.text)


def test_long_runs_take_no_quadratic_time(spark):
    found = {r.row.doc_id: r.spans for r in privacy.sanitised(frame(spark, ODD)).collect()}
    assert found[ODD.index("5" * 60_000)] == []
    assert [tuple(s) for s in found[11]] == [("email", 0, 80_006)]


def test_identifiers_become_their_kind(spark):
    texts = ["write to ann@x.org, or +1 555 010 0199!", "from 10.0.0.1", "nothing", None]
    found = {r.row.doc_id: r.sanitised for r in privacy.sanitised(frame(spark, texts)).collect()}
    assert [found[i] for i in range(4)] == ["write to [email], or [phone]!", "from [ip]", "nothing", ""]


@pytest.fixture(scope="module")
def letters(spark):
    """A name that only goes with one address, in surroundings that differ; a common word; copies of one letter."""
    words = "river stone cloud amber field north glass copper winter lantern harbour meadow".split()
    chosen = random.Random(3)
    own = [f"{' '.join(chosen.sample(words, 4))} Zelda please ann@x.org {' '.join(chosen.sample(words, 4))}" for _ in range(12)]
    copies = ["the quokka wrote bob@x.org from a burrow"] * 30
    other = [f"please {' '.join(chosen.choices(words, k=20))}" for _ in range(200)]
    return frame(spark, [*own, *copies, *other, "ZELDA, not zeldas, is here"])


def test_words_that_give_an_identifier_away(letters):
    found = {(r.word, r.value) for r in privacy.disclosing_words(letters).collect()}
    assert found == {("zelda", "ann@x.org")}


def test_disclosing_words_are_removed_everywhere(letters):
    rows = privacy.sanitised(letters).collect()
    last = next(r for r in rows if r.row.text.startswith("ZELDA"))
    assert last.sanitised == ", not zeldas, is here" and [tuple(s) for s in last.spans] == [("word", 0, 5)]
    assert not any("elda " in r.sanitised for r in rows)
    assert sum(bool(r.spans) for r in rows) == 12 + 30 + 2 + 1


def test_an_empty_table_has_no_personal_data(spark):
    assert privacy.sanitised(frame(spark, [])).count() == 0
