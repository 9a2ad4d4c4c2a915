"""Phrases and template matches against plain Python over every block."""

from __future__ import annotations

import random
import re

import pytest

from meridian.llm.licenses import BLOCK_WORDS, PHRASES, TELLING, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(text: str | None) -> tuple:
    w = words(text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
    best, matched = 0.0, set()
    for start in range(0, max(len(w) - BLOCK_WORDS // 2, 1), BLOCK_WORDS // 2):
        block = set(w[start:start + BLOCK_WORDS])
        for label, template in TEMPLATES.items():
            t = set(words(template))
            told = any(f" {p} " in f" {' '.join(w[start:start + BLOCK_WORDS])} " for p in TELLING.get(label, ())) or label not in TELLING
            if len(t & block) >= 0.8 * len(t) and told:
                best, matched = max(best, len(t & block) / len(t)), matched | {label}
    base = {label for _, label in places}
    return (len(w), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
            ",".join(sorted(base)), ",".join(sorted(base | matched)), 1.0 if places else pytest.approx(best))


def made_up_texts() -> list[str | None]:
    """Texts with whole, damaged and wrapped notices, made up for the test."""
    rng = random.Random(3)
    common = ["the", "of", "and", "under", "software", "x1", "été", "License", "K"]
    fresh = lambda n: " ".join(rng.choice(common) for _ in range(n))
    texts = ["", None, "...", "MIT License", "mit-license MIT License mit license", "mit licenses", "xmit license", "CC BY-NC, cc by", "MİT license", "Kapache license",
             "gnu\ngeneral;public  LICENSE", "apache license " * 3000]
    for template in TEMPLATES.values():
        w = template.split()
        for lost in (0, 1, 2, 4, 6):
            kept = [x for i, x in enumerate(w) if i not in rng.sample(range(len(w)), min(lost, len(w)))]
            texts.append(fresh(rng.randint(0, 70)) + ". " + "\n".join(kept) + " " + fresh(rng.randint(0, 70)))
    return texts


def test_notices_of_related_licences_are_told_apart(spark):
    expected = {  # notices made up for the test
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc,cc-by-sa",
        "Licensed under CC BY-NC 3.0": "cc-by,cc-by-nc",
        "Printed in Raleigh, NC, by us. " + "one two " * 8 + "Licensed under CC BY 4.0": "cc-by",
        "word " * 47 + "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
    }
    df = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(df).collect()}
    assert {text: got[i] for i, text in enumerate(expected)} == expected


def test_matches_plain_python(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == by_hand(text), text
    assert scan_licenses(df.limit(0)).count() == 0
