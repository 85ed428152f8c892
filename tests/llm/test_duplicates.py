"""Exact and near duplicates, components and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import components, exact, repeats, simhash, suffixes

SCHEMA = "doc_id long, text string, source string, keep_id int"


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, empty, null and very long ones."""
    dice = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfgm" for b in ("an", "e", "ori", "ust")]
    text = lambda n: " ".join(dice.choice(words) for _ in range(n))
    base = [text(n) for n in (3, 40, 90, 400, 30_000)]
    found = base + [base[1].replace(" ", "\n\t", 3), base[2] + " tail", "x " + base[3], base[3], None, "", " ", "\n", "é" * 150, "ab" * 400, base[1] + " again," * 17, "UPPER lower"]
    return list(enumerate(found * 2, start=1))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "s", 7) for i, text in rows], SCHEMA)


def test_exact_copies(docs, rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in rows}
    got = {r.doc_id: r for r in exact.copy_groups(docs).collect()}
    for i, text in norm.items():
        group = [j for j, other in norm.items() if other == text]
        expected = (min(group), len(group), i == min(group), hashlib.sha256(text.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == expected
    assert exact.without_copies(docs).columns == docs.columns
    assert exact.without_copies(docs).count() == len(set(norm.values()))


def test_unique_text_stays_when_its_id_also_names_a_copy(spark):
    rows = [(1, "one text of some words"), (2, "one text of some words"), (2, "quite another thing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for kept in (exact.without_copies(docs), simhash.without_near_copies(docs)):
        assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_masks_cover_every_pair_of_positions():
    for radius in (0, 1, 2):
        masks = simhash.covering_masks(radius)
        for a in range(64):
            for b in range(64):
                changed = (1 << a | 1 << b) if radius == 2 else radius << a
                assert any(not mask & changed for mask in masks)


def test_near_groups_equal_brute_force(spark):
    dice = random.Random(3)
    base = [dice.getrandbits(64) for _ in range(30)]
    prints = [0, 1, 2**63] + [x ^ (1 << dice.randrange(64)) ^ (1 << dice.randrange(64)) for x in base * 6] + base
    nodes = list(enumerate(prints, start=10))
    signed = [(i, x - 2**64 if x >> 63 else x) for i, x in nodes]
    got = {r.doc_id: r.component_id for r in simhash.near_groups(spark.createDataFrame(signed, "doc_id long, fingerprint long")).collect()}
    group = {i: i for i, _ in nodes}
    changed = True
    while changed:
        changed = False
        for i, x in nodes:
            for j, y in nodes:
                if (x ^ y).bit_count() <= 2 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    assert got == group


@pytest.mark.parametrize("radius", (1, 3))
def test_radius_that_links_cannot_meet_is_refused(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        simhash.links(spark.createDataFrame([(1, 0), (2, 7)], "node long, fingerprint long"), radius)


def test_fingerprint_of_short_and_empty_texts(docs, rows):
    import xxhash

    assert simhash.fingerprint("") == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two Words") % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id > 17").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.connected(links.union(spark.createDataFrame([(100, 99), (99, 100)], "a long, b long")), "a", "b")
    assert {r.node: r.component for r in got.collect()} == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}


def test_repeated_strings_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in repeats.without_repeats(docs.filter("length(text) < 9000 OR text IS NULL")).collect()}
    seen = set()
    for i, text in rows:
        data = (text or "").encode()
        if i not in got:
            continue
        gone = set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        assert bytes(got[i].kept) == bytes(x for at, x in enumerate(data) if at not in gone)


def test_frequent_units_are_split_over_groups(docs, monkeypatch):
    few = docs.filter("length(text) < 9000 OR text IS NULL")
    edges = few.union(few.selectExpr("doc_id + 100", "concat(doc_id, 'new', text, doc_id)", "source", "keep_id"))
    result = lambda: sorted((r.doc_id, r.spans) for r in repeats.without_repeats(edges).collect())
    whole = result()
    monkeypatch.setattr(repeats, "GROUP", 2)
    assert result() == whole


def test_pieces_of_a_long_text_hash_as_the_whole(monkeypatch):
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    whole = repeats.hashes(data)
    monkeypatch.setattr(repeats, "PIECE", 700)
    pieces = repeats.hashes(data)
    assert (whole[0] == pieces[0]).all() and (whole[1] >> 16 == pieces[1] >> 16).all()


@pytest.mark.parametrize("letters", (1, 2, 200))
def test_ranks_of_strings(letters):
    dice = random.Random(letters)
    part = bytes(dice.randrange(letters) for _ in range(300))
    data = part + b"x" + part + bytes(dice.randrange(letters) for _ in range(300)) + part[50:]
    strings = [data[at : at + 100] for at in range(len(data) - 99)]
    ordered = sorted(strings)
    got = suffixes.ranks(np.frombuffer(data, np.uint8), np.arange(len(strings)), 100)
    assert got.tolist() == [ordered.index(x) for x in strings]


def test_empty_tables(docs):
    none = docs.filter("false")
    assert exact.copy_groups(none).count() == 0
    assert simhash.near_groups(simhash.fingerprints(none)).count() == 0
    assert repeats.without_repeats(none).count() == 0
