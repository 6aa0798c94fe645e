"""Near copies, repeated passages and benchmark spans against brute force on small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from revlens.llm.decontamination import contamination
from revlens.llm.near_duplicates import _pairs_apart, near_duplicates
from revlens.llm.storage import RunTables
from revlens.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from revlens.llm.suffix_dedup import repeated_spans

SCHEMA = "doc_id long, text string, kept string, row int"


def made_up_documents():
    """Random texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "the", "of"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(120).split(), text(45)
    rows = [" ".join(w if rng.random() > p else "edit%d" % rng.randrange(9) for w in base) for p in [0.01, 0.03, 0.06] * 12]
    rows += [text(60) + " " + passage + "\n" + text(50) for _ in range(8)] + [text(80)] * 4
    rows += [None, "", " \t\n", "one", "One", "two words", "a" * 350, "ab" * 300, "the the the the the the the the the the the the", text(3000)]
    return [(i, t, "x", 1) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_brute_force(documents, width):
    sets = {}
    for i, text, *_ in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates(documents, width).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (group[i] == i) for i, r in found.items())


def test_similar_sets_stay_candidates_when_their_hub_drops_out(spark):
    # 90 of 110 shingles are shared. The hub holds ten that only one of them has, and many of its own.
    first, second = list(range(100)), list(range(10, 110))
    hub = [*range(50), *range(1000, 1400)]
    sets = spark.createDataFrame([(1, first), (2, second), (3, hub)], "node long, shingles array<long>")
    members = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "bucket long, node long")
    hubs = spark.createDataFrame([(7, 3)], "bucket long, hub long")
    overlaps = spark.createDataFrame([(1, 3, 100, 450, 50), (2, 3, 100, 450, 40)], "a long, b long, n_a int, n_b int, shared int")
    joined = spark.createDataFrame([], "node long, component long")
    apart = _pairs_apart(members, hubs, overlaps, joined, sets, 80, RunTables(spark, "test"))
    assert [tuple(r) for r in apart.collect()] == [(1, 2)]


def test_repeated_spans_equal_brute_force(documents):
    seen, want = set(), {}
    for i, text, *_ in made_up_documents():
        data = (text or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                cut[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = bytes(b for b, c in zip(data, cut, strict=True) if not c)
    assert {r.doc_id: bytes(r.kept) for r in repeated_spans(documents).collect()} == want


@pytest.mark.parametrize("partitions", [1, 6])
def test_identical_rows_are_one_document(spark, partitions):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = text(30)
    first, second, without_id = text(40) + passage, passage + text(40), text(50)
    rows = [(1, first), (2, second), (None, without_id)] * 3
    rows = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    kept = [(r.doc_id, bytes(r.kept).decode()) for r in repeated_spans(rows).collect()]
    want = [(1, first), (2, second[len(passage) :]), (None, without_id)]
    assert sorted(kept, key=str) == sorted(want * 3, key=str)


def test_contamination_equals_brute_force(spark, documents):
    texts = {i: t for i, t, *_ in made_up_documents()}
    items = [(1, " ".join(texts[40].split()[55:90])), (2, "the THE the"), (3, None), (4, "!?"), (5, "one"), (5, "one"), (None, "two words")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    spans = {(tuple(w[k : k + 10]), i) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 9))}
    found = {r.doc_id: r for r in contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts.items():
        words, hit, ids = split(text), set(), set()
        for span, item in spans:
            for k in range(len(words) - len(span) + 1):
                if tuple(words[k : k + len(span)]) == span:
                    hit.update(range(k, k + len(span)))
                    ids |= {str(item)} - {"None"}
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(ids))


def test_a_prompt_of_many_items_repeated_in_one_document(spark):
    prompt = " ".join(f"prompt{k}" for k in range(15))
    items = [(i, f"{prompt} question{i} asks{i}") for i in range(300)] + [(900, "quite short"), (None, "without id")]
    rows = [(1, f"{prompt} " * 1000), (2, f"an answer {prompt} question7 asks7"), (3, "Quite short, without id!"), (4, "clean"), (4, "clean")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination(documents, benchmark).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].n_items) == (15000, 15000, 300)
    assert [tuple(s) for s in found[1].spans] == [(1, 15000)]
    assert (found[2].n_hit, found[2].n_items, [tuple(s) for s in found[2].spans]) == (17, 300, [(3, 19)])
    assert (found[3].n_hit, found[3].item_ids) == (4, ["900"])
    assert (found[4].n_hit, found[4].spans) == (0, [])


def test_passages_that_share_a_phrase_only_are_not_compared(spark, monkeypatch):
    stored = []
    store = RunTables.store
    monkeypatch.setattr(RunTables, "store", lambda tables, rows: stored.append(store(tables, rows)) or stored[-1])
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    phrase, passage = word(40), word(90)
    rows = [(i, word(150) + phrase + word(150)) for i in range(200)]
    found = repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(rows)
    assert stored[0].count() == 0
    rows += [(200 + i, f"{word(50)}{i}{passage}{phrase}{i}{word(50)}") for i in range(2)]
    found = repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").collect()
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in found] == [(201, [(51, 181)])]


def test_common_prefixes_equal_brute_force():
    rng = np.random.default_rng(3)
    for most in range(1, 25):
        text = rng.integers(0, rng.choice([1, 2, 3, 257]), 80)
        order = suffix_array(text, most)
        want = [0] * len(text)
        for a, b in itertools.pairwise(order.tolist()):
            equal = (x == y for x, y in zip(text[a:], text[b:], strict=False))
            want[b] = min(most, sum(1 for _ in itertools.takewhile(bool, equal)))
        assert permuted_common_prefixes(text, order, most).tolist() == want


@pytest.mark.parametrize("operator", [near_duplicates, repeated_spans, lambda d: contamination(d, d.selectExpr("doc_id item_id", "text"))])
def test_empty_tables_missing_ids_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "some words " * 20, "x", 1), (None, None, None, None), (7, "some words " * 20, "x", 1), (7, "some words " * 20, "x", 1)]
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() == 4
