"""Hard negatives, token alignment and secret scans against plain versions on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.automata import compile_patterns, matches
from revlens.llm.hard_negatives import hard_negatives
from revlens.llm.queries import documents_with_secrets
from revlens.llm.secret_scan import GENERAL_RULES, SERVICE_RULES, scan_secrets
from revlens.llm.token_alignment import align_tokens, rate_links

VECTORS = "vec_id long, vector array<double>, label int, extra string"


def negatives_by_hand(rows, positives=5, negatives=3):
    """Score every pair of rows."""
    kept = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        values = [int(np.floor(256 * x)) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, values)), (label, values))
    found = set()
    for anchor, (label, own) in kept.items():
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, values)), i, other) for i, (other, values) in kept.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            found |= {(anchor, positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fit[:negatives])}
    return found


@pytest.mark.parametrize("stretch", [1.0, 300.0, 2e5])
def test_hard_negatives_equal_a_search_over_all_pairs(spark, stretch):
    random.seed(3)
    rows = [(i, [random.choice([-1, 0, 0.5, 1]) * stretch + random.random() for _ in range(6)], i % 3, "x") for i in range(150)]
    rows += rows[10:12] + [(10, [9.0] * 6, 5, "x"), (151, [1.0, 2.0], 1, None), (155, [], 1, None)]
    rows += [(160, None, 1, "x"), (165, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), (170, [float("nan")] * 6, 1, "x"), (175, [1.0, None], 1, "x")]
    rows += [(180, [float("inf")] * 6, 2, "x")]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, pass_anchors=10)
    want = negatives_by_hand(rows)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_automaton_finds_what_separate_searches_find():
    rules = GENERAL_RULES + SERVICE_RULES
    automaton = compile_patterns([(rule.pattern, rule.any_case) for rule in rules])
    searches = [re.compile(rule.pattern.encode(), re.IGNORECASE if rule.any_case else 0) for rule in rules]
    parts = ["password", "PassWd", "secret", "token", "api_key", "api", " ", '"', "'", ":", "=", "AKIA", "AB12", "0123456789ab", "cafe", "é", "€", "/", "-", "\n"]
    random.seed(5)
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 25))).encode()
        want = sorted((k, m.start(), m.end()) for k, search in enumerate(searches) for m in search.finditer(text))
        assert sorted(matches(automaton, text)) == want


@pytest.mark.parametrize("pattern", ["a*", "ab(cd)?", "(a", "é"])
def test_automaton_refuses_patterns_it_cannot_tell_in_one_pass(pattern):
    with pytest.raises(ValueError):
        compile_patterns([(pattern, False)])


def test_secrets_of_odd_texts(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "ABCD1234" * 2
    texts = {
        1: f"naïve {key}, again {key}",
        2: "Token = 'secret=token:abcdefgh'",
        3: "password: short, password:longenough",
        4: "ghp_" + "a1B2" * 9 + " https://user:pa55word@example.org",
        5: "0123456789abcdef" * 2,
        6: None,
        7: "",
        8: "x" * 300_000 + key,
    }
    rows = [(i, text, "x") for i, text in texts.items()] + [(None, texts[5], "y"), (1, texts[1], "z")]
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()]
    assert len(found) == len(rows)
    by_id = dict(found)
    assert by_id[1] == [("access", 6, 26), ("access", 34, 54)]
    assert by_id[2] == [("assign", 0, 21)]
    assert by_id[3] == [("assign", 17, 36)]
    assert [kind for kind, _, _ in by_id[4]] == ["github", "url-password"]
    assert by_id[5] == by_id[None] == [("hex", 0, 32)]
    assert by_id[6] == by_id[7] == []
    assert by_id[8] == [("access", 300_000, 300_020)]


def tokens(ids, pieces):
    """(start, end, id) of every token."""
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(pieces(i)), i))
        at = found[-1][1]
    return found


def aligned_by_hand(texts, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    latin = {c: i for i, c in enumerate(sorted(t for t in a.get_vocab() if len(t) == 1))}
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    order = visible + [i for i in range(256) if i not in visible]
    byte = {c: order[i] for c, i in latin.items()}
    assert len(byte) == 256 and ByteLevel().decode(["Ġa"]) == " a"
    piece_a = lambda i: bytes(byte[c] for c in a.id_to_token(i))
    piece_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    result, texts_with = [], Counter()
    for text in texts:
        own_a = tokens(a.encode(" " + text, add_special_tokens=False).ids, piece_a) if text else []
        own_b = tokens(b.encode(text), piece_b) if text else []
        if not text or any(b"".join(piece(i) for *_, i in own) != (" " + text).encode() for piece, own in ((piece_a, own_a), (piece_b, own_b))):
            own_a = own_b = []
        links = [(x[2], y[2]) for x in own_a for y in own_b if x[0] < y[1] and y[0] < x[1]]
        start, groups = 0, []
        for end in sorted({x[1] for x in own_a} & {y[1] for y in own_b}):
            groups.append("|".join(",".join(str(i) for s, e, i in own if start <= s and e <= end) for own in (own_a, own_b)))
            start = end
        texts_with.update(set(links))
        result.append((len(own_a), len(own_b), len(groups), links, ";".join(groups)))
    best = Counter()
    for (x, _), n in texts_with.items():
        best[x] = max(best[x], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(texts_with[x] == best[x[0]] for x in links), sum(texts_with[x] for x in links), groups)
        for n_a, n_b, n_groups, links, groups in result
    ]


@pytest.mark.parametrize("most_shared", [1 << 19, 8])
def test_aligned_tokens_equal_a_plain_alignment(spark, most_shared):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [
        "The quick brown fox jumps over the lazy dog.", "the quick brown fox", None, "", " ", "  two  spaces ", "a ▁b", "Überraschung! 漢字かな",
        "tabs\t\tand\n\nlines <|endoftext|> <s> <0x0A>", "don't we'll", "\x00 nul", "\U0001f600\U0001f600 ok", "unbelievable" * 40, "the quick brown fox",
    ]
    rows = [(i if i != 3 else None, text, 0) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs int").repartition(3)
    aligned = align_tokens(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = rate_links(aligned, most_shared).collect()
    assert len(found) == len(texts)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
    for i, want in enumerate(aligned_by_hand(texts, folder)):
        assert found[i if i != 3 else None] == want, texts[i]
    assert found[0][0] > 0 and found[6] == found[2] == (0, 0, 0, 0, 0, 0, "")


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scan_secrets(none).count() == 0
    assert rate_links(align_tokens(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")).count() == 0


def test_secret_report_equals_separate_searches(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = {r.doc_id: r for r in documents_with_secrets(spark, root).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    total = 0
    for doc_id, text in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").distinct().collect():
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        joined = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        total += len(spans)
    assert total > 10
