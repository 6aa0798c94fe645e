"""Rules, models, mixing, licence scans and revisits on small made-up rows."""

import datetime as dt
import itertools
import random
import re

import pytest

from revlens.llm.license_scan import scan_licenses
from revlens.llm.line_rules import line_rules
from revlens.llm.mixing import mix_sources
from revlens.llm.quality_model import score_quality, train_quality
from revlens.llm.revisits import resolve_revisits
from revlens.llm.toxicity import score_toxicity, train_toxicity
from revlens.llm.url_filter import Rule, filter_urls

SCHEMA = "doc_id long, text string, source string, score string"


def test_line_rules_equal_brute_force_and_reject_boilerplate(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices([f"w{i}" for i in range(50)] + ["a#b", "<p>"], k=n))
    menu = "Home | About us | All our pages | Contact | Imprint | Page {}"
    rows = [text(30) + "\n" + text(9) for _ in range(20)] + [menu.format(i) + f"\nsubject {chr(97 + i)}" for i in range(25)]
    rows += ["x y z\n" * 30, None, "", "one", "a b c d e a b c d e", text(12) + "\n\n \n" + "é è"]
    found = {r.doc_id: r for r in line_rules(spark.createDataFrame([(i, t, None, "") for i, t in enumerate(rows)], SCHEMA)).collect()}
    for i, t in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert not any(found[i].kept for i in range(20, 45)) and all(found[i].kept for i in range(20) if not found[i].base_failed)


def test_pages_of_shared_lines_are_rejected_whatever_else_they_hold(spark):
    notice = "We and our partners store cookies on your device to show you what you may like"
    footer = "All texts and pictures on these pages belong to their owners and may not be copied"
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    own = [" ".join(words[i : i + 12]) for i in range(25)]
    rows = [(i, f"{notice}\n{own[i][:5]}\n{footer}", "two lines", "") for i in range(25)]
    rows += [(100 + i, notice, "one line", "") for i in range(25)] + [(None, notice, "no ids", "")] * 25
    rows += [(200 + i, f"{own[i]}\n{footer}", "few pages", "") for i in range(20)] + [(300, notice, "one id", "")] * 25
    found = line_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert len(found) == len(rows) and kept == {*range(200, 220), 300}


def test_boilerplate_lines_are_stripped_and_all_others_stay(spark):
    own = [f"first line {chr(97 + i)}\n\n  second line {chr(97 + i)} \n" for i in range(25)]
    rows = [(i, f"Menu {i}\n{t}MENU  7\n\tAll rights\n", "host", "") for i, t in enumerate(own)]
    rows += [(3, rows[3][1], "host", ""), (50, rows[0][1], "other", ""), (51, None, "host", ""), (52, "Menu 1", "host", ""), (53, "\n", None, "")]
    found = sorted((r.doc_id, r.left) for r in line_rules(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == sorted([*enumerate(own), (3, own[3]), (50, rows[0][1]), (51, ""), (52, ""), (53, "\n")])


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", None, "c"]), "") for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame([*rows, (1, None, "d", ""), (None, "", "d", "")], SCHEMA)).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "max"), size=("source_size", "max"))
    assert len(mixed) == 4002 and abs(by_source.target.sum() - mixed["size"].sum()) < 1
    assert (abs(by_source.taken - by_source.target) <= 60).all() and (by_source.target <= 3 * by_source["size"]).all()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(
    ("train", "score", "label", "mark"),
    [(train_toxicity, score_toxicity, "toxic", "stupidhead"), (train_quality, score_quality, "quality", "fine fine fine fine fine fine")],
)
def test_models_rank_held_out_texts(spark, train, score, label, mark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(300)], k=40)) for _ in range(600)]
    rows = [(i, f"{t} {mark}" if i % 3 == 0 else t, "s", "") for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "s", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)], f"doc_id long, {label} int")
    scores = {r.doc_id: r.score for r in score(documents, train(documents, labels)).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    good = sum((scores[i] >= 0.3) == (i % 3 == 0) for i in range(400, 600))
    assert good >= 190
    unlabelled = score(documents, train(documents, labels.where("doc_id < 0"))).collect()
    assert {round(r.score, 6) for r in unlabelled} == {0.5}


def test_urls_follow_longest_rule_then_trees(spark):
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "good.bad.org", "/en/")]
    urls = ["http://A.Good.BAD.org/en/x", "http://bad.org/en/", "http://notbad.org/?a#b", "http://bad.org", None, "no url", "x://h?p"]
    labelled = [(f"http://shop-{i}-win-7{i}.biz/a{i}?q=1&r=2", "block") for i in range(60)] + [(f"https://site.edu/{'abc'[i % 3]}/", "allow") for i in range(60)]
    pages = spark.createDataFrame([*enumerate(urls), (90, "http://cheap-9-win-71.biz/a?q=3&r=4"), (91, "https://lab.edu/b/")], "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, spark.createDataFrame(labelled, "url string, verdict string"), rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("a.good.bad.org", "/en/x", "good.bad.org/en/"), ("bad.org", "/en/", "bad.org/"), ("notbad.org", "/", None),
        ("bad.org", "", None), ("", "", None), ("", "", None), ("h", "", None),
    ]
    assert (found[0].verdict, found[1].verdict, found[90].verdict, found[91].verdict) == ("allow", "block", "block", "allow")


def test_url_shares_count_all_labelled_rows(spark):
    """Only their suffixes tell these URLs apart, and there are more of them than sampled URLs."""
    rng = random.Random(6)
    verdicts = [rng.choice(["allow", "block"]) for _ in range(200)]
    labelled = [(f"http://site{i:04}.x{i % 200:03}/p", verdicts[i % 200]) for i in range(1000)]
    pages = spark.createDataFrame([(i, f"http://site{5000 + i}.x{i:03}/p") for i in range(200)], "page_id long, url string")
    labelled = spark.createDataFrame(labelled + labelled[:20] * 50, "url string, verdict string")
    found = filter_urls(pages, labelled, [Rule("block", "bad.org", "/")], most_rows=40).collect()
    assert {r.page_id: r.verdict for r in found} == dict(enumerate(verdicts))


def test_licenses(spark):
    rows = [
        "Text. Released under the MIT License. CC-BY 4.0; general  public license", "the mit of license under", None, "ALL RIGHTS\nreserved all rights reserved",
        "x licensed under the apache license, version 2.0.",
    ]
    found = scan_licenses(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(rows)], SCHEMA)).collect()
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found}
    assert got == {
        0: (2, 6, 10, ["cc-by", "gpl"], ["cc-by", "gpl", "mit"]), 1: (0, None, None, [], []), 2: (0, None, None, [], []),
        3: (2, 0, 3, ["reserved"], ["reserved"]), 4: (0, None, None, [], ["apache-2.0"]),
    }


def test_notices_are_found_with_any_two_other_words_changed(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split()
    free = [k for k in range(len(notice)) if k not in (4, 5, 6)]
    rows = []
    for a, b in itertools.combinations(free, 2):
        words = [("program" if k == a else "individual") if k in (a, b) else word for k, word in enumerate(notice)]
        rows.append((len(rows), "This software is hereby obtaining a person. " + " ".join(words) + " and more"))
    rows += [(1000, " ".join(notice).replace("free", "void")), (1001, " ".join(reversed(notice)))]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == ["mit"] for i in range(len(rows) - 2)) and found[1000] == found[1001] == []


def test_licence_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    parts = ["CC", "by", "general", "public", "License", "all", "rights", "reserved", "é", "x-y", "\n"]
    texts = {i: " ".join(rng.choices(parts, k=rng.randint(0, 60))) for i in range(200)}
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        hits = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        places = [k for k, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == sorted({label for _, label in hits}) and set(r.base_labels) <= set(r.labels)


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour: dt.datetime(2020, 1, day, hour)
    rows = [
        (1, "http://www.X.org/a?b=1&a=2", at(1, 1), 200, {"ETag": '"1"', "Age": "0", "Content-Type": "text/html"}, "one"),
        (2, "https://x.org/a/?a=2&b=1#f", at(3, 5), 304, {"etag": 'W/"1"', "age": "9", "content-type": "none"}, None),
        (3, "http://x.org/a?a=2&b=1", at(3, 6), 200, {"ETag": '"2"'}, "two"),
        (4, "http://x.org/a?a=2&b=1", at(3, 6), 304, {}, None),
        (5, "http://x.org/a?a=2&b=1", at(3, 7), 304, {"ETag": '"1"'}, None),
        (6, None, None, 304, None, None), (7, "http://y.org", at(1, 1), 304, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.state, r.original_id, r.body) for i, r in found.items()} == {
        2: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", 3, None), 6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert found[2].headers == {"etag": 'W/"1"', "age": "9", "content-type": "text/html"}


def test_revisits_join_headers_that_differ_in_case(spark):
    at = dt.datetime(2020, 1, 1)
    rows = [
        (1, "http://x.org", at, 200, {"Set-Cookie": "a=1", "set-cookie": "b=2", "Vary": None, "ETag": '"1"'}, "body"),
        (2, "http://x.org", at + dt.timedelta(hours=1), 304, {"Via": "p", "VIA": "q", "via": None}, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    found = resolve_revisits(spark.createDataFrame(rows, schema)).first()
    assert (found.state, found.body) == ("resolved", "body")
    assert {name: sorted((value or "").split(", ")) for name, value in found.headers.items()} == {
        "set-cookie": ["a=1", "b=2"], "vary": [""], "etag": ['"1"'], "via": ["p", "q"],
    }


def test_urls_are_filtered_without_rules(spark):
    labelled = [(f"http://{host}.org/{i}", verdict) for i in range(30) for host, verdict in (("good", "allow"), ("ads-1234567", "block"))]
    pages = spark.createDataFrame([(1, "http://good.org/x"), (2, "http://ads-1234567.org/x"), (3, None)], "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, spark.createDataFrame(labelled, "url string, verdict string")).collect()}
    assert (found[1].verdict, found[2].verdict) == ("allow", "block") and {r.rule for r in found.values()} == {None}


def test_toxicity_learns_words_that_only_offend_together(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        harsh, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(300)}" for _ in range(25)] + ["stupid" if harsh else "kind", "foreigners" if group else "birds"]
        rows.append((i, " ".join(rng.sample(words, len(words))), int(harsh and group or not (harsh or group))))
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(rows, rows.where("doc_id % 4 > 0"))
    scores = score_toxicity(rows, model).join(rows, "doc_id").where("doc_id % 4 = 0").collect()
    toxic, clean = ([r.score for r in scores if r.toxic == side] for side in (1, 0))
    assert sum(a > b for a in toxic for b in clean) > 0.9 * len(toxic) * len(clean)
