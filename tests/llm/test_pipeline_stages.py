"""Stages of the corpus pipeline on small made-up tables with odd rows."""

import corpus_pipeline


def test_mixing_replaces_a_column_of_its_own_name(spark):
    rows = [(i, f"text number {i} " * (i % 7), ("a", "b", None)[i % 3], "x") for i in range(60)] + [(100, None, "a", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, MIX_COPY string")
    mixed = corpus_pipeline.mix(spark, documents, "")
    assert mixed.columns == ["doc_id", "text", "source", "mix_copy"]
    found = [tuple(r) for r in mixed.select("doc_id", "mix_copy").collect()]
    assert found and len(set(found)) == len(found) and {copy for _, copy in found} <= {1, 2, 3}


def test_one_of_each_group_stays_and_others_are_untouched(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(3, text, "x"), (5, text + " more", "y"), (5, text + " more", "y"), (7, "quite another text", None), (8, None, "z"), (9, "", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = corpus_pipeline.keep_one_of_each(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9]


def test_cuts_fall_between_characters_and_leave_all_others(spark):
    passage = "".join(chr(0x4E00 + (i * i * 7) % 900) for i in range(60))
    # The bytes before and after the passage agree in part of a character only.
    texts = {1: f"first \u4e01{passage}\u4e41 end", 2: f"\ufffd second \u4e41{passage}\u4e01 \ufffd end", 4: f"{passage}\n", 5: None, 6: "short \ufffd"}
    rows = [(i, t, len(t or ""), "x") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, left string")
    found = corpus_pipeline.cut_repeats(spark, documents, "")
    assert found.columns == documents.columns
    kept = {r.doc_id: (r.text, r.n_chars) for r in found.collect()}
    assert kept == {1: (texts[1], len(texts[1])), 2: ("\ufffd second  \ufffd end", 15), 4: ("\n", 1), 5: (None, 0), 6: ("short \ufffd", 7)}
