"""Credentials in texts, found by one automaton that holds the patterns of all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.automata import Automaton, compile_patterns, matches
from revlens.llm.byte_words import blocks


class Rule(NamedTuple):
    """A kind of secret.

    ``pattern`` is what the automaton finds. ``rest`` must match right after it and belongs to
    the secret; it keeps long open ends of rare kinds out of the automaton, whose states would
    multiply with each of them. ``least`` characters must follow the part that ``lead`` matches.
    """

    kind: str
    pattern: str
    least: int = 1
    lead: str = ""
    any_case: bool = False
    rest: str = ""


#: Assignments to telling names, cloud access keys and long hexadecimal strings.
GENERAL_RULES = (
    Rule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        6, r"""[^:=]*[:=]\x20*["']?""", True,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
)

#: Keys that services issue in a form of their own, key files, and passwords in URLs.
SERVICE_RULES = (
    Rule("github", "gh[oprsu]_", rest="[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abeoprs]-", rest="[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza", rest="[A-Za-z0-9_-]{35,}"),
    Rule("stripe", "[rs]k_live_", rest="[A-Za-z0-9]{16,}"),
    Rule("jwt", "eyJ", rest=r"[A-Za-z0-9_-]{1,1024}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private-key", "-----BEGIN ", rest="([A-Z0-9]+ ){0,4}PRIVATE KEY-----"),
    Rule("url-password", "://", rest="[A-Za-z0-9._-]{1,64}:[A-Za-z0-9._!$%-]{1,256}@"),
)


def scan_secrets(documents: DataFrame, rules: Sequence[Rule] = GENERAL_RULES + SERVICE_RULES) -> DataFrame:
    """Find secrets of every rule in every document, reading each text once.

    Matches of one rule are leftmost, longest and do not overlap; those too short for the
    rule are dropped but still cover their text. Matches of different rules may overlap.

    Returns one row per input row: doc_id and spans, an array of (kind, start, end) in
    characters, ``end`` excluded, by start and then in the order of ``rules``. Null and
    empty texts have none. Ids may repeat or be null; other columns are ignored.
    """
    rules = tuple(rules)
    shared = documents.sparkSession.sparkContext.broadcast(compile_patterns([(r.pattern, r.any_case) for r in rules]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checks = [(re.compile(r.rest.encode()), re.compile(r.lead.encode())) for r in rules]
        for batch in batches:
            for block in blocks(batch.column("text")):
                data, at = block.data.tobytes(), block.offsets.tolist()
                spans = [_spans(shared.value, data[a:b], rules, checks) for a, b in zip(at, at[1:])]
                ids = batch.column("doc_id").slice(block.first, block.n_docs)
                yield pa.record_batch([ids, pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _spans(automaton: Automaton, text: bytes, rules: Sequence[Rule], checks: list[tuple[re.Pattern, re.Pattern]]) -> list[dict]:
    found, last = [], [0] * len(rules)
    for rule, start, end in matches(automaton, text):
        rest, lead = checks[rule]
        more = rest.match(text, end)
        if start < last[rule] or not more:
            continue
        last[rule] = more.end()
        if more.end() - lead.match(text, start, end).end() >= rules[rule].least:
            found.append((start, rule, more.end()))
    if not found:
        return []
    # Characters before each byte: all bytes but those that continue one.
    characters = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)).tolist()
    return [{"kind": rules[rule].kind, "start": characters[start], "end": characters[end]} for start, rule, end in sorted(found)]
