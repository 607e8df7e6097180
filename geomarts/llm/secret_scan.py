"""Secret scans: credentials in source code, configuration and prose.

Well-known shapes (an assigned password, an access key, a long hexadecimal
key) are found by pattern. Everything else is found by meaning: the text is
read as assignments of literals to names, names that only pass on another
name's literal take it over, and a literal is judged by how sensitive the name
is that it ends up in.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from geomarts.llm.common import join_spans, sha256, texts

# Kinds in the order in which spans with the same start are listed.
KINDS = {"assign": 0, "access": 1, "hex": 2, "named": 3}
BASE = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A name may be a flag (--name=value) or have dots and dashes in it.
_NAME = r"(?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)"
# What may stand between an operator and a literal: a string prefix, or a call that takes it.
_BEFORE = r"""[\x20\t]*+(?:(?:new[\x20\t]++)?[A-Za-z_][\w.:]*+\([\x20\t]*+(?=["'`]))?(?:[BbFfRrUu]{1,2}(?=["']))?"""
# Literals in quotes of any kind, with further parts added by +; a YAML block; or a bare word.
_VALUE = _BEFORE + r"""(?:
    \"{3}(?P<triple>(?:[^"]|"(?!""))++)\"{3}
  | '{3}(?P<triple_single>(?:[^']|'(?!''))++)'{3}
  | "(?P<double>(?:[^"\\\n]|\\.)++(?:"[\x20\t]*+\+[\x20\t]*+"(?:[^"\\\n]|\\.)*+)*+)"
  | '(?P<single>(?:[^'\\\n]|\\.)++(?:'[\x20\t]*+\+[\x20\t]*+'(?:[^'\\\n]|\\.)*+)*+)'
  | `(?P<tick>[^`]++)`
  | [|>][+-]?[\x20\t]*+\n[\x20\t]++(?P<block>[^\n]++(?:\n[\x20\t]++[^\n]++)*+)
  | (?P<bare>[^\s"'`,;(){}\[\]<>]++)
)"""
# name = "literal", name: literal, "name": "literal", names["name"] = "literal", name := other_name ...
_PAIR = re.compile(_NAME + r"""["']?\]?[\x20\t]*+(?::=|=>|[:=])""" + _VALUE, re.ASCII | re.VERBOSE)
# call("name", "literal")
_LISTED = re.compile(_NAME + r"""["'][\x20\t]*+,(?=[\x20\t]*+["'`])""" + _VALUE, re.ASCII | re.VERBOSE)
# name: type = "literal"
_TYPED = re.compile(_NAME + r"""[?!]?[\x20\t]*+:(?!=)(?P<type>[\w.\[\]|?!<>&*,'\x20\t]++)=(?![=>])""" + _VALUE, re.ASCII | re.VERBOSE)

# How much a part of a name tells about its value.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.8, "apikey": 0.8, "auth": 0.6, "private": 0.6, "signing": 0.6,
    "encryption": 0.6, "access": 0.4, "key": 0.4, "salt": 0.4, "session": 0.3,
}
# Short values that stand for a secret without being one; a long key may contain such letters by chance.
PLACEHOLDERS = re.compile(r"(?i)(?:your|example|changeme|placeholder|redacted|dummy|none|null|true|false|todo|x{4,}|\*{3,})|^[$%<{]")
THRESHOLD = 0.6


def _name_weight(name: str) -> float:
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+", name)
    return min(1.0, sum(SENSITIVE.get(p.lower(), 0.0) for p in parts))


def _randomness(literal: str) -> float:
    """0 for a plain word to 1 for random characters, from length, entropy and mix."""
    n = len(literal)
    if n < 8 or PLACEHOLDERS.search(literal[:256]):
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = any(map(str.isdigit, literal)) + any(map(str.isupper, literal)) + any(map(str.islower, literal))
    return min(1.0, entropy / 4.0) * (0.4 + 0.2 * mixed)


def _assignments(text: str) -> list[tuple[str, int, int, bool]]:
    """Name, start and end of its value, and whether the value is unquoted, in the order of the text.

    In ``a: b = value`` the value belongs to both names, as ``b`` is a type in
    some languages and a variable in others.
    """
    found, typed = [], set()
    for m in _TYPED.finditer(text) if ":" in text and "=" in text else ():
        typed.add(m.start())
        names = {m["name"], *re.findall(r"[A-Za-z_][\w.-]*$", m["type"].rstrip(), re.ASCII)}
        found += [(m.start(), name, *m.span(m.lastgroup), m.lastgroup == "bare") for name in sorted(names)]
    for m in _PAIR.finditer(text) if ":" in text or "=" in text else ():
        if m.start() not in typed:
            found.append((m.start(), m["name"], *m.span(m.lastgroup), m.lastgroup == "bare"))
    found += [(m.start(), m["name"], *m.span(m.lastgroup), False) for m in (_LISTED.finditer(text) if '",' in text or "'," in text else ())]
    return [pair[1:] for pair in sorted(found)]


def named_literals(text: str) -> list[tuple[str, int, int, float]]:
    """``named`` spans of literals that a sensitive name holds, directly or through other names.

    A name stands for its latest literal before the place of use, or for the
    first one after it if there is none before.
    """
    if not any(sign in text for sign in ("=", ":", '",', "',")):
        return []
    pairs = _assignments(text)
    places: dict[str, list[int]] = {}
    for i, (name, *_) in enumerate(pairs):
        places.setdefault(name, []).append(i)
    source: dict[int, int] = {}
    best: dict[tuple[int, int], float] = {}
    for i, (name, *_) in enumerate(pairs):
        if not (weight := _name_weight(name)):
            continue
        at, way = i, {}
        while at not in source and at not in way:
            way[at] = None
            _, start, end, bare = pairs[at]
            if bare and (defined := places.get(text[start:end])):
                before = bisect_left(defined, at)
                at = defined[max(before - 1, 0)]
        at = source.get(at, at)
        source.update(dict.fromkeys(way, at))
        _, start, end, _ = pairs[at]
        best[start, end] = max(best.get((start, end), 0.0), weight * _randomness(text[start:end]))
    return [("named", start, end, score) for (start, end), score in best.items() if score >= THRESHOLD]


def secret_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of every secret; offsets count characters, the end excluded.

    Spans of one pattern never overlap each other. A ``named`` literal inside
    a span that a pattern already found is not repeated.
    """
    spans = [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    known = list(spans)
    spans += [s for s in named_literals(text) if not any(a <= s[1] and s[2] <= b for _, a, b, _ in known)]
    return spans


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts per pattern, a digest of the pattern spans, and all spans.

    ``spans`` lists ``kind:start:end``, joined by commas, and ``n_named`` counts
    the literals found by name. A null text is an empty one. Every row gives
    one result row, repeated rows and null ids included; other columns are
    ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(t) for t in texts(batch.column("text"))]
            out = {"doc_id": batch.column("doc_id")}
            for kind in BASE:
                out[f"n_{kind}"] = pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64())
            out["base_sha256"] = pa.array([sha256(join_spans((s for s in x if s[0] in BASE), KINDS)) for x in found], pa.string())
            out["spans"] = pa.array([join_spans(x, KINDS) for x in found], pa.string())
            out["n_named"] = pa.array([sum(s[0] == "named" for s in spans) for spans in found], pa.int64())
            yield pa.record_batch(out)

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_named bigint"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
