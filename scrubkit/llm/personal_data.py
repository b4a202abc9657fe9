"""Personal data in texts, found by weak supervision.

Exact patterns give the certain finds: e-mail addresses, IP addresses, card and
phone numbers.  Looser candidates are a phone number without its plus sign, an
address written with "at" and "dot", a number as long as a card's that fails the
check, and any long run of letters and digits, which may be a password or access
key.  They are judged by labelers that each look at something else: the form, a
list of known name parts, and the words around.  Expectation-maximisation estimates from all their votes how reliable
each labeler is, and a logistic classifier trained on the resulting
probabilities decides about every span.  Votes and features are yes/no values,
so the whole corpus enters the training as a small table of counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage

KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile("[0-9]")
_LOOSE = {
    "email": re.compile(r"\b[\w.+-]{1,64}(?: ?[\[(] ?at ?[\])] ?| at )[\w-]{1,63}(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[A-Za-z]{2,10})+\b", re.I),
    "phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])[0-9]{3,4}[ -][0-9]{3,4}(?![\w-])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,18}(?![0-9])"),
    "secret": re.compile(r"(?<![\w+/-])(?=[A-Za-z+/_-]{0,60}[0-9])(?=[0-9+/_-]{0,60}[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"),
}
# Beginnings and lengths of widely used access keys.
KEY_STARTS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")
KEY_LENGTHS = (20, 24, 32, 40, 64, 128)
# Parts of names of mail providers and hosts, and words that announce a contact.
PROVIDERS = re.compile(r"example|gmail|mail|outlook|yahoo|hotmail|icloud|proton", re.I)
CUES = {
    "email": re.compile(r"e-?mail|mail|contact|write|reach", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|cell|fax|contact|reach", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "secret": re.compile(r"token|secret|passw|pwd|key|credential|auth", re.I),
}
LABELERS = ("pattern", "gazetteer", "context", "shape")
AROUND = 40


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every certain find, in order of start and then of ``KINDS``.

    Matches of a kind are the leftmost ones that do not overlap; a match that
    fails its check is dropped without another try inside it.
    """
    found = [(a, "email", b) for a, b in _emails(text)]
    for m in _DOTTED.finditer(text):
        parts = [p.span() for p in re.finditer(r"[0-9]+", m[0])]
        for i in range(0, len(parts) - 3, 4):
            group = parts[i:i + 4]
            if all(len(n := m[0][a:b].lstrip("0")) <= 3 and int(n or 0) <= 255 for a, b in group):
                found.append((m.start() + group[0][0], "ip", m.start() + group[3][1]))
    for kind, pattern, least, most in (("card", _DIGITS, 14, 19), ("phone", _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def loose_spans(text: str, taken: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Possible finds that no exact pattern covers; ``taken`` are the exact ones in order of start."""
    starts = [a for a, _, _ in taken]
    reach = list(accumulate((b for _, _, b in taken), max))  # how far the spans up to each one go
    free = lambda a, b: not (i := bisect_left(starts, b)) or reach[i - 1] <= a
    kinds = _LOOSE if _DIGIT.search(text) else ("email",)
    return [(m.start(), kind, m.end()) for kind in kinds for m in _LOOSE[kind].finditer(text) if free(*m.span())]


def _random_looking(span: str) -> bool:
    """Whether letters and digits alternate as often as in a generated key."""
    return len(re.findall(r"[0-9]+", span)) * 8 >= len(span)


def votes(text: str, start: int, kind: str, end: int, exact: bool) -> int:
    """One bit per labeler that calls the span personal data."""
    span, before = text[start:end], text[max(0, start - AROUND):start]
    digits = sum(c.isdigit() for c in span)
    if kind == "secret":
        pattern, named, shape = _random_looking(span), span.startswith(KEY_STARTS) or len(span) in KEY_LENGTHS, bool(re.search(r"[:=]\s*[\"']?$", before))
    elif kind == "email":
        pattern, named, shape = exact, bool(PROVIDERS.search(span)), "dot" in span.lower() or "." in span
    else:
        start_known = ("3", "4", "5", "6") if kind == "card" else ("1", "0", "44", "49", "33", "34", "555")
        pattern, named, shape = exact, span.lstrip("+(").startswith(start_known) or "555" in span, exact or kind == "phone" and 9 <= digits <= 15
    return sum(bit << i for i, bit in enumerate((pattern, named, bool(CUES[kind].search(before)), shape)))


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of 0/1) seen ``counts`` times.

    Returns each pattern's probability of being personal data, and every
    labeler's chance of a vote when it is not and when it is.
    """
    p = np.clip(patterns.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        hit = np.array([((w := counts * q) @ patterns + [2, 1][i == 0] * 0.5) / (w.sum() + 1.5) for i, q in enumerate((1 - p, p))])
        share = np.clip((counts * p).sum() / max(counts.sum(), 1), 0.01, 0.99)
        logs = [(patterns * np.log(h) + (1 - patterns) * np.log(1 - h)).sum(axis=1) for h in np.clip(hit, 1e-3, 1 - 1e-3)]
        p = 1 / (1 + np.exp(np.clip(logs[0] + np.log(1 - share) - logs[1] - np.log(share), -30, 30)))
    return p, hit


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights (the last is the constant) of a logistic classifier for probabilistic labels."""
    x = np.column_stack([features, np.ones(len(features))])
    w, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(steps):
        w += 2.0 * (x.T @ (share * (target - 1 / (1 + np.exp(-x @ w)))) - 1e-4 * w)
    return w


def candidates(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, exact, votes) of every row; null texts have none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                body = value.as_py() or ""
                exact = exact_spans(body)
                rows.append([{"kind": k, "start": a, "end": b, "exact": sure, "votes": votes(body, a, k, b, sure)}
                             for sure, spans in ((True, exact), (False, loose_spans(body, exact))) for a, k, b in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_()), ("votes", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    key = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text).mapInArrow(scan, f"doc_id {key}, spans array<struct<kind:string,start:long,end:long,exact:boolean,votes:int>>")


def accepted_votes(found: DataFrame) -> dict[str, list[int]]:
    """Vote patterns of each kind that the trained classifier accepts, learnt from all candidate spans."""
    rows = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()  # at most 16 per kind
    if not rows:
        return {}
    patterns = np.array([[r["votes"] >> i & 1 for i in range(len(LABELERS))] for r in rows], float)
    counts = np.array([r["count"] for r in rows], float)
    target, _ = estimate_reliability(patterns, counts)
    features = np.column_stack([patterns, *[[r["kind"] == k for r in rows] for k in ALL_KINDS]]).astype(float)
    weights = train_classifier(features, target, counts)
    keep = features @ weights[:-1] + weights[-1] > 0
    return {k: [r["votes"] for r, yes in zip(rows, keep) if yes and r["kind"] == k] for k in ALL_KINDS}


def find(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``exact`` and ``spans``: the certain finds, and these together with all others that are accepted.

    Spans are sorted by start and then in the order of ``ALL_KINDS``; positions are
    code points and the end is exclusive.
    """
    found = stage(candidates(df, id_col, text), "personal-data")
    accepted = accepted_votes(found)
    learnt = lambda s: F.lit(False) if not accepted else F.coalesce(*[F.when(s["kind"] == k, s["votes"].isin(v)) for k, v in accepted.items()])
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, ALL_KINDS)), s["kind"]).alias("rank"),
                               s["end"].alias("end"), s["kind"].alias("kind"))
    spans = lambda test: F.array_sort(F.transform(F.filter("spans", test), order))
    return found.select("doc_id", spans(lambda s: s["exact"]).alias("exact"), spans(lambda s: s["exact"] | learnt(s)).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: certain finds by kind, their checksum, and all accepted spans as ``kind:start:end`` text."""
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find(documents(spark, folder))
    counts = [_count("exact", kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(line(F.col("exact")), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))
