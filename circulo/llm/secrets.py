"""Secrets in texts: fixed rules, and character Markov models that tell random strings from identifiers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules by kind, the group whose length counts, and its least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: Parts of names that any code and address may have, whatever the corpus is about.
COMMON_PARTS = """example com org net name value index mail www http some ordinary function user file data list get set
    test config default service client server request response message string number table column path time date type"""
RUN = 16
_token = re.compile(r"[A-Za-z0-9+/_=.-]{%d,}" % RUN)
#: Every rule and every token needs one of these; texts without them are not searched further.
_HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=.-]{%d}" % RUN
_hex = re.compile(r"[0-9a-f]{24,}")

SIGNS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=.-"
_code = np.zeros(128, np.int64)
_code[[ord(c) for c in SIGNS]] = np.arange(1, len(SIGNS) + 1)
FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each rule's matches, leftmost first; a match that is too short is skipped."""
    found = []
    for kind, (pattern, group, least) in RULES.items():
        # Runs of hex digits are maximal either way, and the bounded form passes ordinary words quickly.
        for m in (_hex if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), m.end(), kind))
    order = list(RULES)
    return sorted(found, key=lambda x: (x[0], order.index(x[2])))


class CharacterChain:
    """A Markov chain over characters: log-probability of each given the two before it."""

    def __init__(self, samples: Iterable[str]):
        n = len(SIGNS) + 1
        pairs, triples = np.full((n, n), 0.5), np.zeros((n, n, n))
        for text in samples:
            c = self.codes(text)
            np.add.at(pairs, (c[1:-1], c[2:]), 1)
            np.add.at(triples, (c[:-2], c[1:-1], c[2:]), 1)
        pairs /= pairs.sum(1, keepdims=True)
        # A pair of signs seldom seen falls back on the last sign alone.
        self.log = np.log((triples + 20 * pairs) / (triples.sum(2, keepdims=True) + 20))

    @staticmethod
    def codes(text: str) -> np.ndarray:
        return np.concatenate([[0, 0], _code[np.frombuffer(text.encode("ascii", "replace"), np.uint8) & 127]])

    def score(self, text: str) -> float:
        c = self.codes(text)
        return float(self.log[c[:-2], c[1:-1], c[2:]].sum())


class SecretModel:
    """Log-likelihood ratio of random strings against ordinary identifiers."""

    def __init__(self, random: list[str], ordinary: list[str], margin: float = 8.0):
        self.random, self.ordinary = CharacterChain(random), CharacterChain(ordinary)
        #: No ordinary sample reaches this ratio.
        self.least = max([self.ratio(x) for x in ordinary] + [0.0]) + margin

    def ratio(self, text: str) -> float:
        return self.random.score(text) - self.ordinary.score(text)

    def spans(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """Spans of the rules, and spans of kind ``random`` outside them."""
        base = rule_spans(text)
        more = []
        for m in _token.finditer(text):
            word = m[0].strip("=.-_/+")
            start = m.start() + m[0].find(word)
            end = start + len(word)
            if len(word) >= RUN and not any(a < end and start < b for a, b, _ in base) and self.ratio(word) >= self.least:
                more.append((start, end, "random"))
        return base, more

    def find(self, text: str | Column) -> Column:
        """A struct of counts, digest of the rules' spans, and all spans, for a text column."""
        @F.arrow_udf(FOUND)
        def found(texts: pa.Array) -> pa.Array:
            rows = [_row([], [])] * len(texts)
            for i, value in hinted(texts):
                rows[i] = _row(*self.spans(value))
            return pa.StructArray.from_arrays([pa.array(x) for x in zip(*rows)], _row_names) if rows else _no_rows

        return found(text)

    def redact(self, text: str | Column) -> Column:
        """The text with every secret replaced by its kind in brackets; a null stays null."""
        @F.arrow_udf("string")
        def redacted(texts: pa.Array) -> pa.Array:
            changed = {}
            for i, value in hinted(texts):
                base, more = self.spans(value)
                if base or more:
                    parts, at = [], 0
                    for start, end, kind in sorted(base + more):
                        if start >= at:
                            parts += [value[at:start], f"[{kind}]"]
                        at = max(at, end)
                    changed[i] = "".join([*parts, value[at:]])
            if not changed:
                return texts
            mask = np.zeros(len(texts), bool)
            mask[list(changed)] = True
            return pc.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))

        return redacted(text)


_row_names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
_no_rows = pa.StructArray.from_arrays([pa.array([], t) for t in (*[pa.int64()] * 3, *[pa.string()] * 2)], _row_names)


def hinted(texts: pa.Array) -> Iterable[tuple[int, str]]:
    """Index and value of the texts that can hold a secret."""
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _HINT), False).to_numpy(zero_copy_only=False)).tolist():
        yield i, texts[i].as_py()


def span_list(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _row(base: list, more: list) -> tuple:
    kinds = [k for _, _, k in base]
    every = sorted(base + more, key=lambda x: x[0]) if more else base
    return *(kinds.count(k) for k in RULES), hashlib.sha256(span_list(base).encode()).hexdigest(), span_list(every)


def random_strings(count: int, seed: int = 7) -> list[str]:
    """Labelled samples of random strings in the alphabets in which keys are usually written."""
    rng = np.random.default_rng(seed)
    alphabets = [SIGNS[:62], SIGNS[:64], "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", SIGNS[:26] + SIGNS[52:62]]
    return ["".join(rng.choice(list(alphabets[i % len(alphabets)]), int(rng.integers(RUN, 48)))) for i in range(count)]


def identifiers(words: list[str], count: int, seed: int = 8) -> list[str]:
    """Labelled samples of ordinary long names: words joined as in code, paths and addresses, and long numbers."""
    rng = np.random.default_rng(seed)
    styles = [str.lower, str.upper, str.capitalize]
    made = [style(w) for w in words for style in styles]
    made += ["".join(map(str, rng.integers(0, 10, int(rng.integers(10, 30))))) for _ in range(count // 10)]
    for _ in range(count if words else 0):
        style = styles[int(rng.integers(3))]
        parts = [style(words[i]) for i in rng.integers(0, len(words), int(rng.integers(1, 6)))]
        if rng.random() < 0.5:
            parts[int(rng.integers(len(parts)))] += str(int(rng.integers(1, 3000)))
        made.append(("", "_", "-", ".", "/")[int(rng.integers(5))].join(parts))
    return made


def train(docs: DataFrame, sample: int = 20_000) -> SecretModel:
    """Learn ordinary identifiers from at most ``sample`` words of the corpus, and random strings from made ones.

    The words are those with the lowest hashes, so reruns agree.
    """
    word = docs.select(F.explode(F.expr(r"regexp_extract_all(text, '[A-Za-z]{3,}', 0)")).alias("word"))
    words = (word.where(F.pmod(F.xxhash64("word"), F.lit(64)) == 0).distinct()
             .orderBy(F.xxhash64("word"), "word").limit(sample).collect())
    names = [r.word for r in words] + COMMON_PARTS.split()
    return SecretModel(random_strings(4000), identifiers(names, 8000))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts by rule, base_sha256 and all spans as kind:start:end.

    Offsets count code points.  A null or empty text has no spans.
    """
    found = docs.select("doc_id", train(docs).find("text").alias("found"))
    return found.select("doc_id", "found.*")
