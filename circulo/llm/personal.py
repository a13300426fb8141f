"""Personal data in texts: fixed rules, and a character BiLSTM with a CRF that finds other spellings."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.llm.secrets import span_list

KINDS = ("email", "ip", "card", "phone")
FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
_local = re.compile(r"[A-Za-z0-9._%+-]")
_domain = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starting only where no digit stands before finds the same and reads a long number once.
_ip = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each rule's leftmost matches; one that fails its check is passed over."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        # The part before an @ begins where its run of characters does, so long runs are read once.
        start = at
        while start > done and _local.match(text, start - 1):
            start -= 1
        if start < at and (m := _domain.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            done = m.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))
    found += [(*m.span(), "ip") for m in _ip.finditer(text) if all(len(x) < 4 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    found += [(*m.span(), "card") for m in _card.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _phone.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


# Characters fall into 48 classes: letters of either case, digits as one, common signs, and the rest.
SIGNS = " .@-+()_%:,/\n"
CLASSES = 48
_class = np.full(1 << 8, CLASSES - 1, np.int64)
_class[97:123] = _class[65:91] = np.arange(26)
_class[48:58] = 26
_class[[ord(c) for c in SIGNS]] = np.arange(27, 27 + len(SIGNS))
TAGS = len(KINDS) + 1
WINDOW, STEP, AROUND = 64, 32, 24


def classes(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _class[np.where(code < 256, code, 255)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction of the network.  Inputs are character classes, so the input weights are a table."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.w = [rng.normal(0, 0.2, (CLASSES, 4 * hidden)), rng.normal(0, hidden**-0.5, (hidden, 4 * hidden)), np.zeros(4 * hidden)]
        self.w[2][hidden:2 * hidden] = 1
        self.hidden = hidden

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        table, again, bias = self.w
        n = self.hidden
        h = c = np.zeros((len(x), n))
        out = np.empty((x.shape[1], len(x), n))
        self.steps = []
        for t in range(x.shape[1]):
            z = table[x[:, t]] + h @ again + bias
            gate, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, was = c, h
            c = gate[:, n:2 * n] * c + gate[:, :n] * new
            top = np.tanh(c)
            out[t] = h = gate[:, 2 * n:] * top
            if keep:
                self.steps.append((gate, new, before, was, top))
        return out

    def backward(self, x: np.ndarray, up: np.ndarray) -> list[np.ndarray]:
        n = self.hidden
        grads = [np.zeros_like(w) for w in self.w]
        dh = dc = np.zeros((len(x), n))
        for t in range(x.shape[1] - 1, -1, -1):
            gate, new, before, was, top = self.steps[t]
            i, f, o = gate[:, :n], gate[:, n:2 * n], gate[:, 2 * n:]
            dh = dh + up[t]
            dc = dc + dh * o * (1 - top**2)
            dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - new**2)])
            np.add.at(grads[0], x[:, t], dz)
            grads[1] += was.T @ dz
            grads[2] += dz.sum(0)
            dh, dc = dz @ self.w[1].T, dc * f
        return grads


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class PersonalModel:
    """BiLSTM scores for each character's kind, joined by the transitions of a CRF."""

    def __init__(self, texts: list[str], tags: list[np.ndarray], hidden: int = 16, epochs: int = 8, batch: int = 64, seed: int = 31):
        rng = np.random.default_rng(seed)
        self.ways = [Lstm(rng, hidden), Lstm(rng, hidden)]
        self.top = [rng.normal(0, 0.2, (2 * hidden, TAGS)), np.zeros(TAGS), np.zeros((TAGS, TAGS))]
        x, y = np.array([classes(t) for t in texts]), np.array(tags)
        weights = [*self.ways[0].w, *self.ways[1].w, *self.top]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                step += 1
                for w, g, a, b in zip(weights, self._gradients(x[rows], y[rows]), first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)

    def _scores(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray]:
        h = np.concatenate([self.ways[0].forward(x, keep), self.ways[1].forward(x[:, ::-1], keep)[::-1]], 2)
        return h, h @ self.top[0] + self.top[1]

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward sums of the CRF, and the total."""
        move = self.top[2]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(len(scores) - 2, -1, -1):
            back[t] = _logsum(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        return ahead, back, _logsum(ahead[-1], 1)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        h, scores = self._scores(x, keep=True)
        ahead, back, total = self._chances(scores)
        size = len(x)
        error = np.exp(ahead + back - total[:, None])
        error[np.arange(x.shape[1])[:, None], np.arange(size), y.T] -= 1
        error /= size
        pair = np.exp(ahead[:-1, :, :, None] + self.top[2] + (scores + back)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.add.at(pair, (y[:, :-1].ravel(), y[:, 1:].ravel()), -1)
        up = error @ self.top[0].T
        n = self.ways[0].hidden
        return [*self.ways[0].backward(x, up[:, :, :n]), *self.ways[1].backward(x[:, ::-1], up[::-1, :, n:]),
                np.einsum("tbh,tbk->hk", h, error), error.sum((0, 1)), pair / size]

    def marginals(self, x: np.ndarray) -> np.ndarray:
        """Chance of each kind for each character of equally long windows."""
        _, scores = self._scores(x)
        ahead, back, total = self._chances(scores)
        return np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)

    def decode(self, chance: np.ndarray) -> np.ndarray:
        """The likeliest path through a whole stretch, given each character's chances (Viterbi)."""
        # Marginals hold the learned transitions already; only improbable changes of kind are damped.
        score, stay = np.log(chance + 1e-9), np.where(np.eye(TAGS, dtype=bool), 0.0, -1.0)
        best, back = score[0], []
        for s in score[1:]:
            way = best[:, None] + stay
            back.append(way.argmax(0))
            best = way.max(0) + s
        path = [int(best.argmax())]
        for b in reversed(back):
            path.append(int(b[path[-1]]))
        return np.array(path[::-1])

    def spans(self, texts: list[str], least: float = 0.9) -> list[list[tuple[int, int, str]]]:
        """Spans that the model finds in each text, without those that the rules know.

        All kinds need digits or an @, so overlapping windows cover the stretches around these.
        Each character's chances are averaged over its windows, and a stretch is decoded whole.
        """
        stretches, windows = [], []
        for i, text in enumerate(texts):
            x = classes(text)
            marks = np.flatnonzero((x == 26) | (x == 29))
            for part in np.split(marks, np.flatnonzero(np.diff(marks) > 2 * AROUND) + 1) if len(marks) else ():
                low, high = max(0, int(part[0]) - AROUND), min(len(x), int(part[-1]) + AROUND + 1)
                starts = range(0, max(1, high - low - WINDOW + STEP), STEP)
                padded = np.full(starts[-1] + WINDOW, 27)
                padded[:high - low] = x[low:high]
                stretches.append((i, low, high, len(windows), starts))
                windows += [padded[s:s + WINDOW] for s in starts]
        chance = [c for at in range(0, len(windows), 512) for c in self.marginals(np.array(windows[at:at + 512]))]
        found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        for i, low, high, at, starts in stretches:
            total = np.zeros((starts[-1] + WINDOW, TAGS))
            for k, s in enumerate(starts):
                total[s:s + WINDOW] += chance[at + k]
            mean = (total / total.sum(1, keepdims=True))[:high - low]
            path = self.decode(mean)
            for run in np.split(np.arange(len(path)), np.flatnonzero(np.diff(path)) + 1):
                kind = int(path[run[0]])
                if kind and mean[run, kind].mean() >= least:
                    a, b = low + int(run[0]), low + int(run[-1]) + 1
                    part = texts[i][a:b]
                    a, b = a + len(part) - len(part.lstrip()), b - len(part) + len(part.rstrip())
                    if plausible(texts[i][a:b], KINDS[kind - 1]):
                        found[i].append((a, b, KINDS[kind - 1]))
        return found

    def find(self, text: str | Column) -> Column:
        """A struct of counts by rule, digest of the rules' spans, and all spans, for a text column."""
        @F.arrow_udf(FOUND)
        def found(texts: pa.Array) -> pa.Array:
            rows = [_row([], [])] * len(texts)
            at = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False)).tolist()
            for k in range(0, len(at), 64):
                values = [texts[i].as_py() for i in at[k:k + 64]]
                for i, value, more in zip(at[k:k + 64], values, self.spans(values)):
                    rows[i] = _row(rule_spans(value), more)
            types = [pa.int64()] * 4 + [pa.string()] * 2
            columns = zip(*rows) if rows else [[]] * 6
            return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in FOUND.split(", ")])

        return found(text)


def plausible(text: str, kind: str) -> bool:
    """A found span must have what its kind can't do without."""
    digits = len(_digits(text))
    return {"email": ("@" in text or " at " in text) and "." in text, "ip": digits >= 4, "card": 12 <= digits <= 19 and luhn(_digits(text)), "phone": 7 <= digits <= 15}[kind]


def _row(base: list, more: list) -> tuple:
    more = [m for m in more if not any(a < m[1] and m[0] < b for a, b, _ in base)]
    kinds = [k for _, _, k in base]
    return (*(kinds.count(k) for k in KINDS), hashlib.sha256(span_list(base).encode()).hexdigest(), span_list(sorted(base + more, key=lambda x: x[0])))


def samples(words: list[str], count: int, seed: int = 32) -> tuple[list[str], list[np.ndarray]]:
    """Labelled windows: made-up personal data in usual and unusual spellings, and other numbers, among words of the corpus."""
    rng = np.random.default_rng(seed)
    pick = lambda *x: x[int(rng.integers(len(x)))]
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: words[int(rng.integers(len(words)))]

    def made(kind: int) -> str:
        if kind == 1:
            return f"{word().lower()}{pick('.', '_', '')}{number(2)}{pick('@', '@', ' @ ')}{word().lower()}{pick('', number(1))}.{pick('com', 'org', 'net', 'example.com')}"
        if kind == 2:
            return pick(".", ".", ".", " . ").join(str(int(rng.integers(256))) for _ in range(4))
        if kind == 3:
            body = number(15)
            body += next(d for d in "0123456789" if luhn(body + d))
            return pick("", " ", "-", ".").join(body[i:i + 4] for i in range(0, 16, 4))
        return pick(f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}", f"00{number(2)} {number(3)} {number(6)}", f"+{number(2)} {number(3)} {number(7)}")

    def other() -> str:
        return pick(str(int(rng.integers(1900, 2100))), number(int(rng.integers(1, 7))), f"{number(1)}.{number(1)}", f"{number(2)}:{number(2)}", f"{number(2)}/{number(2)}/{number(4)}",
                    "0123456789abcdef"[int(rng.integers(16))] + number(4) + word()[:2] + number(8) + word()[:2] + number(5), f"{number(1)}.{number(1)}.{number(2)}", f"@{word()}")

    texts, tags = [], []
    for i in range(count):
        kind = i % 7
        middle = made(kind) if 1 <= kind <= 4 else other()
        before = " ".join(word() for _ in range(12)) + " "
        text = before + middle + " " + " ".join(word() for _ in range(30)) + " " * WINDOW
        tag = np.zeros(len(text), np.int64)
        tag[len(before):len(before) + len(middle)] = kind if 1 <= kind <= 4 else 0
        start = max(0, len(before) - int(rng.integers(0, WINDOW - 8)))
        texts.append(text[start:start + WINDOW])
        tags.append(tag[start:start + WINDOW])
    return texts, tags


def train(docs: DataFrame, sample: int = 2000, count: int = 1400) -> PersonalModel:
    """Learn from ``count`` labelled windows, made with at most ``sample`` words of the corpus, those with the lowest hashes."""
    word = docs.select(F.explode(F.expr(r"regexp_extract_all(text, '[\\p{L}]{2,12}', 0)")).alias("word"))
    words = (word.where(F.pmod(F.xxhash64("word"), F.lit(64)) == 0).distinct().orderBy(F.xxhash64("word"), "word").limit(sample).collect())
    return PersonalModel(*samples([r.word for r in words] + ["the", "and", "mail", "name"], count))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts by rule, base_sha256 and all spans as kind:start:end.

    Offsets count code points.  A null or empty text has no spans.
    """
    return docs.select("doc_id", train(docs).find("text").alias("found")).select("doc_id", "found.*")
