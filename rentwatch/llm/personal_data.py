"""Personal data in texts: fixed patterns, plus what a small CRF finds beside them.

E-mail addresses, IPv4 addresses, card and phone numbers are found by
patterns first. A linear-chain conditional random field over word shapes,
trained on the labelled rows below, then reads what the patterns leave open,
such as two numbers written side by side that a pattern takes for one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import per_text

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_valid(kind: str, text: str) -> bool:
    """Whether a match of a kind's form is one: IP parts up to 255, Luhn's check sum, lengths."""
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("0*[0-9]{1,3}", part) and int(part[-3:]) <= 255 for part in parts)
    digits = _digits(text)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        if not 12 <= len(digits) <= 19:
            return False
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return True


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each valid match, leftmost and non-overlapping per kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        match = HOST.match(text, at) if start < at else None
        if match:
            spans.append((start, 0, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for kind, pattern in ((1, ADDRESS), (2, CARD), (3, PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(KINDS[kind], m[0])]
    return sorted(spans)


class Covered:
    """The stretches of a text that sorted spans cover, overlapping ones joined."""

    def __init__(self, spans: list):
        self.starts, self.ends = [], []
        for start, _, end in spans:
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def within(self, start: int, end: int) -> list[tuple[int, int]]:
        """The stretches that reach into [start, end)."""
        part = slice(bisect_right(self.ends, start), bisect_left(self.starts, end))
        return list(zip(self.starts[part], self.ends[part]))


def open_regions(text: str, covered: Covered) -> list[tuple[int, int]]:
    """Runs of words with a digit or @ that are not already covered.

    Other words are outside by definition, so the label chain splits at them.
    """
    regions, at, last = [], 0, 0
    while sign := SIGN.search(text, at):
        start = max(text.rfind(space, last, sign.start()) for space in " \n\t\r\f\v\xa0") + 1
        start, end = max(start, last), WORD.match(text, sign.start()).end()
        while (word := WORD.match(text, end + 1)) and SIGN.search(word[0]):
            end = word.end()
        at = last = end
        left = list(text[start:end])
        for s, e in covered.within(start, end):
            left[max(0, s - start) : e - start] = " " * (min(e, end) - max(s, start))
        if sum("0" <= c <= "9" for c in left) >= 9:  # no kind that the patterns can miss has fewer digits
            regions.append((start, end))
    return regions


def shapes(text: str) -> tuple[list[tuple[int, int]], list[str]]:
    """Token positions and their features: the shape of each token, of its neighbours, and gaps."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    kinds = ["^"]
    for start, end in tokens:
        first, size = text[start], end - start
        if "0" <= first <= "9":
            kinds.append(f"9{min(size, 5)}" if size < 12 else "9card" if size < 20 else "9long")
        else:
            kinds.append("a" if first.isalpha() else first)
    kinds.append("$")
    gaps = [i == 0 or start > tokens[i - 1][1] for i, (start, _) in enumerate(tokens)] + [True]
    features = [
        (f"s{b}", f"p{a}{'_' * gaps[i]}", f"n{c}{'_' * gaps[i + 1]}", f"b{a}{'_' * gaps[i]}{b}", f"t{b}{'_' * gaps[i + 1]}{c}")
        for i, (a, b, c) in enumerate(zip(kinds, kinds[1:], kinds[2:]))]
    return tokens, features


# Made-up rows to learn from: {phone ...}, {card ...} and {ip ...} mark personal data; # is any digit.
LABELLED_ROWS = [
    "{phone +# (###) ###-####} {card ################}", "{card ################} {card ################}",
    "{phone +# (###) ###-####} {ip ###.###.###.##}", "{ip ##.###.##.###} {phone +# (###) ###-####}",
    "{phone +# (###) ###-####} {phone +# (###) ###-####}", "{card ################} {phone +# (###) ###-####}",
    "{card ################} {ip ###.##.###.###} {card ################}", "{phone +# (###) ###-####}",
    "{phone +## ### ### ####} {card ################}", "{phone +## ## ########} {ip ##.#.#.###}",
    "{card #### #### #### ####} {card #### #### #### ####}", "{card ####-####-####-####} {phone +# ### ### ####}",
    "{phone (###) ###-####}", "{phone (###) ###-####} {card ################}", "{card ################},",
    "{phone +# (###) ###-####} {phone +# (###) ###-####} {card ################}", "{card ###############}",
    "{card ################} {card ################} {card ################}", "{card ################}!!",
    "####-##-## ##:##:##", "####-##-##T##:##:##.###", "#.#.#", "#.#", "##.##.####", "###,###,###.##", "##########",
    "### ### ###", "## ## ## ## ##", "#### ####", "####################", "##a#a####a##a##", "a####a###a#########a##",
    "##############################", "#-###-#####-#", "###-#-##-######-#", "#/##/####", "#################### ####",
    "#.########", "####.##.##.######", "# # # # # # # # # # # #", "##% ##% ##% ##%", "(####) ## (####) ##",
]
LABELS = ["O"] + [f"{edge}-{kind}" for kind in KINDS for edge in "BI"]


def _labelled():
    digits = np.random.default_rng(7)
    for row in LABELLED_ROWS:
        row = re.sub("#", lambda _: str(digits.integers(1, 10)), row)
        text, marks = "", []
        for part in re.split(r"(\{[^}]*\})", row):
            if part.startswith("{"):
                kind, part = part[1:-1].split(" ", 1)
                marks.append((len(text), len(text) + len(part), KINDS.index(kind)))
            text += part
        tokens, features = shapes(text)
        yield features, [next((1 + 2 * k + (s > a) for a, b, k in marks if a <= s < b), 0) for s, _ in tokens]


def _padded(rows: list, ids: dict) -> np.ndarray:
    """Feature ids of sequences, padded to the longest; 0 is 'never seen in training'."""
    out = np.zeros((len(rows), max(map(len, rows)), 5), dtype=np.int32)
    for i, row in enumerate(rows):
        out[i, : len(row)] = [[ids.get(f, 0) for f in features] for features in row]
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@lru_cache(maxsize=1)
def trained_model(steps: int = 250, rate: float = 0.1, decay: float = 1e-3):
    """(feature ids, their weights per label, transition weights), by gradient ascent on the likelihood."""
    rows, gold = zip(*_labelled())
    ids = {f: i + 1 for i, f in enumerate(sorted({f for row in rows for token in row for f in token}))}
    x, sizes, n = _padded(rows, ids), np.array([len(r) for r in rows]), len(LABELS)
    mask = np.arange(x.shape[1]) < sizes[:, None]
    y = np.zeros(mask.shape, dtype=int)
    for i, labels in enumerate(gold):
        y[i, : len(labels)] = labels
    weights, moves = np.zeros((len(ids) + 1, n)), np.zeros((n, n))
    sums = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    want_w, want_m = np.zeros_like(weights), np.zeros_like(moves)
    np.add.at(want_w, (x[mask], y[mask][:, None]), 1)
    pairs = mask[:, 1:]
    np.add.at(want_m, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    for _ in range(steps):
        scores = weights[x].sum(axis=2) * mask[..., None]
        forward, backward = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, x.shape[1]):
            step = _log_sum(forward[-1][:, :, None] + moves, 1) + scores[:, t]
            forward.append(np.where(mask[:, t, None], step, forward[-1]))
        for t in range(x.shape[1] - 1, 0, -1):
            step = _log_sum(moves + (scores[:, t] + backward[-1])[:, None, :], 2)
            backward.append(np.where(mask[:, t, None], step, backward[-1]))
        forward, backward = np.stack(forward, 1), np.stack(backward[::-1], 1)
        total = _log_sum(forward[:, -1], 1)
        share = np.exp(forward + backward - total[:, None, None]) * mask[..., None]
        got_w, got_m = np.zeros_like(weights), np.zeros_like(moves)
        np.add.at(got_w, x, share[:, :, None, :])
        both = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        got_m = (np.exp(both) * pairs[..., None, None]).sum(axis=(0, 1))
        for value, gradient, seen in ((weights, want_w - got_w - decay * weights, sums[0]), (moves, want_m - got_m - decay * moves, sums[1])):
            seen += gradient**2
            value += rate * gradient / np.sqrt(seen)
        weights[0] = 0
    return ids, weights, moves


def decode(rows: list, model) -> list[np.ndarray]:
    """Most likely labels of each sequence (Viterbi), computed for sequences of like length at once."""
    ids, weights, moves = model
    out: list = [None] * len(rows)
    order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
    while order:
        size = len(rows[order[-1]])
        part = [order.pop() for _ in range(min(len(order), max(1, 100_000 // size)))]
        scores = weights[_padded([rows[i] for i in part], ids)].sum(axis=2)
        best, came = scores[:, 0], []
        sizes = np.array([len(rows[i]) for i in part])
        stay = np.arange(len(LABELS))
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            inside = (t < sizes)[:, None]
            came.append(np.where(inside, paths.argmax(axis=1), stay))
            best = np.where(inside, paths.max(axis=1) + scores[:, t], best)
        labels = [best.argmax(axis=1)]
        for back in reversed(came):
            labels.append(back[np.arange(len(part)), labels[-1]])
        for i, row in zip(part, np.stack(labels[::-1], axis=1)):
            out[i] = row[: len(rows[i])]
    return out


def find_spans(texts: list[str], model) -> list[tuple[list, list]]:
    """For each text: the pattern spans, and all spans with those that the CRF adds between them."""
    found = [pattern_spans(text) for text in texts]
    covered = [Covered(spans) for spans in found]
    regions = [(i, a, b) for i, text in enumerate(texts) for a, b in open_regions(text, covered[i])]
    tokens = [shapes(texts[i][a:b]) for i, a, b in regions]
    more: list = [[] for _ in texts]
    for (i, offset, _), (places, _), labels in zip(regions, tokens, decode([t[1] for t in tokens], model)):
        at = 0
        while at < len(labels):
            end = at + 1
            if labels[at] % 2 == 1:
                while end < len(labels) and labels[end] == labels[at] + 1:
                    end += 1
                kind, start, stop = int(labels[at]) // 2, offset + places[at][0], offset + places[end - 1][1]
                if kind and not covered[i].within(start, stop) and is_valid(KINDS[kind], texts[i][start:stop]):
                    more[i].append((start, kind, stop))
            at = end
    return [(base, sorted(base + added)) for base, added in zip(found, more)]


def _listed(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add the personal data of each text: counts and positions.

    New columns: n_email, n_ip, n_card, n_phone (pattern matches), base_spans
    and spans (kind:start:end in code points, comma-joined, by start; spans
    also has what the CRF adds). A null or empty text has none. Columns of
    these names are replaced, all others kept.
    """
    model = trained_model()

    def setup():
        def work(texts):
            rows = find_spans(texts, model)
            columns = [[_listed(base) for base, _ in rows], [_listed(spans) for _, spans in rows]]
            counts = [[sum(s[1] == k for s in base) for base, _ in rows] for k in range(4)]
            return pa.StructArray.from_arrays(
                [*(pa.array(c, pa.int64()) for c in counts), *(pa.array(c, pa.string()) for c in columns)],
                names=[*(f"n_{kind}" for kind in KINDS), "base_spans", "spans"])
        return work

    names = [f"n_{kind}" for kind in KINDS] + ["base_spans", "spans"]
    found = per_text(setup, ", ".join(f"{n} {'bigint' if n[1] == '_' else 'string'}" for n in names))
    held = documents.withColumn("_found", found(F.col("text")))
    return held.withColumns({n: F.col(f"_found.{n}") for n in names}).drop("_found")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every e-mail address, IP address, card and phone number replaced by [KIND]."""
    model = trained_model()

    def setup():
        def masked(text, spans):
            parts, at = [], 0
            for start, kind, end in spans:
                if end > at:
                    parts += [text[at : max(start, at)], f"[{KINDS[kind].upper()}]" * (start >= at)]
                    at = end
            return "".join(parts) + text[at:]
        return lambda texts: pa.array([masked(t, s) for t, (_, s) in zip(texts, find_spans(texts, model))], pa.string())

    mask = per_text(setup, "string")
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), mask(F.col("text"))))
