"""Find secrets in documents: fixed rules, and a small convolutional network for what they miss.

Three rules find keys with a known form (``RULES``).  In addition, every run of ``LEAST_CANDIDATE``
or more key characters with a digit in it is a candidate: a network reads its characters together
with the text around it and scores it; a long candidate is read window by window, and its highest score
counts.  The network learns from the findings of the rules, against
all other candidates, so it carries what keys and their surroundings look like over to forms that
no rule covers.  Its threshold is the highest one that still recalls ``RECALL`` of the rules'
findings among candidates it was not trained on.

The rules label the candidates of all documents and of ``EXAMPLES`` generated lines with keys of every rule's
form and with ordinary numbers, dates, versions and paths; so there is a network for every corpus, also one
without secrets.  The fit uses at most ``MAX_CANDIDATES`` distinct ones
of each label, drawn by hash; all labelled findings left out of the fit set the threshold.

Defined results: a null or empty text has no findings; positions are counted in characters, from 0,
with the end excluded; findings of different rules may overlap, those of the network overlap no
other.  An input column named ``findings`` is replaced.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlens.llm.words import LOWER, Texts, mix, text_chunks
from deliverlens.session import fresh_dir, store

# Kind, pattern, the group whose length counts and its least length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
NETWORK = "network"
KINDS = [kind for kind, *_ in RULES] + [NETWORK]
# Every match of the assign rule holds one of these, in any case.
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"key")

LEAST_CANDIDATE = 12
BEFORE, AFTER = 24, 40
# Bytes from one window of a long candidate to the next.
STEP = 16
WINDOWS_AT_ONCE = 4096
MAX_CANDIDATES = 10_000
EXAMPLES = 1000
RECALL = 0.95
REPLACEMENT = "[secret]"

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_HEX = _DIGIT | ((_BYTES >= ord("a")) & (_BYTES <= ord("f")))
_KEY = _DIGIT | ((LOWER >= ord("a")) & (LOWER <= ord("z"))) | np.isin(_BYTES, list(b"+/_.=-"))
FINDING = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType())])


@dataclass(frozen=True)
class Network:
    """One convolution over characters, the maximum of each filter before and inside the candidate,
    and a logistic output; ``threshold`` is the score from which a candidate is a finding."""

    filters: np.ndarray   # width, symbol, filter
    shift: np.ndarray     # filter
    output: np.ndarray    # 2 * filter
    bias: float
    threshold: float = 0.5

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        places = windows.shape[1] - width + 1
        total = self.shift + sum(self.filters[i][windows[:, i:i + places]] for i in range(width))
        halves = total[:, :BEFORE], total[:, BEFORE:]
        at = np.concatenate((halves[0].argmax(1), halves[1].argmax(1) + BEFORE), axis=1)
        return np.concatenate([half.max(1) for half in halves], axis=1), at

    def score(self, windows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(windows))
        for row in range(0, len(windows), 2048):
            pooled, _ = self._pooled(windows[row:row + 2048])
            scores[row:row + 2048] = np.maximum(pooled, 0) @ self.output + self.bias
        return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))


def fit_network(windows: np.ndarray, labels: np.ndarray, filters: int = 16, width: int = 5,
                steps: int = 400, batch: int = 256, seed: int = 7, hold: bool = True) -> Network | None:
    """Fit on ``windows`` of symbols with 0/1 ``labels``.  With ``hold``, a fifth is kept to set the
    threshold."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, used = np.split(order, [len(order) // 5 if hold else 0])
    parts = {"filters": random.normal(0, 0.1, (width, 129, filters)), "shift": np.zeros(filters),
             "output": random.normal(0, 0.3, 2 * filters), "bias": np.zeros(1)}
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in parts.items()}
    groups = [used[labels[used] == label] for label in (0, 1)]
    if not all(map(len, groups)) or (hold and not labels[held].any()):
        return None
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(group, batch // 2) for group in groups])
        network = Network(parts["filters"], parts["shift"], parts["output"], float(parts["bias"][0]))
        pooled, at = network._pooled(windows[rows])
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ parts["output"] + parts["bias"], -35, 35)))
                 - labels[rows]) / len(rows)
        back = error[:, None] * parts["output"] * (pooled > 0)
        column = np.tile(np.arange(filters), 2)
        slopes = {"output": active.T @ error, "bias": np.array([error.sum()]),
                  "shift": back[:, :filters].sum(0) + back[:, filters:].sum(0),
                  "filters": np.zeros_like(parts["filters"])}
        for i in range(width):
            symbol = np.take_along_axis(windows[rows], at + i, axis=1)
            np.add.at(slopes["filters"][i], (symbol, column[None, :]), back)
        for name, slope in slopes.items():  # Adam
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            parts[name] -= 0.01 * (mean / (1 - 0.9 ** step)) \
                / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    fitted = Network(parts["filters"].astype(np.float32), parts["shift"].astype(np.float32),
                     parts["output"].astype(np.float32), float(parts["bias"][0]))
    if not hold:
        return fitted
    found = np.sort(fitted.score(windows[held][labels[held] == 1]))
    threshold = float(found[int(np.floor((1 - RECALL) * len(found)))])
    return Network(fitted.filters, fitted.shift, fitted.output, fitted.bias, threshold)


def _runs(mask: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of at least ``least`` set bytes within a text."""
    inside = np.concatenate(([False], mask, [False]))
    text_start = np.zeros(len(mask) + 1, bool)
    text_start[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | text_start[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | text_start[1:])) + 1
    long_enough = end - start >= least
    return start[long_enough], end[long_enough]


def _text_of(position: np.ndarray, texts: Texts) -> np.ndarray:
    return np.searchsorted(texts.offsets, position, "right") - 1


def rule_findings(texts: Texts) -> dict[int, list[tuple[int, str, int]]]:
    """``(start, kind, end)`` by text, of the texts that have any.

    The rules run only on texts that can match: those with a word of the assign rule, the first
    letters of the access rule, or a long enough run for the hex rule.
    """
    lowered, data = LOWER[texts.data].tobytes(), texts.data.tobytes()
    places: dict[str, list[int]] = {"assign": [], "access": [], "hex": []}
    for kind, source, word in (*(("assign", lowered, word) for word in ASSIGN_WORDS),
                               ("access", data, b"AKIA")):
        at = source.find(word)
        while at >= 0:
            places[kind].append(at)
            at = source.find(word, at + 1)
    places["hex"] = _runs(_HEX[texts.data], texts.offsets, 16)[0].tolist()
    wanted = {kind: set(_text_of(np.array(at, np.int64), texts).tolist()) for kind, at in places.items()}
    findings = {}
    for row in sorted(set().union(*wanted.values())):
        text = data[texts.offsets[row]:texts.offsets[row + 1]].decode("utf-8", "replace")
        found = [(m.start(), KINDS.index(kind), kind, m.end()) for kind, rule, group, least in RULES
                 if row in wanted[kind] for m in rule.finditer(text)
                 if m.end(group) - m.start(group) >= least]
        if found:
            findings[row] = [(start, kind, end) for start, _, kind, end in sorted(found)]
    return findings


def candidates(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of every candidate: its text, the start and end of the candidate, the start and end of
    the part that the next window does not repeat (all in characters), and its symbols.  The last window
    reaches past the end of the candidate."""
    start, end = _runs(_KEY[texts.data], texts.offsets, LEAST_CANDIDATE)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[texts.data])))
    with_digit = digits[end] > digits[start]
    start, end = start[with_digit], end[with_digit]
    more = np.maximum(0, -((AFTER - STEP - (end - start)) // STEP))
    first = np.cumsum(more + 1) - more - 1
    start, end = np.repeat(start, more + 1), np.repeat(end, more + 1)
    number = np.arange(len(start)) - np.repeat(first, more + 1)
    place = start + number * STEP
    following = np.where(number == np.repeat(more, more + 1), end, place + STEP)
    text = _text_of(start, texts)
    windows = np.zeros((len(start), BEFORE + AFTER), np.uint8)
    for row in range(0, len(start), WINDOWS_AT_ONCE):
        rows = slice(row, row + WINDOWS_AT_ONCE)
        at = place[rows, None] + np.arange(-BEFORE, AFTER)
        inside = (at >= texts.offsets[text[rows]][:, None]) & (at < texts.offsets[text[rows] + 1][:, None])
        windows[rows][inside] = np.minimum(texts.data[at[inside]], 128)
    chars = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    before = chars[texts.offsets[text]]
    spans = [np.stack((chars[a] - before, chars[b] - before), axis=1) for a, b in
             ((start, end), (place, following))]
    return text, *spans, windows


def _overlaps(found: list[tuple[int, str, int]], start: int, end: int) -> bool:
    return any(a < end and start < b for a, _, b in found)


def _labelled_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of all labelled findings, and of the other candidates those that can be drawn: the
    ``MAX_CANDIDATES`` distinct ones with the lowest hashes."""
    others: dict[bytes, int] = {}

    def lowest() -> dict[bytes, int]:
        return dict(sorted(others.items(), key=lambda item: (item[1], item[0]))[:MAX_CANDIDATES])

    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            findings = rule_findings(chunk)
            text, span, part, windows = candidates(chunk)
            found = set()
            for t, (a, b), (first, end), order, window in zip(
                    text.tolist(), span.tolist(), part.tolist(), _draw_order(windows).tolist(), windows,
                    strict=True):
                own = [f for f in findings.get(t, []) if f[0] < b and a < f[2]]
                # A finding is learned from the window it starts in; others that show it teach nothing.
                if any(first <= max(f[0], a) < end for f in own):
                    found.add((window.tobytes(), order))
                elif not _overlaps(own, first, first + AFTER):
                    others[window.tobytes()] = order
            if len(others) > 4 * MAX_CANDIDATES:
                others = lowest()
            yield _labelled(found, True)
    yield _labelled(lowest().items(), False)


def _draw_order(windows: np.ndarray) -> np.ndarray:
    """A hash of each window."""
    parts = np.ascontiguousarray(windows).view(np.uint64)
    order = np.zeros(len(windows), np.uint64)
    for column in range(parts.shape[1]):
        order = mix(order * np.uint64(0x9E3779B97F4A7C15) + parts[:, column] + np.uint64(1))
    return order.view(np.int64)


def _labelled(rows: Iterable[tuple[bytes, int]], label: bool) -> pa.RecordBatch:
    rows = list(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([window for window, _ in rows], pa.binary()), pa.array([order for _, order in rows], pa.int64()),
         pa.array([label] * len(rows), pa.bool_())], ["window", "draw", "label"])


def _symbols(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), BEFORE + AFTER)


def example_lines(count: int = EXAMPLES, seed: int = 5) -> list[str]:
    """Generated lines, half of them with a random key of one of the rules' forms."""
    random = np.random.default_rng(seed)

    def draw(symbols: str, least: int, most: int) -> str:
        return "".join(random.choice(list(symbols), random.integers(least, most + 1)))

    small, digits = string.ascii_lowercase, string.digits
    some = lambda *values: str(random.choice(values))
    words = lambda: " ".join(draw(small, 2, 9) for _ in range(5))
    forms = (
        lambda: some("password", "passwd", "secret", "token", "api_key", "API_KEY", "Token")
        + some("=", ": ", " = ", '": "') + draw(string.ascii_letters + digits + "+/_-", 16, 40),
        lambda: "AKIA" + draw(string.ascii_uppercase + digits, 16, 16),
        lambda: draw(digits + "abcdef", 32, 40),
        lambda: f"{draw(digits, 4, 4)}-{draw(digits, 2, 2)}-{draw(digits, 2, 2)}-{draw(small, 3, 8)}",
        lambda: f"{draw(small, 4, 9)}-{draw(digits, 1, 2)}.{draw(digits, 1, 2)}.{draw(digits, 1, 3)}",
        lambda: f"/{draw(small, 3, 8)}/{draw(small, 3, 8)}{draw(digits, 1, 3)}/{draw(small, 3, 8)}.{draw(small, 2, 4)}",
        lambda: draw(digits, 12, 15),
    )
    keys = 3
    return [f"{words()} {forms[i % keys if i % 2 else keys + i // 2 % (len(forms) - keys)]()} {words()}"
            for i in range(count)]


def train(docs: DataFrame, text_col: str = "text") -> Network | None:
    """Fit the network on candidates of ``docs`` and of the generated lines, labelled by the rules."""
    examples = docs.sparkSession.createDataFrame([(line,) for line in example_lines()], "text string")
    rows = store(docs.select(F.col(text_col).alias("text")).union(examples)
                 .mapInArrow(_labelled_batches, "window binary, draw long, label boolean")
                 .groupBy("window", "draw").agg(F.max("label").alias("label")),
                 f"{fresh_dir(docs.sparkSession, 'secrets')}/candidates")
    found = rows.where("label")
    # A fifth of the findings is never used for the fit.
    kept_out = F.pmod(F.xxhash64("draw"), F.lit(5)) == 0
    draw = lambda table: table.orderBy("draw", "window").limit(MAX_CANDIDATES).toArrow()
    secret, other = draw(found.where(~kept_out)), draw(rows.where("not label"))
    windows = np.concatenate([_symbols(table.column("window")) for table in (secret, other)])
    network = fit_network(windows, np.repeat([1, 0], [len(secret), len(other)]), hold=False)
    if network is None:
        return None
    last = secret.column("draw")[-1].as_py() if len(secret) == MAX_CANDIDATES else None
    unused = found.where(kept_out if last is None else kept_out | (F.col("draw") > last))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(network.score(_symbols(batch.column("window"))))], ["score"])

    threshold = unused.select("window").mapInArrow(score, "score double") \
        .agg(F.percentile_approx("score", 1 - RECALL, 10_000)).first()[0]
    return None if threshold is None else replace(network, threshold=threshold)


def scan_texts(column: pa.Array, network: Network | None) -> dict[int, list[tuple[int, str, int]]]:
    """Findings by row of an Arrow column, of the rows that have any, in order."""
    results = {}
    for chunk in text_chunks(column):
        findings = rule_findings(chunk)
        if network is not None:
            text, span, _, windows = candidates(chunk)
            added: dict[int, list[tuple[int, str, int]]] = {}
            high = network.score(windows) >= network.threshold
            for row, a, b in sorted(set(zip(text[high].tolist(), *span[high].T.tolist(), strict=True))):
                if not _overlaps(findings.get(row, []), a, b):
                    added.setdefault(row, []).append((a, NETWORK, b))
            for row, more in added.items():
                findings[row] = sorted(findings.get(row, []) + more,
                                       key=lambda f: (f[0], KINDS.index(f[1])))
        results |= {chunk.first + row: found for row, found in findings.items()}
    return results


def hide(text: str, findings: list[tuple[int, str, int]]) -> str:
    """``text`` with every stretch covered by findings replaced by ``REPLACEMENT``."""
    pieces, done = [], 0
    for start, _, end in findings:
        if start >= done:
            pieces += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def scan(docs: DataFrame, network: Network | None, text_col: str = "text",
         redact: bool = False) -> DataFrame:
    """Add ``findings`` (kind, start, end; by start, then kind) to every row; with ``redact`` the
    found secrets are also replaced in the text."""
    docs = docs.drop("findings")
    sent = docs.sparkSession.sparkContext.broadcast(network)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_col)
            found = scan_texts(column, sent.value)
            rows = [[{"kind": k, "start": a, "end": b} for a, k, b in found.get(i, ())]
                    for i in range(len(batch))]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            if redact and found:
                mask = np.zeros(len(batch), bool)
                mask[list(found)] = True
                hidden = [hide(column[i].as_py(), found[i]) for i in sorted(found)]
                columns[text_col] = pc.replace_with_mask(column, pa.array(mask),
                                                         pa.array(hidden, column.type))
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(rows, kind)],
                                             [*columns, "findings"])

    schema = T.StructType([*docs.schema.fields, T.StructField("findings", T.ArrayType(FINDING))])
    return docs.mapInArrow(run, schema)


def count_kind(kind: str) -> Column:
    """Number of findings of one kind in a scanned row."""
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def as_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
