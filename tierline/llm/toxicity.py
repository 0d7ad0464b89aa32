"""Score toxic language clause by clause with composed weighted transducers.

Every word becomes a symbol: insult, threat, target, negation, speech verb or
other.  Small transducers rewrite those symbols in turn: "not an idiot" is a
negated insult, "he said you are an idiot" a reported one, "you idiot" one aimed
at somebody.  Their composition reads each clause once and emits what the
clause does, and a logistic model over these findings gives the document's
score.  Insults are learned from labelled documents, whole words or beginnings of
words, so they work in any language; the grammar's function words are listed.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import durable, map_batches

# Function words in English, German, French and Spanish.
NEGATIONS = "not no never without isn aren wasn don doesn nicht kein keine nie ohne pas jamais sans nunca jamás sin"
SPEECH_VERBS = "said says say wrote writes claimed called quoted sagte sagt schrieb dit disait écrit dijo dice escribió"
TARGETS = "you your yourself he she they him them du dich ihr euch tu toi vous ellos ustedes vosotros usted"
THREATS = "kill hurt shoot stab strangle töten erschießen tuer tuerai frapper matar mataré golpear"

INSULT, THREAT, TARGET, NEGATION, SPEECH, OTHER = "insult threat target negation speech other".split()
# What a clause can do, most harmful first; one weight is learned for each.
FINDINGS = ("aimed threat", "threat", "aimed insult", "insult", "negated", "reported")

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Transducer:
    """Arcs map (state, symbol) to (state, emitted symbol); without an arc a symbol passes unchanged."""

    start: object
    arcs: dict[tuple, tuple] = field(default_factory=dict)

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: "Transducer", symbols: Iterable[str]) -> "Transducer":
        """The composition: ``other`` reads what this transducer emits."""
        start = (self.start, other.start)
        arcs, todo = {}, [start]
        seen = {start}
        while todo:
            state = todo.pop()
            for symbol in symbols:
                first, emitted = self.step(state[0], symbol)
                second, emitted = other.step(state[1], emitted)
                arcs[state, symbol] = ((first, second), emitted)
                if (first, second) not in seen:
                    seen.add((first, second))
                    todo.append((first, second))
        return Transducer(start, arcs)


def _negation(reach: int = 3) -> Transducer:
    """Turns an insult or threat within ``reach`` words after a negation into a negated one."""
    arcs = {}
    for left in range(reach + 1):
        arcs[left, NEGATION] = (reach, OTHER)
        for symbol in (OTHER, TARGET, SPEECH):
            arcs[left, symbol] = (max(0, left - 1), symbol)
        if left:
            arcs[left, INSULT] = arcs[left, THREAT] = (left - 1, "negated")
    return Transducer(0, arcs)


def _speech() -> Transducer:
    """Turns insults and threats after a verb of speech into reported ones."""
    arcs = {(0, SPEECH): (1, OTHER), (1, SPEECH): (1, OTHER)}
    arcs |= {(1, symbol): (1, "reported") for symbol in (INSULT, THREAT)}
    return Transducer(0, arcs)


def _target(reach: int = 4) -> Transducer:
    """Marks insults and threats near a word for a person as aimed at somebody."""
    arcs = {}
    for left in range(reach + 1):
        arcs[left, TARGET] = (reach, OTHER)
        arcs[left, OTHER] = (max(0, left - 1), OTHER)
        if left:
            arcs[left, INSULT] = (left, "aimed insult")
            arcs[left, THREAT] = (left, "aimed threat")
    return Transducer(0, arcs)


def grammar() -> Transducer:
    """Negation, then reported speech, then targets, as one machine."""
    symbols = (INSULT, THREAT, TARGET, NEGATION, SPEECH, OTHER)
    return _negation().then(_speech(), symbols).then(_target(), symbols)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their weights, and the logistic weights of the findings."""

    insults: dict[str, float]  # a whole word ends in "$"; anything else is a beginning
    weights: tuple[float, ...] = (2.0,) * len(FINDINGS)
    bias: float = -3.0

    def reader(self) -> "ClauseReader":
        return ClauseReader(self.insults)

    def scores(self, findings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(findings @ np.array(self.weights) + self.bias, -30, 30)))


class ClauseReader:
    """Finds the clauses that hold an insult or threat and runs the grammar over each."""

    def __init__(self, insults: dict[str, float]):
        import ahocorasick

        self.insults = insults
        self.lengths = sorted({len(s) for s in insults if not s.endswith("$")}, reverse=True)
        self.machine = grammar()
        self.symbols = {}
        for symbol, listed in ((NEGATION, NEGATIONS), (SPEECH, SPEECH_VERBS), (TARGET, TARGETS), (THREAT, THREATS)):
            self.symbols |= dict.fromkeys(listed.split(), symbol)
        self.trigger = ahocorasick.Automaton()
        for stem in {s.rstrip("$") for s in insults} | set(THREATS.split()):
            self.trigger.add_word(stem, len(stem))
        self.trigger.make_automaton()

    def weight(self, word: str) -> float:
        """How insulting a word is; 0 if it isn't."""
        found = self.insults.get(word + "$", 0.0)
        for n in self.lengths:
            if n < len(word):
                found = max(found, self.insults.get(word[:n], 0.0))
        return found

    def findings(self, text: str | None) -> list[float]:
        """For each of FINDINGS, the damped sum of the weights found in the whole text."""
        text = (text or "").lower()
        sums: dict[str, float] = defaultdict(float)
        done = -1
        for end, size in self.trigger.iter(text):
            at = end - size + 1
            if at <= done or (at and text[at - 1].isalpha()):
                continue
            # The clause begins after the last one read, so a long text is searched once.
            begin = max(max(text.rfind(c, max(done, 0), at) for c in ".!?;:\n") + 1, done, 0)
            stop = CLAUSE_END.search(text, at)
            done = stop.start() if stop else len(text)
            self._read(text[begin:done], sums)
        return [math.log1p(sums[name]) for name in FINDINGS]

    def _read(self, clause: str, sums: dict[str, float]) -> None:
        state = self.machine.start
        for word in WORD.findall(clause):
            weight = self.weight(word)
            symbol = INSULT if weight else self.symbols.get(word, OTHER)
            state, emitted = self.machine.step(state, symbol)
            if emitted in FINDINGS:
                sums[emitted] += weight or 1.0


def stems(text: str | None) -> set[str]:
    """The words of a text, marked by "$", and their beginnings of 4 to 6 letters."""
    words = set(WORD.findall((text or "").lower()))
    return {w + "$" for w in words} | {w[:n] for w in words for n in (4, 5, 6) if n < len(w)}


def _stem_rows(labelled: DataFrame, text: str, label: str, wanted: dict[str, int] | None = None) -> DataFrame:
    """(row, toxic, stem) for each stem of each document, or for the wanted ones only."""

    def work(batch: pa.RecordBatch) -> dict:
        found = [stems(t) for t in batch[2].to_pylist()]
        if wanted is not None:
            found = [x & wanted.keys() for x in found]
        return {"row": batch[0], "toxic": batch[1], "stems": [list(x) for x in found]}

    rows = labelled.select(F.monotonically_increasing_id(), (F.col(label) == 1), text)
    lists = map_batches(rows, "row long, toxic boolean, stems array<string>", work)
    return lists.select("row", "toxic", F.explode("stems").alias("stem"))


def learn_insults(
    labelled: DataFrame, text: str, label: str, min_support: int = 4, limit: int = 20_000
) -> dict[str, float]:
    """Words and beginnings of words that mark toxic documents.

    The ``limit`` stems found in most toxic documents are counted over all labelled
    ones.  A stem that only recurs in documents that better ones explain is
    left out, else every rare word of a copied toxic text would count as an insult.
    """
    common = (
        _stem_rows(labelled.where(F.col(label) == 1), text, label)
        .groupBy("stem")
        .count()
        .where(F.col("count") >= min_support)
        .orderBy(F.desc("count"), "stem")
        .limit(limit)
        .collect()
    )
    rows = _stem_rows(labelled, text, label, {r["stem"]: 0 for r in common})
    marks = (
        rows.groupBy("stem")
        .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
        .where(F.col("bad") >= 20 * F.col("good"))
        .orderBy(F.desc("bad"), F.length("stem"), "stem")
        .collect()
    )
    held = _stem_rows(labelled.where(F.col(label) == 1), text, label, {r["stem"]: 0 for r in marks})
    holders = {r[0]: set(r[1]) for r in held.groupBy("stem").agg(F.collect_set("row")).collect()}
    toxic = len(set().union(*holders.values()))
    explained: set[int] = set()
    insults = {}
    for stem, bad, good in marks:
        new = holders.get(stem, set()) - explained
        if len(new) >= 2 or bad >= max(10, 0.02 * toxic):
            insults[stem] = (bad + 0.5) / (bad + good + 1)
            explained |= new
    return insults


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 400) -> tuple[tuple[float, ...], float]:
    """Logistic regression by gradient steps, with weights that never fall below 0."""
    w, b = np.zeros(x.shape[1]), -2.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y
        w = np.maximum(0, w - 2.0 * (x.T @ error / len(y) + 1e-4 * w))
        b -= 2.0 * error.mean()
    return tuple(map(float, w)), float(b)


def _findings_of(df: DataFrame, text: str, label: str, insults: dict[str, float]) -> DataFrame:
    readers: list[ClauseReader] = []

    def work(batch: pa.RecordBatch) -> dict:
        if not readers:
            readers.append(ClauseReader(insults))
        return {
            "found": [readers[0].findings(t) for t in batch[0].to_pylist()],
            "toxic": batch[1],
        }

    return map_batches(df.select(text, F.col(label).cast("int")), "found array<double>, toxic int", work)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn a model from documents labelled 1 (toxic) or 0; pass a bounded sample of them.

    Rows without a label or text are ignored, and repeated texts count once.
    Without toxic rows the model knows only the listed threats.
    """
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(text, label)
    sample = durable(usable.dropDuplicates([text]).repartition(2 * tasks))
    insults = learn_insults(sample, text, label)
    rows = _findings_of(sample, text, label, insults).collect()
    y = np.array([float(r["toxic"]) for r in rows])
    if not y.any() or y.all():
        return ToxicityModel(insults)
    weights, bias = _fit(np.array([r["found"] for r in rows]), y)
    return ToxicityModel(insults, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score) per row: the likelihood that its whole text is toxic.

    NULL and empty texts get the score of a text without findings.
    """
    kind = docs.schema[key].dataType.simpleString()
    readers: list[ClauseReader] = []

    def work(batch: pa.RecordBatch) -> dict:
        if not readers:
            readers.append(model.reader())
        found = np.array([readers[0].findings(t) for t in batch[1].to_pylist()]).reshape(-1, len(FINDINGS))
        return {key: batch[0], "score": pa.array(model.scores(found))}

    return map_batches(docs.select(key, text), f"`{key}` {kind}, score double", work)
