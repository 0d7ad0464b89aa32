"""Sample several different subword segmentations of each text, and decode them.

All segmentations of a text form a lattice of vocabulary pieces.  Gumbel noise
on their log probabilities turns sampling without replacement into a search for the k
highest perturbed values.  The search keeps regions of the lattice with the
exact highest value in each: it takes the best region, draws the segmentation
that has this value, and splits the rest of the region where others leave that path.
The random numbers depend on a row's key alone, so a rerun gives the same samples.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tierline.llm.common import map_batches

# Letters; \w also has raised, lowered and circled numbers.
LETTER = r"[^\W\d_²³¹¼-¾⁰-₟①-⓿]"
# Ways to cut a text into units, finest first.  A cut is exact if no piece spans it.
UNITS = (
    rf" *(?:{LETTER}+|(?:(?! |{LETTER})(?s:.))+)| +",  # spaces with the letters, or with the other characters, after them
    r" *[^ ]+| +",  # spaces with what follows up to the next space
    r"(?s:.+)",
)
CHARACTERS = 0x110000
GROUP_CHARACTERS = 1_000_000  # texts worked on together, or a single longer one
NEGLIGIBLE = 1e-9  # what two or more samples leave of a unit's chances counts as nothing below this


class Pieces:
    """The vocabulary of a SentencePiece model.

    Pieces of a unigram model have log probabilities.  A BPE model only ranks its
    merges; its pieces get Zipf's law over their ranks.  ``sharpness`` is the power
    that probabilities are raised to.  Characters without a piece are
    spelled in byte pieces.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = read.get_piece_size()
        plain = [i for i in range(size) if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i) or read.is_unused(i))]
        names = {i: read.id_to_piece(i).replace("▁", " ") for i in plain}
        scores = [read.get_score(i) for i in plain]
        ranked = all(float(s).is_integer() for s in scores)
        logs = [-math.log(k + 3) for k in range(len(plain))] if ranked else scores
        total = math.log(math.fsum(map(math.exp, logs)))
        self.rare = math.exp(sharpness * (min(logs) - total - 10))
        self.longest = max(map(len, names.values()))
        self.bytes = {int(read.id_to_piece(i)[1:-1], 16): i for i in range(size) if read.is_byte(i)}
        self.unit = next(u for u in map(re.compile, UNITS) if all(map(u.fullmatch, names.values())))
        self.names = {i: n.encode() for i, n in names.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        # A tree of all beginnings of pieces; 0 is no node.  An edge's key holds its parent and character.
        nodes = {"": 0}
        for name in names.values():
            for end in range(1, len(name) + 1):
                nodes.setdefault(name[:end], len(nodes))
        self.weight, self.id = np.zeros(len(nodes)), np.zeros(len(nodes), np.int32)
        for i, x in zip(plain, logs):
            self.weight[nodes[names[i]]] = math.exp(sharpness * (x - total))
            self.id[nodes[names[i]]] = i
        edges = sorted((nodes[n[:-1]] * 2 * CHARACTERS + ord(n[-1]), node) for n, node in nodes.items() if n)
        self.edges, self.targets = np.array(edges, np.int64).T.copy()
        self.goes_on = np.zeros(len(nodes), bool)
        self.goes_on[self.edges // (2 * CHARACTERS)] = True
        self.first = np.zeros(CHARACTERS + 1, np.int64)
        self.first[[ord(n) for n in nodes if len(n) == 1]] = [node for n, node in nodes.items() if len(n) == 1]

    def step(self, node: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The nodes one character further; 0 where no piece goes on so."""
        key = node * 2 * CHARACTERS + character
        at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
        return np.where(self.edges[at] == key, self.targets[at], 0)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Replace numbers from ``size`` on, which stand for characters without a piece, by byte pieces."""
        lone = ids[ids >= self.size]
        if not len(lone):
            return ids
        spelled = {x: [self.bytes[b] for b in chr(x - self.size).encode()] for x in np.unique(lone).tolist()}
        counts = np.ones(len(ids), np.int64)
        counts[ids >= self.size] = [len(spelled[x]) for x in lone.tolist()]
        out = np.repeat(ids, counts)
        out[out >= self.size] = list(chain.from_iterable(spelled[x] for x in lone.tolist()))
        return out

    def decode(self, ids) -> str:
        """The text that a segmentation stands for."""
        return b"".join(map(self.names.__getitem__, ids)).decode()[1:]


class Lattices:
    """All segmentations of many units of text, worked out side by side.

    A place is known by its unit and by how many characters are left there.  Places with as
    many characters left lie together, by unit, so units come longest first.  Each place has
    the pieces that fit by their length, the summed weight of all ways to the unit's
    end, and the chances of the usual way, which takes the likeliest piece each time, and of all others.
    """

    def __init__(self, pieces: Pieces, units: list[str]):
        self.reach = reach = pieces.longest
        self.sizes = sizes = np.fromiter(map(len, units), np.int64, len(units))
        counts = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right")
        self.layers = np.concatenate(([0], np.cumsum(counts)))
        places = int(self.layers[-1])
        left = np.repeat(np.arange(len(counts)), counts)
        unit = np.arange(places) - self.layers[left]
        flat = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        text = flat[np.cumsum(sizes)[unit] - np.maximum(left, 1)].astype(np.int64)
        self.weight = np.zeros((reach, places))
        self.piece = np.zeros((reach, places), np.int32)
        at = np.arange(len(units), places)
        node = pieces.first[text[at]]
        for length in range(reach):
            at, node = at[node > 0], node[node > 0]
            self.weight[length, at] = pieces.weight[node]
            self.piece[length, at] = pieces.id[node]
            more = pieces.goes_on[node] & (left[at] > length + 1)
            at, node = at[more], node[more]
            node = pieces.step(node, text[self.layers[left[at] - length - 1] + unit[at]])
        lone = np.flatnonzero(self.weight[0, len(units) :] == 0) + len(units)
        spelled = text[lone]
        self.weight[0, lone] = pieces.rare ** (1 + (spelled > 0x7F) + (spelled > 0x7FF) + (spelled > 0xFFFF))
        self.piece[0, lone] = pieces.size + spelled

        self.mass, self.usual, self.best = np.ones(places), np.ones(places), np.zeros(places, np.int64)
        self.unlike = np.zeros(places)  # summed up, as 1 - usual would lose small chances
        layers = self.layers.tolist()
        for back in range(1, len(counts)):
            here, count = slice(layers[back], layers[back + 1]), layers[back + 1] - layers[back]
            ways = self.weight[:back, here].copy()
            for length, way in enumerate(ways, 1):
                way *= self.mass[layers[back - length] : layers[back - length] + count]
            total, best, rows = ways.sum(0), ways.argmax(0), np.arange(count)
            self.mass[here], self.best[here] = total, best
            likeliest, after = ways[best, rows] / total, self.layers[back - best - 1] + rows
            self.usual[here] = likeliest * self.usual[after]
            ways[best, rows] = 0
            self.unlike[here] = ways.sum(0) / total + likeliest * self.unlike[after]
            if total.min() < 1e-150:  # only ratios of nearby masses count
                near = self.layers[max(0, back - reach) : back + 1] + np.flatnonzero(total < 1e-150)[:, None]
                self.mass[near] = np.minimum(self.mass[near] * 1e150, 1e300)
        begins = self.layers[sizes] + np.arange(len(units))
        self.chance, self.others = np.maximum(self.usual[begins], 1e-300), self.unlike[begins]
        self.log = np.log(self.chance)
        self.ids, self.starts = self._follow(np.arange(len(units)))

    def _ways(self, units, left) -> np.ndarray:
        """By length of the next piece: the summed weight of the ways on from some places."""
        after = self.layers[np.maximum(left - np.arange(1, self.reach + 1)[:, None], 0)] + units
        return self.weight[:, self.layers[left] + units] * self.mass[after]

    def _follow(self, units: np.ndarray, seeds: np.ndarray | None = None):
        """The usual ways, or with seeds other ones and their log chances; as ids of all units and where each unit's begin."""
        total, left, open_ = len(units), self.sizes[units], np.arange(len(units))
        logs, same = np.zeros(total), np.ones(total, bool)
        owners, found = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        turn = 0
        while len(open_):
            at = self.layers[left] + units
            taken = self.best[at]
            if seeds is not None:
                rows, best, turn = np.arange(len(at)), taken, turn + 1
                ways = self._ways(units, left)
                share = ways.copy()
                # While the path is the usual one, its own share is left out, so it must turn off somewhere.
                share[best[same], rows[same]] *= self.unlike[self.layers[left - best - 1] + units][same]
                sums = share.cumsum(0)
                drawn = (sums <= _uniform(seeds, turn) * sums[-1]).sum(0)
                taken = np.where(drawn < self.reach, drawn, best)
                logs[open_] += np.log(ways[taken, rows] / ways.sum(0))
                same = same & (taken == best)
            owners.append(open_)
            found.append(self.piece[taken, at])
            left = left - taken - 1
            on = left > 0
            units, left, open_, same = units[on], left[on], open_[on], same[on]
            seeds = None if seeds is None else seeds[on]
        owner = np.concatenate(owners)
        ids = np.concatenate(found)[np.argsort(owner, kind="stable")]
        starts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=total))))
        return (ids, starts) if seeds is None else (ids, starts, logs)

    def unusual(self, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each unit a segmentation other than the usual one: ids, where each begins, log chances."""
        return self._follow(units, seeds)

    def other(self, unit: int, barred: dict[tuple[int, ...], float], draw) -> tuple[np.ndarray, float]:
        """A segmentation that isn't among those barred, which come with their chances, and its log chance."""
        while True:
            ids, chance, left, alike = (), 1.0, self.sizes[unit], barred
            while left:
                at = self.layers[left] + unit
                ways = self._ways(np.array([unit]), left)[:, 0]
                fits = np.flatnonzero(ways).tolist()
                chances = (chance * ways / ways.sum()).tolist()
                open_ = []
                for length in fits:
                    begin = (*ids, int(self.piece[length, at]))
                    shut = math.fsum(x for b, x in alike.items() if b[: len(begin)] == begin)
                    open_.append(max(0.0, chances[length] - shut))
                drawn = draw() * math.fsum(open_)
                for taken, share in zip(fits, open_):
                    drawn -= share
                    if drawn < 0:
                        break
                ids += (int(self.piece[taken, at]),)
                chance = chances[taken]
                left -= taken + 1
                alike = {b: x for b, x in alike.items() if b[: len(ids)] == ids}
            if ids not in barred:
                return np.array(ids, np.int32), math.log(max(chance, 1e-300))


def _uniform(seeds: np.ndarray, turn: int) -> np.ndarray:
    """Random numbers from 0 to 1 that depend on seed and turn alone (SplitMix64)."""
    x = seeds + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


@dataclass
class Sample:
    ids: np.ndarray
    log_prob: float
    inclusion: float  # chance that this segmentation is among the samples, given the next lower value


@dataclass
class _Region:
    """Segmentations that leave a drawn path at one unit; ``values`` has the highest perturbed value for each unit."""

    path: dict[int, tuple]  # units that aren't segmented as usual: (ids, log chance)
    begin: int
    barred: dict[tuple, float]  # what unit ``begin`` can't be besides the path's own choice, with its chances
    values: np.ndarray


def _search(lattices: Lattices, units: np.ndarray, k: int, seed: int):
    """Find the samples of one text.

    Yields units that need an unusual segmentation, with seeds, and is sent the
    segmentations as (ids, log chance); so these are drawn for many texts at once.
    """
    chances, others, logs = lattices.chance[units], lattices.others[units], lattices.log[units]
    starts, stops = lattices.starts[units], lattices.starts[units + 1]
    numbers, draw = np.random.default_rng(seed), random.Random(seed).random
    samples, regions = [], []
    region, at = None, 0
    value = -math.log(-math.log(numbers.random()))
    while True:
        # Draw the segmentation with this value: free from ``at`` on, but for what is barred there.
        path: dict[int, tuple] = {}
        barred: dict[tuple, float] = {}
        free = at + 1 if region else 0
        odd = np.flatnonzero(numbers.random(len(units) - free) >= chances[free:]) + free
        if region:
            path = {i: p for i, p in region.path.items() if i < at}
            usual = tuple(lattices.ids[starts[at] : stops[at]].tolist())
            own = (tuple(region.path[at][0].tolist()), math.exp(region.path[at][1])) if at in region.path else (usual, chances[at])
            barred = {own[0]: own[1]} | (region.barred if at == region.begin else {})
            if barred.keys() == {usual}:
                odd = np.concatenate(([at], odd))
            else:
                path[at] = lattices.other(units[at], barred, draw)
        drawn = yield units[odd], numbers.integers(0, 2**64, len(odd), np.uint64)
        path.update(zip(odd.tolist(), drawn))
        taken_logs = logs.copy()
        taken_logs[list(path)] = [log for _, log in path.values()]
        samples.append((path, float(taken_logs.sum())))
        # Split what is left of the region by the first unit that differs from this path.
        changed = [i for i in path if i >= at]
        rest = others[at:].copy()
        rest[np.array(changed, np.int64) - at] = -np.expm1(taken_logs[changed])
        if barred:
            rest[0] -= math.fsum(barred.values())
            rest[0] *= rest[0] >= NEGLIGIBLE
        with np.errstate(divide="ignore"):
            mass = np.concatenate(([0.0], np.cumsum(taken_logs)))[at:-1] + np.log(rest)
            highest = mass - np.log(np.exp(np.minimum(mass - value, 700)) - np.log(numbers.random(len(mass))))
        highest[np.isneginf(mass)] = -np.inf
        regions.append(_Region(path, at, barred, highest))
        region = max(regions, key=lambda r: r.values.max())
        at = int(region.values.argmax())
        value = float(region.values[at])
        region.values[at] = -np.inf
        at += region.begin
        if len(samples) == k or value == -np.inf:
            break
    # The usual ids of all units, in which each path replaces its own.
    offsets = np.concatenate(([0], np.cumsum(stops - starts)))
    usual = lattices.ids[np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])]
    out = []
    for path, log_prob in samples:
        parts, done = [], 0
        for i in sorted(path):
            parts += usual[done : offsets[i]], path[i][0]
            done = offsets[i + 1]
        inclusion = 1.0 if value == -np.inf else -math.expm1(-math.exp(min(700, log_prob - value)))
        out.append(Sample(np.concatenate([*parts, usual[done:]]), log_prob, inclusion))
    return out


def sample_segmentations(pieces: Pieces, texts: list[str | None], k: int, seeds: list[int]) -> list[list[Sample]]:
    """For each text up to ``k`` different segmentations, by falling perturbed log probability."""
    cut = [pieces.unit.findall(" " + text) if text else [] for text in texts]
    distinct = sorted(dict.fromkeys(chain.from_iterable(cut)), key=len, reverse=True)
    numbers = {unit: i for i, unit in enumerate(distinct)}
    out = [[Sample(np.empty(0, np.int32), 0.0, 1.0)] for _ in texts]
    if not numbers:
        return out
    lattices = Lattices(pieces, distinct)
    searches = {
        i: _search(lattices, np.fromiter(map(numbers.__getitem__, units), np.int64, len(units)), k, seed)
        for i, (units, seed) in enumerate(zip(cut, seeds))
        if units
    }
    answers = dict.fromkeys(searches)
    while searches:
        asked = {}
        for i, answer in answers.items():
            try:
                asked[i] = searches[i].send(answer)
            except StopIteration as end:
                out[i] = end.value
                del searches[i]
        if asked:
            ids, starts, logs = lattices.unusual(*map(np.concatenate, zip(*asked.values())))
            starts, logs = starts.tolist(), logs.tolist()
            drawn = zip((ids[a:b] for a, b in pairwise(starts)), logs)
            answers = {i: list(islice(drawn, len(units))) for i, (units, _) in asked.items()}
    for sample in chain.from_iterable(out):
        sample.ids = pieces.spell(sample.ids)
    return out


_loaded: dict[tuple, Pieces] = {}


def _pieces(model: bytes, sharpness: float) -> Pieces:
    """One vocabulary for all tasks of a Python worker."""
    name = (xxhash.xxh3_128_digest(model), sharpness)
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Pieces(model, sharpness)
    return _loaded[name]


def _groups(texts: list[str | None]):
    """Ranges of texts that are short enough together."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= GROUP_CHARACTERS:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def sample_texts(
    docs: DataFrame,
    model: bytes,
    k: int = 2,
    sharpness: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """(key, sample, ids, log_prob, inclusion): up to ``k`` segmentations of each row's whole text.

    ``model`` is the content of a SentencePiece model file.  Samples are numbered from
    0; the higher ``sharpness``, the closer they stay to the
    likeliest one.  A text with fewer segmentations gives all it has (from the third sample on,
    all but those with less than a billionth of a unit's chances); NULL and empty texts
    have one, without ids.  Rows with equal keys and texts get equal samples.
    With ``decoded``, each sample is decoded again, in the same task so that the vocabulary
    is held once, and ``text_sha256`` is the digest of the text it stands for.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        pieces = _pieces(shared.value, sharpness)
        keys, numbers, ids, logs, inclusions, digests = [], [], [], [], [], []
        names, texts = batch[0].to_pylist(), batch[1].to_pylist()
        for begin, end in _groups(texts):
            seeds = [xxhash.xxh3_64_intdigest(str(name).encode()) for name in names[begin:end]]
            for name, samples in zip(names[begin:end], sample_segmentations(pieces, texts[begin:end], k, seeds)):
                for number, s in enumerate(samples):
                    keys.append(name)
                    numbers.append(number)
                    ids.append(s.ids)
                    logs.append(s.log_prob)
                    inclusions.append(s.inclusion)
                    if decoded:
                        digests.append(sha256(pieces.decode(s.ids.tolist()).encode()).hexdigest())
        ends = pa.array([0, *accumulate(map(len, ids))], pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        return {"key": keys, "sample": numbers, "ids": lists, "log_prob": logs, "inclusion": inclusions, "text_sha256": digests}

    schema = f"key {kind}, sample int, ids array<int>, log_prob double, inclusion double" + ", text_sha256 string" * decoded
    return map_batches(docs.select(key, text), schema, work).withColumnRenamed("key", key)


def decode_texts(samples: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that each segmentation stands for."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in samples.schema if f.name != text)
    names = [f.name for f in samples.schema if f.name != text]
    shared = samples.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        pieces = _pieces(shared.value, 1.0)
        lists = batch[names.index(ids)].to_pylist()
        return dict(zip(names, batch.columns)) | {text: [None if x is None else pieces.decode(x) for x in lists]}

    return map_batches(samples.select(*(f"`{n}`" for n in names)), f"{schema}, `{text}` string", work)
