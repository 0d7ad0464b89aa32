"""Score texts with a class-based bigram model (Brown classes).

All words are sorted into classes by exchange clustering: each moves to the class
that best explains the classes of the words before and after it.  The most frequent
words, and the endings of all others, are clustered first; from these classes on,
every word chooses by its own neighbours, all words at once in each round.
A text's probability is that of its classes following each other, times that of
each word within its class.  Counts and classes of all words are kept by Spark; only
those of the most frequent words, a fixed number, are sent to every task, and those of
the others are joined to the texts that use them.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import durable, map_batches
from tierline.session import ensure_checkpoint_dir

END = b""  # the end of a text, which counts as a token
ENDING = 2  # bytes that stand for a word outside the clustered vocabulary
SLICE = 1_000_000  # words of a batch that are worked on at a time
HELD = 8_000_000  # neighbours that a task adds up at a time
LAST_BYTES = f"substring(word, greatest(1, octet_length(word) - {ENDING - 1}), {ENDING})"
PLACE = ("at", "unseen", "before", "after")
STATE = "word long, class int, seen binary, near binary"  # the last two hold packed numbers


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the first column of a table; each task adds up its own words first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def ready() -> pa.RecordBatch:
            columns = [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch[0]:
                found.update(tokens(text.as_py()))
                if len(found) > 400_000:
                    yield ready()
        if found:
            yield ready()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lookup(dict):
    """Numbers of known words; any other gets the number of its ending and is noted in ``rare``."""

    def __init__(self, words: dict[bytes, int], endings: dict[bytes, int], other: int):
        super().__init__(words)
        self.endings, self.other = endings, other
        self.rare: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.rare.append(word)
        return self.endings.get(word[-ENDING:], self.other)

    def numbers(self, text: str | None) -> np.ndarray:
        return np.array(list(map(self.__getitem__, tokens(text))), np.int32)


@dataclass
class Vocabulary:
    """Known words, numbered by frequency, then endings, then one number for any other ending.

    ``symbol`` gives what each number stands for in the clustering: the end of a text
    (0), a frequent word, an ending, or the rest (the last one).
    """

    words: dict[bytes, int]
    counts: np.ndarray
    endings: dict[bytes, int]
    symbol: np.ndarray
    symbols: int

    def lookup(self) -> Lookup:
        return Lookup(self.words, self.endings, len(self.symbol) - 1)


def build_vocabulary(counts: DataFrame, known: int, clustered: int, endings: int) -> Vocabulary:
    """The most frequent words and the most frequent endings of those that are not clustered first."""
    top = counts.where(F.octet_length("word") > 0).orderBy(F.desc("n"), "word").limit(known).toArrow()
    end = counts.where(F.octet_length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    names = [END, *top["word"].to_pylist()]
    n = np.array([end, *top["n"].to_pylist()], np.int64)
    frequent = names[1 : clustered + 1]
    # Words of the clustered vocabulary form the most frequent part, so a threshold and a short list find them.
    ends = (
        counts.where(~F.col("word").isin(frequent) if frequent else F.lit(True))
        .where(F.octet_length("word") > 0)
        .groupBy(F.expr(LAST_BYTES).alias("ending"))
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "ending")
        .limit(endings)
        .collect()
    )
    first = 1 + len(frequent)
    codes = {bytes(r["ending"]): first + i for i, r in enumerate(ends)}
    rest = first + len(ends)
    symbol = [*range(first), *(codes.get(w[-ENDING:], rest) for w in names[first:]), *range(first, rest + 1)]
    return Vocabulary(
        {w: i for i, w in enumerate(names)}, n, {e: len(names) + c - first for e, c in codes.items()}, np.array(symbol), rest + 1
    )


def word_id(word: bytes) -> int:
    """A number from 2**51 for a word outside the known ones; two that share it also share a class."""
    return xxhash.xxh64_intdigest(word, 42) >> 13 | 1 << 51


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder as Parquet and read it back."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/classes-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Lists of numbers, one after another up to each of ``ends``, as binary values, which Spark copies as a whole."""
    offsets = (np.asarray(ends) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def unpack(lists: pa.Array, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all packed lists, and how many each has; NULL has none."""
    if not len(lists):
        return np.empty(0, kind), np.empty(0, np.int64)
    _, offsets, data = lists.buffers()
    ends = np.frombuffer(offsets, np.int32, len(lists) + 1, 4 * lists.offset)
    size = np.dtype(kind).itemsize
    count = int(ends[-1] - ends[0]) // size
    return np.frombuffer(data, kind, count, int(ends[0])) if count else np.empty(0, kind), np.diff(ends) // size


def number_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(numbers, rare): each text's words by number, and the ids of those that aren't known."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    state: list[Lookup] = []

    def work(batch: pa.RecordBatch) -> dict:
        if not state:
            state.append(shared.value.lookup())
        numbers, rare = [], []
        for text in batch[0]:
            state[0].rare = []
            numbers.append(state[0].numbers(text.as_py()))
            rare.append(np.array(list(map(word_id, state[0].rare)), np.int64))
        return {"numbers": _joined(numbers, np.int32), "rare": _joined(rare, np.int64)}

    return map_batches(texts, "numbers binary, rare binary", work)


def _joined(parts: list[np.ndarray], kind: type) -> pa.Array:
    return pack(np.concatenate([np.empty(0, kind), *parts]), np.cumsum([0, *map(len, parts)]))


def count_bigrams(numbered: DataFrame, symbol: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` symbols follows each other one; a text follows the end of another."""
    shared = numbered.sparkSession.sparkContext.broadcast(symbol)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in batches:
            numbers, _ = unpack(batch[0], np.int32)
            for begin in range(0, len(numbers), SLICE):
                part = shared.value[numbers[max(0, begin - 1) : begin + SLICE]]
                if not begin:
                    part = np.concatenate(([0], part))
                table += np.bincount(part[:-1] * size + part[1:], minlength=size * size)
        cell = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(table[cell])], names=["cell", "n"])

    found = numbered.select("numbers").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int, rounds: int = 6) -> np.ndarray:
    """The class of each symbol; symbol 0 (the end) keeps class 0 to itself.

    Symbols start in classes by frequency.  Each in turn moves to the class that
    raises the likelihood of the class bigrams most, until a round moves none.
    """
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(0)[1:], kind="stable") + 1
    owner = np.zeros(size, np.int64)
    owner[order] = 1 + np.arange(size - 1) % max(1, classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), owner] = 1
    after, before = bigrams @ member, bigrams.T @ member  # by symbol: classes that follow it, that precede it
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for s in order:
            old, twice = owner[s], bigrams[s, s]
            right, left = after[s].copy(), before[s].copy()
            right[old] -= twice
            left[old] -= twice
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= twice
            rows, columns = table.sum(1), table.sum(0)
            gain = (_information(table + right) - _information(table)).sum(1)
            gain += (_information(table + left[:, None]) - _information(table)).sum(0)
            own = np.diag(table)
            gain += _information(own + right + left + twice) + _information(own)
            gain -= _information(own + right) + _information(own + left)
            gain -= _information(rows + right.sum() + twice) - _information(rows)
            gain -= _information(columns + left.sum() + twice) - _information(columns)
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += twice
            if new != old:
                moved += 1
                owner[s] = new
                after[:, old] -= bigrams[:, s]
                after[:, new] += bigrams[:, s]
                before[:, old] -= bigrams[s]
                before[:, new] += bigrams[s]
        if not moved:
            break
    return owner


def _rows(words: np.ndarray, classes: np.ndarray | None, seen: pa.Array | None, near: pa.Array | None) -> pa.RecordBatch:
    none = pa.nulls(len(words), pa.binary())
    kinds = pa.nulls(len(words), pa.int32()) if classes is None else pa.array(classes, pa.int32())
    columns = [pa.array(words, pa.int64()), kinds, none if seen is None else seen, none if near is None else near]
    return pa.RecordBatch.from_arrays(columns, names=["word", "class", "seen", "near"])


def _grouped(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct words of a sorted array and the packed values of each."""
    first = np.flatnonzero(np.diff(words, prepend=-1))
    return words[first], pack(values, np.append(first, len(words)))


def _add_up(parts: Iterator[np.ndarray], slots: int) -> Iterator[pa.RecordBatch]:
    """Count cells (word * slots + slot); a word's row lists count * slots + slot."""

    def ready() -> pa.RecordBatch:
        cells = np.concatenate(held)
        held.clear()
        cells.sort()
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        n, cell = np.diff(first, append=len(cells)), cells[first]
        words, seen = _grouped(cell // slots, n * slots + cell % slots)
        return _rows(words, None, seen, None)

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > HELD:
            yield ready()
            size = 0
    if size:
        yield ready()


def rare_words(numbered: DataFrame, known: int, start: np.ndarray) -> DataFrame:
    """Rows of words that aren't known: their first class, and their neighbours as id * 2, plus 1 for one that follows."""
    shared = numbered.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, _ = unpack(batch[0], np.int32)
            at = np.flatnonzero(numbers >= known)
            if len(at):
                ids = np.concatenate(([0], numbers.astype(np.int64)))
                ids[at + 1], _ = unpack(batch[1])
                order = np.argsort(ids[at + 1], kind="stable")
                at = at[order]
                # Every text ends with its end, so a word always has a follower.
                near = np.stack((ids[at] * 2, ids[at + 2] * 2 + 1), 1).ravel()
                words, lists = _grouped(np.repeat(ids[at + 1], 2), near)
                first = np.flatnonzero(np.diff(ids[at + 1], prepend=-1))
                yield _rows(words, shared.value[numbers[at[first]]], None, lists)

    return numbered.mapInArrow(run, STATE)


def exchange_all(
    numbered: DataFrame, rare: DataFrame, owner: np.ndarray, classes: int, table: np.ndarray
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """One round over all words: the rare words' rows, the known words' classes, and how often classes follow each other.

    ``owner`` has the known words' classes so far.  Each word moves to the class that
    makes its neighbours' classes likeliest by ``table``.  The counts returned are those of
    the new classes next to the old ones.
    """
    known, slots = len(owner), 2 * classes  # a slot is the class of the next word, or that of the one before
    logs = np.log(table + 0.5)
    weights = np.concatenate((logs.T - np.log((table + 0.5).sum(1)), logs - np.log((table + 0.5).sum(0))))
    weights[:, 0] = -1e9  # only the end of a text
    shared = numbered.sparkSession.sparkContext.broadcast((owner, weights))
    cell_kind = np.int32 if known * slots < 1 << 31 else np.int64

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner = shared.value[0].astype(cell_kind)

        def cells() -> Iterator[np.ndarray]:
            for batch in batches:
                numbers, _ = unpack(batch[0], np.int32)
                for begin in range(0, len(numbers), SLICE):
                    now = numbers[begin : begin + SLICE].astype(cell_kind)
                    last = np.concatenate((numbers[begin - 1 : begin] if begin else [0], now[:-1])).astype(cell_kind)
                    both = (now < known) & (last < known)
                    now, last = now[both], last[both]
                    yield last * slots + owner[now]
                    yield now * slots + classes + owner[last]

        yield from _add_up(cells(), slots)

    def from_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells() -> Iterator[np.ndarray]:
            for batch in batches:
                near, lengths = unpack(batch[1])
                yield (near >> 1) * slots + np.repeat(batch[0].to_numpy(), lengths) + classes * (near & 1)

        yield from _add_up(cells(), slots)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, weights = shared.value
        follows = np.zeros((classes, classes))

        def decide(rows: pa.Table) -> pa.RecordBatch:
            word, _, seen, near = (c.combine_chunks() for c in rows.columns)
            word = word.to_numpy()
            first = np.flatnonzero(np.diff(word, prepend=-1))
            group = np.cumsum(np.diff(word, prepend=-1) != 0) - 1
            listed, lengths = unpack(seen)
            at = np.repeat(group, lengths) * slots + listed % slots
            counts = np.bincount(at, listed // slots, len(first) * slots)
            listed, lengths = unpack(near)
            of = np.repeat(group, lengths)
            plain = listed >> 1 < known
            at = of[plain] * slots + owner[listed[plain] >> 1] + classes * (1 - (listed[plain] & 1))
            counts += np.bincount(at, minlength=len(first) * slots)
            counts = counts.reshape(-1, slots)
            word = word[first]
            new = np.where(word == 0, 0, (counts @ weights).argmax(1))
            np.add.at(follows, new, counts[:, :classes])
            ends = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(first)))))
            return _rows(word, new, None, pack(listed, ends))

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            # The last word may go on in the next batch.
            words = rows["word"].to_numpy()
            cut = int(np.searchsorted(words, words[-1])) if len(words) else 0
            if cut:
                yield decide(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None and len(held):
            yield decide(held)
        # Word -1 holds what this task has counted.
        yield _rows(np.array([-1]), np.array([0]), None, _joined([follows.ravel().astype(np.int64)], np.int64))

    messages = rare.select("class", "near").mapInArrow(from_rare, STATE)
    rows = numbered.select("numbers").mapInArrow(from_texts, STATE).unionByName(messages).unionByName(rare)
    rows = stored(rows.repartition("word").sortWithinPartitions("word").mapInArrow(choose, STATE))
    chosen = rows.where((F.col("word") >= 0) & (F.col("word") < known)).select("word", "class").toArrow()
    moved = owner.copy()
    moved[chosen["word"].to_numpy()] = chosen["class"].to_numpy()
    follows = np.zeros(classes * classes)
    for row in rows.where("word = -1").select("near").toArrow()["near"]:
        follows += np.frombuffer(row.as_py(), np.int64)
    return rows.where(F.col("word") >= known), moved, follows.reshape(classes, classes)


def count_classes(numbered: DataFrame, rare: DataFrame, owner: np.ndarray, numbers: int, classes: int) -> np.ndarray:
    """How often each class follows each other one.

    Pairs of known words are counted in the texts, all others from the rare words'
    neighbours; only a rare word that follows another one has to be looked up.
    """
    known = len(owner)
    apart = np.concatenate((owner, np.full(numbers - known, classes)))
    table = count_bigrams(numbered, apart, classes + 1)[:classes, :classes]
    shared = numbered.sparkSession.sparkContext.broadcast(owner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, sums = shared.value, np.zeros(classes * classes, np.int64)

        def rows(*columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["word", "cell", "n"])

        for batch in batches:
            near, lengths = unpack(batch[1])
            own = np.repeat(batch[0].to_numpy(), lengths).astype(np.int64)
            follows, near = (near & 1).astype(bool), near >> 1
            plain = near < known
            a, b = own[plain], owner[near[plain]]
            sums += np.bincount(np.where(follows[plain], a * classes + b, b * classes + a), minlength=len(sums))
            ahead = follows & ~plain
            yield rows(near[ahead], own[ahead] * classes, np.ones(ahead.sum(), np.int64))
        cell = np.flatnonzero(sums)
        yield rows(-1 - cell, cell, sums[cell])  # numbers below 0 are no words and stay as they are

    pairs = rare.select("class", "near").mapInArrow(run, "word long, cell long, n long")
    cell = F.col("cell") + F.coalesce("class", F.lit(0))
    found = pairs.join(rare.select("word", "class"), "word", "left").groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    more = np.zeros(classes * classes)
    more[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table + more.reshape(classes, classes)


@dataclass
class ClassModel:
    vocabulary: Vocabulary
    owner: np.ndarray  # class of each number; for an ending that of unseen words
    follows: np.ndarray  # log10 probability of a class after another
    within: np.ndarray  # log10 probability of a number in its class
    mass: np.ndarray  # log10 of the counts in each class, each word having one more
    counts: DataFrame  # word, n, class
    total: int
    distinct: int


def train(
    texts: DataFrame,
    text: str = "text",
    known: int = 200_000,
    clustered: int = 1000,
    endings: int = 500,
    classes: int = 64,
    rounds: int = 3,
) -> ClassModel:
    """Learn a model from all rows of ``texts``.

    Every word is counted and gets a class by its own neighbours, in ``rounds`` rounds (at least one).
    They start from classes of the ``clustered`` most frequent words and of the
    ``endings`` most frequent endings of the others.  The ``known`` most frequent words go to
    every task.  A word that isn't in ``texts`` has the class of most words with its ending.
    """
    texts = texts.select(text)
    counts = durable(count_words(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = build_vocabulary(counts, known, clustered, endings)
    numbered = stored(number_texts(texts, vocabulary))
    bigrams = count_bigrams(numbered, vocabulary.symbol, vocabulary.symbols)
    start = exchange(bigrams, classes)
    member = np.zeros((len(start), classes))
    member[np.arange(len(start)), start] = 1
    table = member.T @ bigrams @ member
    size = len(vocabulary.counts)
    first = start[vocabulary.symbol]
    owner, rare = first[:size], rare_words(numbered, size, first)
    for _ in range(rounds):
        rare, owner, table = exchange_all(numbered, rare, owner, classes, table)
    table = count_classes(numbered, rare, owner, len(first), classes)

    names = numbered.sparkSession.createDataFrame(
        pa.table({"word": pa.array(vocabulary.words.keys(), pa.binary()), "known_class": pa.array(owner, pa.int32())})
    )
    # The same number as word_id gives.
    number = F.shiftrightunsigned(F.xxhash64("word"), 13).bitwiseOR(F.lit(1 << 51))
    counts = durable(
        counts.join(F.broadcast(names), "word", "left")
        .withColumn("id", F.when(F.col("known_class").isNull(), number))
        .join(rare.select(F.col("word").alias("id"), "class"), "id", "left")
        .select("word", "n", F.coalesce("known_class", "class").alias("class"))
    )
    ending = F.expr(LAST_BYTES)
    listed = ending.isin(list(vocabulary.endings)) if vocabulary.endings else F.lit(False)
    sums = (
        counts.where(F.octet_length("word") > 0)
        .groupBy(F.when(listed, ending).alias("ending"), "class")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
        .collect()
    )
    kinds = np.zeros((len(vocabulary.endings) + 1, classes))
    mass = np.zeros(classes)
    for r in sums:
        at = len(kinds) - 1 if r["ending"] is None else vocabulary.endings[bytes(r["ending"])] - size
        kinds[at, r["class"]] += r["kinds"]
        mass[r["class"]] += r["n"] + r["kinds"]
    if not kinds[-1].any():
        kinds[-1] = kinds.sum(0)
    kinds[:, 0] = -1
    unseen = kinds.argmax(1)
    mass[0] = vocabulary.counts[0] + 1
    mass += np.bincount(unseen, minlength=classes)  # one unseen word for each ending
    table = table + np.where(mass > 0, 0.5, 0.0)
    with np.errstate(divide="ignore"):
        # No word is in a class without mass.
        follows, mass = np.log10(table / table.sum(1, keepdims=True)), np.log10(mass)
    owner = np.concatenate((owner, unseen))
    own = np.zeros(len(owner))
    own[:size] = np.log10(vocabulary.counts + 1)
    return ClassModel(vocabulary, owner, follows, own - mass[owner], mass, counts, total, distinct)


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, base_score, score) per row of the documents.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of single words with add-one smoothing, ``n_known`` the tokens seen in
    training.  NULL and empty texts consist of their end.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.owner, model.follows, model.within, model.mass)
    )
    state: list = []

    def work(batch: pa.RecordBatch) -> dict:
        vocabulary, owner, follows, within, _ = shared.value
        size = len(vocabulary.counts)
        if not state:
            n = np.zeros(len(vocabulary.symbol))
            n[:size] = vocabulary.counts
            state.append((vocabulary.lookup(), np.log10(n + 1), n > 0))
        lookup, own, seen = state[0]
        out = {"row": batch[0], "key": batch[1], "n_tokens": [], "n_known": [], "base": [], "score": []}
        words, places = [], []
        for body in batch[2]:
            lookup.rare = []
            now = lookup.numbers(body.as_py())
            plain = np.concatenate(([True], now < size))
            classes = np.concatenate(([0], owner[now]))
            both = plain[:-1] & plain[1:]
            out["n_tokens"].append(len(now))
            out["n_known"].append(int(seen[now].sum()))
            out["base"].append(float(own[now].sum()))
            out["score"].append(float(follows[classes[:-1], classes[1:]][both].sum() + within[now][plain[1:]].sum()))
            # Words to look up: place, class if unseen, and the classes on either side, -1 for a word to look up too.
            at = np.flatnonzero(~plain)
            beside = np.where(plain, classes, -1)
            words += lookup.rare
            places.append(np.stack((at, classes[at], beside[at - 1], beside[at + 1]), 1))
        flat = np.concatenate([np.empty((0, 4), np.int64), *places]).astype(np.int32)
        fields = [pa.array(words, pa.binary()), *(pa.array(np.ascontiguousarray(c)) for c in flat.T)]
        ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
        return out | {"rare": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["word", *PLACE]))}

    def look_up(batch: pa.RecordBatch) -> dict:
        _, _, follows, _, mass = shared.value
        places = batch[1].flatten()
        row = np.repeat(np.arange(len(batch)), batch[1].value_lengths().to_numpy())
        at, unseen, before, after, n, found = (
            places.field(f).fill_null(-1).to_numpy(zero_copy_only=False) for f in (*PLACE, "n", "class")
        )
        order = np.lexsort((at, row))
        row, unseen, before, after, n, found = (c[order] for c in (row, unseen, before, after, n, found))
        now = np.where(found < 0, unseen, found)
        more = np.log10(np.maximum(n, 0) + 1)
        last = np.where(before < 0, np.concatenate(([0], now[:-1])), before)
        value = more - mass[now] + follows[last, now]
        value[after >= 0] += follows[now, after][after >= 0]
        sums = (np.bincount(row, x, len(batch)) for x in (more, n > 0, value))
        return {"row": batch[0]} | dict(zip(("more", "known", "value"), sums))

    rows = docs.select(F.monotonically_increasing_id(), key, text)
    place = ", ".join(f"{name}: int" for name in PLACE)
    schema = (
        f"row long, key {kind}, n_tokens long, n_known long, base double, score double, "
        f"rare array<struct<word: binary, {place}>>"
    )
    scored = durable(map_batches(rows, schema, work))
    places = (
        scored.select("row", F.inline("rare"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(F.collect_list(F.struct(*PLACE, "n", "class")).alias("places"))
    )
    found = map_batches(places, "row long, more double, known double, value double", look_up)
    more = F.coalesce("more", F.lit(0.0))
    each = float(np.log10(model.total + model.distinct + 1))
    return scored.join(found, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0)).cast("long")).alias("n_known"),
        (F.col("base") + more - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("value", F.lit(0.0))).alias("score"),
    )
