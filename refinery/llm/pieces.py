"""SentencePiece encoding and decoding of texts of any length.

Every text gets the ids that the library gives it as a whole.  Long texts are
cut into chunks anywhere, even inside a piece.  The boundary state is the piece
that reaches up to or over the cut, and how far; for every state at its start
and at its end a chunk yields the best score between them.  These max-plus
matrices are combined in rounds of neighbours, which fixes the state at each
boundary, and then every chunk finds its own pieces independently.

A model of scored pieces looks for the highest total score.  In a model made by
merging pairs, all scores count as equal, and a piece may follow another only
if merging the two texts together gives these two pieces again: exactly one
chain of pieces satisfies that, the one that the merges give."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch

CHUNK_CHARS = 1 << 15
SPACE = "▁"
#: Appended to a model: add no leading space.
NO_ADDED_SPACE = b"\x1a\x02\x18\x00"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
MERGED = 2
#: Neighbouring matrices combined by one task.
FAN_IN = 256


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            b = data[at]
            at += 1
            value |= (b & 127) << shift
            shift += 7
            if b < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            n = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at : at + n]
            at += n


class Vocabulary:
    """Pieces of a model with what decides a segmentation."""

    def __init__(self, model: bytes):
        self.model = model
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model + NO_ADDED_SPACE)
        entries, self.merged = [], False
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                entries.append((piece[1].decode(), float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]), piece.get(3, NORMAL)))
            elif number == 2:
                self.merged = dict(_fields(value)).get(3) == MERGED
        if self.merged and any(kind == USER_DEFINED for *_, kind in entries):
            raise ValueError("a merge-made model with user-defined pieces can't be applied to parts of a text")
        normal = [s for _, s, kind in entries if kind == NORMAL]
        highest, lowest = max(normal), min(normal)
        self.unknown = 0.0 if self.merged else lowest - 10.0
        self.scores = [
            0.0 if self.merged else len(p.encode()) * highest - 0.1 if kind == USER_DEFINED else s for p, s, kind in entries
        ]
        self.pieces = [p for p, _, _ in entries]
        self.ids = {p: k for k, (p, _, kind) in enumerate(entries) if kind in (NORMAL, USER_DEFINED)}
        self.bytes = [k for k, (_, _, kind) in enumerate(entries) if kind == BYTE]
        self.reach = max(map(len, self.ids))
        #: No piece holds a space after another character, so words can be segmented apart.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.follows = lru_cache(maxsize=1 << 18)(self._follows)

    def _follows(self, a: int, b: int) -> bool:
        """Whether piece ``b`` may come right after ``a``; -1 is a character without a piece."""
        return not self.merged or a < 0 or b < 0 or self.processor.encode(self.pieces[a] + self.pieces[b]) == [a, b]

    def spell(self, char: str) -> list[int]:
        """Ids of a character of a swapped text that no piece covers."""
        return [self.bytes[b] for b in swap(char).encode("utf-8", "surrogatepass")] if self.bytes else [self.processor.unk_id()]

    def paths(self, text: str, start: int, limit: int, before: int = -1) -> tuple[np.ndarray, list[tuple[int, int] | None]]:
        """Best score to each place from ``start``, where piece ``before`` ends, with
        pieces that begin before ``limit``, and for each place the piece (start, id
        or -1) that ends there."""
        best, back = np.full(len(text) + 1, -np.inf), [None] * (len(text) + 1)
        best[start], back[start] = 0.0, (start, before)
        for i in range(start, limit):
            if back[i] is None:
                continue
            for end in range(i + 1, min(i + self.reach, len(text)) + 1):
                k = self.ids.get(text[i:end], -1)
                if k < 0 and end > i + 1:
                    continue
                score = best[i] + (self.scores[k] if k >= 0 else self.unknown)
                if score > best[end] and self.follows(back[i][1], k):
                    best[end], back[end] = score, (i, k)
        return best, back

    def segment(self, text: str, start: int, end: int, limit: int, before: int = -1) -> list[int]:
        """Ids of the best path from ``start`` to ``end``."""
        _, back = self.paths(text[:end], start, limit, before)
        out: list[list[int]] = []
        while end > start:
            at, k = back[end]
            out.append([k] if k >= 0 else self.spell(text[at:end]))
            end = at
        return [k for ids in reversed(out) for k in ids]

    def state(self, piece: int, over: int) -> int:
        """Number of the boundary state in which ``piece`` reaches ``over`` characters
        over the cut.  Which piece it is matters only to merges."""
        return (piece + 1 if self.merged else 0) * self.reach + over

    def states_at(self, text: str, at: int) -> set[int]:
        """States possible at a cut before the character ``at``."""
        if not at:
            return {0}
        found = {0} if text[at - 1] not in self.ids else set()
        for start in range(max(at - self.reach, 0), at):
            for end in range(at, min(start + self.reach, len(text)) + 1):
                if (k := self.ids.get(text[start:end], -1)) >= 0:
                    found.add(self.state(k, end - at))
        return found

    def encode_arrays(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts.  A written "▁" is spelled in bytes, not taken for a space."""
        encode = partial(self.processor.encode, num_threads=1, return_type="numpy")
        if not any(SPACE in t for t in texts):
            return encode(texts)
        mark, out = np.array(self.spell(" "), dtype=np.int32), []
        for text in texts:
            first, *rest = encode(text.split(SPACE))
            out.append(np.concatenate([first, *(part for ids in rest for part in (mark, ids))]))
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def encode_part(self, text: str, n: int, start: int, end: int) -> list[int]:
        """Ids of the pieces that begin in a chunk of ``n`` characters, between the
        states ``start`` and ``end``."""
        before, at = start // self.reach - 1, start % self.reach
        stop, cut = n + end % self.reach, self.breaks(text, n)
        if not cut:
            return self.segment(text, at, stop, n, before)
        middle = self.encode([swap(text[cut[0] : cut[1]])])[0] if cut[1] > cut[0] else []
        return self.segment(text, at, cut[0], cut[0], before) + middle + self.segment(text[cut[1] :], 0, stop - cut[1], n - cut[1])

    def breaks(self, text: str, n: int) -> tuple[int, int] | None:
        """First and last place within ``n`` characters that every path passes."""
        if not self.by_word:
            return None
        places = [i for i in _word_starts(text[:n]) if i > self.reach]
        return (places[0], places[-1]) if places else None

    def transfer(self, text: str, lead: int, n: int, last: bool) -> np.ndarray:
        """Rows (state at start, state at end, best score) of a chunk of ``n``
        characters, less a constant; impossible ways are left out.  ``text`` has
        ``lead`` characters before the chunk and runs on for as long as a piece may
        reach.  The ``last`` chunk ends in state 0."""
        states, text = self.states_at(text, lead), text[lead:]
        cut = self.breaks(text, n)

        def ends(best: np.ndarray, back: list, n: int) -> list[tuple[int, float]]:
            if last:
                return [(0, best[n])] if back[n] else []
            return [(self.state(back[i][1], i - n), best[i]) for i in range(n, min(n + self.reach, len(back))) if back[i]]

        # What lies between the first and last word start is the same for all states.
        tail = ends(*self.paths(text[cut[1] :], 0, n - cut[1]), n - cut[1]) if cut else []
        out = []
        for state in states:
            before, at = state // self.reach - 1, state % self.reach
            if cut:
                head = self.paths(text[: cut[0]], at, cut[0], before)[0][cut[0]]
                out += [(state, end, head + score) for end, score in tail if head > -np.inf]
            else:
                out += [(state, end, score) for end, score in ends(*self.paths(text, at, n, before), n)]
        return np.array(out, dtype=float).reshape(-1, 3)


def swap(text: str) -> str:
    """Spaces as the vocabulary writes them.  A written "▁" becomes a space,
    which no piece contains; swapping again restores the text."""
    return text.translate({32: SPACE, ord(SPACE): " "}) if SPACE in text else text.replace(" ", SPACE)


def _word_starts(text: str) -> Iterator[int]:
    at = text.find(SPACE)
    while at >= 0:
        if at and text[at - 1] != SPACE:
            yield at
        at = text.find(SPACE, at + 1)


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _ahead(matrices: list[np.ndarray], start: int) -> list[dict[int, tuple[float, int]]]:
    """For each boundary after ``start``: per state its best score and the state before."""
    steps = [{start: (0.0, start)}]
    for m in matrices:
        best: dict[int, tuple[float, int]] = {}
        for a, b, score in m.tolist():
            if a in steps[-1] and ((total := steps[-1][a][0] + score) > best.get(b, (-np.inf,))[0]):
                best[b] = (total, a)
        steps.append(best)
    return steps


def product(matrices: list[np.ndarray]) -> np.ndarray:
    """One matrix for neighbouring chunks taken together."""
    rows = [(a, b, score) for a in np.unique(matrices[0][:, 0]) for b, (score, _) in _ahead(matrices, a)[-1].items()]
    return np.array(rows, dtype=float).reshape(-1, 3)


def best_states(matrices: list[np.ndarray], start: int = 0, end: int = 0) -> list[int]:
    """The state at every boundary on the best way from ``start`` to ``end``."""
    way = [end]
    for step in reversed(_ahead(matrices, start)[1:]):
        way.append(int(step[way[-1]][1]))
    return way[::-1]


def _settle(matrices: DataFrame, scratch: Scratch, level: int = 0) -> DataFrame:
    """``matrices`` (row, k, matrix) as (row, k, start, end), the states around each chunk.

    Neighbours are multiplied until one group holds a text; what is settled for a
    group then settles its members."""
    read = lambda found: [np.frombuffer(m).reshape(-1, 3) for m in found.matrix]
    group = (F.col("k") / FAN_IN).cast("int")
    if matrices.where(F.col("k") >= FAN_IN).isEmpty():
        around = matrices.select("row", "k", "matrix", F.lit(0).alias("g"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))
    else:

        def combine(found: pd.DataFrame) -> pd.DataFrame:
            found = found.sort_values("k")
            return pd.DataFrame({"row": [found.row.iat[0]], "k": [found.g.iat[0]], "matrix": [product(read(found)).tobytes()]})

        grouped = matrices.withColumn("g", group)
        wider = scratch.keep(grouped.groupBy("row", "g").applyInPandas(combine, "row long, k int, matrix binary"), f"matrices-{level}")
        around = grouped.join(_settle(wider, scratch, level + 1).withColumnRenamed("k", "g"), ["row", "g"])

    def states(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("k")
        way = best_states(read(found), found.start.iat[0], found.end.iat[0])
        return pd.DataFrame({"row": found.row, "k": found.k, "start": way[:-1], "end": way[1:]})

    return around.groupBy("row", "g").applyInPandas(states, "row long, k int, start long, end long")


def encode(docs: DataFrame, model: bytes, text: str = "text", result: str = "ids", chunk: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the piece ids of each text in ``result``.  As usual for such
    models a text starts with one added space.  A NULL or empty text has no ids.
    Repeated rows stay, and a column already named ``result`` is replaced.

    Texts of more than ``chunk`` characters (no fewer than the longest piece has)
    are spread over the cluster chunk by chunk."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    reach = Vocabulary(model).reach
    if chunk < reach:
        raise ValueError(f"a chunk needs at least {reach} characters, the length of the longest piece")
    scratch = Scratch(spark, "pieces")
    kept = [c for c in docs.columns if c != result]

    @F.pandas_udf("array<int>")
    def whole(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(shared.value)
        for batch in texts:
            out: list = []
            for at in range(0, len(batch), 32):
                out += vocabulary.encode_arrays([" " + t if t else "" for t in batch[at : at + 32]])
            yield pd.Series(out, dtype=object)

    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.where(~is_long).select(*kept, whole(text).alias(result))

    long = scratch.keep(docs.where(is_long).select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("row")), "long")

    @F.pandas_udf("array<struct<k:int,lead:int,n:int,last:boolean,part:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            t = swap(" " + t)
            starts = range(0, len(t) - reach, chunk)  # a short rest belongs to the chunk before
            ends = [*starts[1:], len(t)]
            out.append([
                {"k": k, "lead": min(a, reach), "n": b - a, "last": b == len(t), "part": t[max(a - reach, 0) : b + reach]}
                for k, (a, b) in enumerate(zip(starts, ends))
            ])
        return pd.Series(out, dtype=object)

    @F.pandas_udf("binary")
    def transfer(parts: pd.Series, lead: pd.Series, n: pd.Series, last: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(shared.value)
        return pd.Series([vocabulary.transfer(*x).tobytes() for x in zip(parts, lead, n, last)], dtype=object)

    @F.pandas_udf("array<int>")
    def part_ids(parts: pd.Series, lead: pd.Series, n: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(shared.value)
        return pd.Series([np.array(vocabulary.encode_part(t[a:], *x), dtype=np.int32) for t, a, *x in zip(parts, lead, n, start, end)], dtype=object)

    parts = long.select("row", F.explode(cut(F.col(f"doc.{text}"))).alias("c")).select("row", "c.*")
    parts = scratch.keep(parts.repartition("row", "k"), "parts")
    matrices = scratch.keep(parts.select("row", "k", transfer("part", "lead", "n", "last").alias("matrix")), "matrices")
    way = _settle(matrices, scratch)
    joined = parts.join(way, ["row", "k"]).select("row", F.struct("k", part_ids("part", "lead", "n", "start", "end").alias("ids")).alias("piece"))
    whole_ids = joined.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["ids"])).alias("ids"))
    return short.unionByName(long.join(whole_ids, "row").select("doc.*", F.col("ids").alias(result)))


def decode(rows: DataFrame, model: bytes, ids: str = "ids", result: str = "text") -> DataFrame:
    """``rows`` with the text that the piece ids stand for, without the space that
    encoding added.  NULL or no ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor, none = _vocabulary(shared.value).processor, np.array([], dtype=np.int32)
        for batch in batches:
            texts = processor.decode([none if x is None else x for x in batch], num_threads=1) if len(batch) else []
            yield pd.Series([t[1:] for t in texts], dtype=object)

    return rows.withColumn(result, run(F.col(ids)))
