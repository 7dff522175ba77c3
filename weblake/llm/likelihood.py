"""Likelihood of texts under a unigram model over subword pieces.

Every way to cut a word into vocabulary pieces counts: the probability of a
word is the sum over all its segmentations, computed by a forward recursion in
log space. Piece probabilities start from the vocabulary's own scores and are
re-estimated on the training texts (expected counts over all segmentations).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.blocks import unpack
from weblake.llm.text import SPACED, RangeHash, Words, buffers, numbered, quoted
from weblake.llm.vocabulary import ask_words, counted_words, finish_words, word_blocks

ROUNDS = 2  # re-estimations of the piece probabilities
WORD_START = "▁"
CHUNK_BYTES = 1 << 18  # word bytes that are segmented at a time
LOG10 = np.log(10)


@dataclass
class Pieces:
    """Piece bytes by hash and length, with natural log probabilities.

    The last 256 pieces are the single bytes, so that every word has a
    segmentation. A word begins with a space, as its first piece does.
    """

    hashes: np.ndarray
    places: np.ndarray  # piece number of each sorted hash
    longest: int
    scores: np.ndarray

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are pieces, and their piece numbers."""
        maybe = np.flatnonzero(self.map[hashes >> np.uint64(44)])  # most others end here
        hashes = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[at] == hashes
        return maybe[same], self.places[at[same]]

    def __post_init__(self) -> None:
        self.map = np.zeros(1 << 20, dtype=bool)
        self.map[self.hashes >> np.uint64(44)] = True


def read_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece model that can occur in lower-cased words.

    Scores that are merge ranks rather than log probabilities (the file's kind
    is BPE: whole numbers falling by one) are read as Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, scores = [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        data = piece.replace(WORD_START, " ").encode()
        if plain and b" " not in data[1:] and data == data.lower():
            texts.append(data)
            scores.append(model.get_score(i))
    scores = np.array(scores)
    if len(scores) and (scores == np.round(scores)).all():
        scores = -np.log(2.7 - scores)
    return make_pieces(texts, scores)


def make_pieces(texts: list[bytes], scores: np.ndarray) -> Pieces:
    known = {text: score for text, score in zip(texts, scores, strict=True) if len(text) > 1}
    least = min(scores, default=0.0) - 2
    singles = {bytes([i]): least for i in range(256)}
    singles |= {text: score for text, score in zip(texts, scores, strict=True) if len(text) == 1}
    every = [*known, *singles]
    values = np.array([*known.values(), *singles.values()])
    data, offsets = buffers(pa.array(every, pa.binary()))
    hashes = RangeHash(data)(offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    return Pieces(hashes[order], order, max(map(len, every)), values - np.log(np.exp(values).sum()))


def _spaced(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, each behind a space, and their offsets."""
    data, offsets = buffers(words)
    n = len(words)
    ends = offsets + np.arange(n + 1)
    out = np.full(len(data) + n, 32, dtype=np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(offsets))] = data
    return out, ends


def segment(words: pa.Array, pieces: Pieces, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log marginal probability of each word.

    With ``weights``, also the expected number of uses of each piece when each
    word is seen that often.
    """
    totals = np.zeros(len(words))
    uses = None if weights is None else np.zeros(len(pieces.scores))
    _, offsets = buffers(words)
    start = 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1)
        own = None if weights is None else weights[start:stop]
        totals[start:stop] = _segment(words.slice(start, stop - start), pieces, own, uses)
        start = stop
    return totals, uses


def _segment(words: pa.Array, pieces: Pieces, weights: np.ndarray | None, uses: np.ndarray | None) -> np.ndarray:
    data, offsets = _spaced(words)
    n, longest = len(data), pieces.longest
    lengths = np.diff(offsets)
    inside = np.arange(n) - np.repeat(offsets[:-1], lengths) + 1  # bytes of the word up to here
    spans = RangeHash(data)
    scores = np.full((n, longest), -np.inf)  # of the piece that ends here and has k + 1 bytes
    ends, sizes, used = [], [], []
    at = np.arange(n)
    for k in range(min(longest, int(lengths.max(initial=0)))):
        at = at[inside[at] > k]
        hit, piece = pieces.lookup(spans(at - k, at + 1))
        scores[at[hit], k] = pieces.scores[piece]
        ends.append(at[hit])
        sizes.append(np.full(len(hit), k))
        used.append(piece)
    # Row p of forward: all segmentations of a word's bytes before its byte p.
    base = offsets[:-1] + np.arange(len(words))
    forward = np.full(n + len(words) + longest, -np.inf)
    forward[base] = 0.0
    backs = np.arange(longest)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for step, count in enumerate(active):
        word = order[:count]
        here = min(step + 1, longest)
        parts = forward[(base[word] + step)[:, None] - backs[:here]] + scores[offsets[word] + step, :here]
        top = parts.max(axis=1)
        forward[base[word] + step + 1] = top + np.log(np.exp(parts - top[:, None]).sum(axis=1))
    totals = forward[base + lengths]
    if weights is not None:
        backward = np.full(n + len(words) + longest, -np.inf)
        backward[base + lengths] = np.log(np.maximum(weights, 1e-300)) - totals
        for step in range(len(active) - 1, -1, -1):
            word = order[:active[step]]
            # Rest of the word from its byte ``step`` on, by the length of the next piece.
            ahead = backs[None, :] < (lengths[word] - step)[:, None]
            at = np.where(ahead, (offsets[word] + step)[:, None] + backs, 0)
            parts = np.where(ahead, scores[at, backs] + backward[np.where(ahead, (base[word] + step + 1)[:, None] + backs, 0)], -np.inf)
            top = parts.max(axis=1)
            backward[base[word] + step] = top + np.log(np.exp(parts - top[:, None]).sum(axis=1))
        at, k, piece = (np.concatenate(x) for x in (ends, sizes, used))
        word = np.repeat(np.arange(len(words)), lengths)[at]
        place = base[word] + inside[at]
        share = np.exp(forward[place - k - 1] + scores[at, k] + backward[place])
        uses += np.bincount(piece, weights=share, minlength=len(uses))
    return totals


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words between ASCII white space, and their number in each text."""
    words = Words(texts, SPACED)
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    data = words.data[words.inside]
    joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return joined.cast(pa.binary()), words.counts


def score_texts(docs: DataFrame, pieces: Pieces, training: str, text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Replace the text by its token counts and log10 probabilities.

    The model learns from the rows where the column ``training`` is true. Each
    text is a row of words and one end. ``n_known`` counts the tokens seen in
    training, ``base_score`` is an add-one word model's log10 probability and
    ``score`` the subword model's. ``train_tokens`` is the number of training
    tokens. A null or empty text is only an end.
    """
    spark = docs.sparkSession
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [f for f in docs.schema.fields if f.name != text and f.name.lower() not in names]
    kept = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(others)]
    docs = numbered(docs, [f.name for f in others], text=quoted(text), training=quoted(training))
    ends = docs.where("training").count()
    blocks = word_blocks(docs, "text", "words", split_words, counted="training")

    vocabulary = counted_words(blocks, "training-words")
    size = vocabulary.agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens")).first()
    tokens = int(size["tokens"] or 0) + ends
    distinct = int(size["words"] or 0) + (ends > 0)
    for _ in range(rounds if size["words"] else 0):
        pieces = _estimate(vocabulary, pieces)
    words = int(size["tokens"] or 0)
    stop = np.log((ends + 1) / (words + ends + 2))  # a text ends here, or another word follows
    go_on = np.log((words + 1) / (words + ends + 2))
    # A word known from training is also a piece of its own; a word is new as
    # often as new ones came up in training.
    kinds = int(size["words"] or 0)
    known_word, new_word = (np.log((x + 0.5) / (words + kinds + 1)) for x in (words, kinds))
    shared = spark.sparkContext.broadcast(pieces)

    def answer(found: pa.Array, times: np.ndarray) -> dict[str, pa.Array]:
        pieced = segment(found, shared.value)[0]
        with np.errstate(divide="ignore"):
            whole = np.log(times / max(words, 1))
        return {"n": pa.array(times), "score": pa.array(np.logaddexp(pieced + new_word, whole + known_word))}

    rare = np.log10(tokens + distinct + 1)

    def build(rows: pa.RecordBatch, numbers: np.ndarray, offsets: np.ndarray, found: pa.RecordBatch | None) -> pa.Table:
        counts = np.diff(offsets)
        times = found["n"].to_numpy()[numbers] if found is not None else np.zeros(0)
        marginal = found["score"].to_numpy()[numbers] if found is not None else np.zeros(0)
        owner = np.repeat(np.arange(len(rows)), counts)

        def add(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, weights=values, minlength=len(rows))

        return pa.table([
            *(rows[f.name] for f in kept), pa.array(counts + 1), pa.array(add(times > 0).astype(np.int64) + (ends > 0)),
            pa.array(np.full(len(rows), tokens)),
            pa.array(add(np.log10(times + 1)) + np.log10(ends + 1) - (counts + 1) * rare),
            pa.array((add(marginal) + counts * go_on + stop) / LOG10),
        ], names=[*(f.name for f in kept), *names])

    schema = T.StructType([*kept, *(T.StructField(x, T.LongType()) for x in names[:3]), *(T.StructField(x, T.DoubleType()) for x in names[3:])])
    return finish_words(blocks, ask_words(blocks, answer), build, schema).toDF(*[f.name for f in others], *names)


def _estimate(vocabulary: DataFrame, pieces: Pieces) -> Pieces:
    """Piece probabilities from their expected uses in the training words."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(shared.value.scores))
        for batch in batches:
            for data in batch["data"]:
                rows = unpack(data)
                uses += segment(rows["word"], shared.value, rows["n"].to_numpy().astype(float))[1]
        used = np.flatnonzero(uses > 0)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

    rows = vocabulary.select("data").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    found = rows.toArrow()  # one row for each piece at most
    uses = np.full(len(pieces.scores), 0.1)
    uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
    return Pieces(pieces.hashes, pieces.places, pieces.longest, np.log(uses / uses.sum()))
