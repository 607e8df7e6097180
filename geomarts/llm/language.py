"""Language identification by unigram models over a fixed public vocabulary of word pieces.

Each language has a probability for every piece. A word's probability is the
sum over all ways to cut it into pieces, which a forward pass adds up without
listing them, so no single segmentation has to be right. The probabilities are
learned by expectation maximisation, from the same sums.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geomarts.llm.common import texts
from geomarts.llm.words import WordScores, count_words, slices, words_of, worker_scores
from geomarts.session import materialize

# Longest part of a word scored at once; longer words are scored in such parts.
PART = 24
# Longest piece used, the mark for a word's start included.
PIECE = 10
# Probability of a letter that the vocabulary lacks, in any language.
UNKNOWN = 1e-7
# Pseudo-count of every piece in every language.
SMOOTH = 0.1
UNDETERMINED = "und"


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> dict[str, int]:
    """Lower-case letter pieces of a SentencePiece vocabulary; ``▁`` marks a word's start."""
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    fit = [p for p in pieces if p.removeprefix("▁").isalpha() and p == p.lower() and len(p) <= PIECE]
    return {piece: i for i, piece in enumerate(fit)}


def _parts(word: str) -> list[str]:
    return ["▁" + word[:PART], *(word[k : k + PART] for k in range(PART, len(word), PART))]


@functools.cache
def _spans(size: int) -> list[tuple[int, int]]:
    """Start and end of every piece that may occur in a part of this length, by end."""
    return [(i, j) for j in range(1, size + 1) for i in range(max(0, j - PIECE), j)]


def _by_length(parts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Indexes of parts of equal length, some thousand at a time."""
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), 4096):
            yield int(size), rows[at : at + 4096]


def _pieces(parts: list[str], size: int, pieces: dict[str, int]) -> np.ndarray:
    """Piece ids by part and span; one past the vocabulary is no piece, two past an unknown letter."""
    get, none, spans = pieces.get, len(pieces), _spans(size)
    ids = np.array([get(p[i:j], none) for p in parts for i, j in spans], dtype=np.int32).reshape(len(parts), -1)
    letters = [k for k, (i, j) in enumerate(spans) if j == i + 1]
    ids[:, letters] += ids[:, letters] == none
    return ids


def _forward(chance: np.ndarray, size: int) -> np.ndarray:
    """Probability of reaching each position over all segmentations; ``chance`` is by span and part (and language)."""
    reach = np.zeros((size + 1, *chance.shape[1:]))
    reach[0] = 1.0
    for k, (i, j) in enumerate(_spans(size)):
        reach[j] += reach[i] * chance[k]
    return reach


def _score_words(words: list[str], pieces: dict[str, int], table: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    split = [_parts(w) for w in words]
    flat = [p for parts in split for p in parts]
    owner = np.repeat(np.arange(len(words)), [len(parts) for parts in split])
    out = np.zeros((len(words), table.shape[1]))
    for size, rows in _by_length(flat):
        ids = _pieces([flat[r] for r in rows], size, pieces)
        np.add.at(out, owner[rows], np.log(_forward(table[ids.T], size)[size]))
    return out


def _expect(words: DataFrame, path: str, table: np.ndarray) -> np.ndarray:
    """Expected number of times each piece is used in each language, over all segmentations."""
    shared = words.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        used = np.zeros_like(shared.value)
        for batch in batches:
            split = [_parts(w) for w in batch.column("word").to_pylist()]
            parts = [p for word in split for p in word]
            sizes = [len(word) for word in split]
            langs, times = np.repeat(batch.column("group").to_numpy(), sizes), np.repeat(batch.column("n").to_numpy(), sizes)
            for size, rows in _by_length(parts):
                ids = _pieces([parts[r] for r in rows], size, pieces).T
                chance = shared.value[ids, langs[rows]]
                before = _forward(chance, size)
                after = np.zeros_like(before)
                after[size] = times[rows] / before[size]
                for k, (i, j) in reversed(list(enumerate(_spans(size)))):
                    share = chance[k] * after[j]
                    after[i] += share
                    chance[k] = before[i] * share
                np.add.at(used, (ids, langs[rows]), chance)
        piece, lang = np.nonzero(used)
        yield pa.record_batch({"piece": piece.astype(np.int32), "lang": lang.astype(np.int32), "n": used[piece, lang]})

    rows = words.mapInArrow(count, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
    used = np.zeros_like(table)
    used[rows["piece"].to_numpy(), rows["lang"].to_numpy()] = rows["n"].to_numpy()
    return used


def _normalise(used: np.ndarray) -> np.ndarray:
    """Probabilities from counts, with the rows for no piece and for unknown letters at the end."""
    table = used + SMOOTH
    table /= table[:-2].sum(axis=0)
    table[-2], table[-1] = 0.0, UNKNOWN
    return table


def fit_languages(train: DataFrame, vocabulary_path: str, rounds: int = 2) -> tuple[list[str], np.ndarray]:
    """The languages of ``train`` (``text``, ``lang``) and their piece probabilities.

    All words of all given texts count. The first round starts from equal
    probabilities.
    """
    langs = [r["lang"] for r in train.where("lang IS NOT NULL").select("lang").distinct().orderBy("lang").collect()]
    if not langs:
        return [], np.zeros((0, 0))
    number = F.create_map(*(F.lit(x) for i, lang in enumerate(langs) for x in (lang, i)))
    words = count_words(train.where("lang IS NOT NULL").select("text", number[F.col("lang")].alias("group")))
    words = words.transform(materialize)
    table = _normalise(np.zeros((len(vocabulary(vocabulary_path)) + 2, len(langs))))
    for _ in range(rounds):
        table = _normalise(_expect(words, vocabulary_path, table))
    return langs, table


def predict_languages(docs: DataFrame, vocabulary_path: str, langs: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability among the known languages.

    Only the text is read. A text that is null or has no letter gets ``und``
    and score 0, and so does every text if no language is known. Equal
    probabilities go to the language first in the alphabet. Repeated rows get
    the same result.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(table), uuid.uuid4().hex

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chances = vocabulary(vocabulary_path), shared.value
        make = lambda: WordScores(lambda words: _score_words(words, pieces, chances), len(langs))
        scores = worker_scores(key, make) if langs else None
        for batch in slices(batches):
            column = texts(batch.column("text"))
            lettered = [any(map(str.isalpha, t)) for t in column]
            best, share = [UNDETERMINED] * len(column), np.zeros(len(column))
            if scores:
                totals = scores.totals([words_of(t) for t in column])
                top = totals.argmax(axis=1)
                share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1) * lettered
                best = [langs[k] if known else UNDETERMINED for k, known in zip(top, lettered)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(best, pa.string()), "score": pa.array(share)})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
