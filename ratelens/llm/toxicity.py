"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams and itself, hashed into buckets. A passage of up to 100 words
is the average of its different words' embeddings, and a linear softmax turns it into log-odds. A text's
score weighs its worst passage and the mean of all, so a few insults in a long text still count. Embeddings
and softmax are trained together, so a misspelt insult is recognised by the n-grams that it shares with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.labelled import held_out, labelled_sample
from ratelens.llm.words import ALPHANUMERIC, chunks, gram_hashes, hash_slices, split_words

BUCKETS = 1 << 16
GRAM_SIZES = (3, 4, 5)
#: Most labelled documents to learn from, and most bytes of each that come to the driver.
SAMPLE, EXCERPT = 6000, 32 << 10
THRESHOLD = 0.3
#: Passages that an epoch of training learns from.
PER_EPOCH, BATCH = 16000, 64
#: Words in a passage. Those with few different words are averaged as if others without meaning filled them up.
PASSAGE, PASSAGE_LEAST = 100, 30


@dataclass
class Passages:
    """Each text's passages as sets of numbered words.

    Passage p has the words ``words[first[p]:first[p + 1]]`` and belongs to text ``text[p]``. Word w is
    ``data[starts[w]:starts[w + 1]]``. A text without words has no passage.
    """

    text: np.ndarray
    first: np.ndarray
    words: np.ndarray
    data: np.ndarray
    starts: np.ndarray


def cut_passages(texts: pa.Array) -> Passages:
    """Passages of lower-cased words of letters and digits; a word counts once in a passage."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    n = len(words.starts) - 1
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(words.starts), pa.py_buffer(words.data)]
                                             ).dictionary_encode()
    _, starts, data = coded.dictionary.buffers()
    starts = np.frombuffer(starts, dtype=np.int64)[:len(coded.dictionary) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[:starts[-1]] if n else np.zeros(0, dtype=np.uint8)
    per_text = -(-words.counts // PASSAGE)
    text = np.repeat(np.arange(len(texts)), per_text)
    owner = words.owners()
    passage = (np.cumsum(per_text) - per_text)[owner] + (np.arange(n) - words.first[owner]) // PASSAGE
    pairs = np.unique(passage * max(1, len(coded.dictionary)) + np.asarray(coded.indices))
    passage, word = np.divmod(pairs, max(1, len(coded.dictionary)))
    return Passages(text, np.searchsorted(passage, np.arange(len(text) + 1)), word, data, starts)


def _subwords(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word's number and a bucket: the word itself and its n-grams, with a mark at either end."""
    lengths = np.diff(starts)
    marked = np.full(len(data) + 2 * len(lengths), ord(" "), dtype=np.uint8)
    marked[np.arange(len(data)) + 2 * np.repeat(np.arange(len(lengths)), lengths) + 1] = data
    edges = starts + 2 * np.arange(len(starts))
    word = np.repeat(np.arange(len(lengths)), lengths + 2)
    codes = marked.astype(np.uint64)
    owners, grams = [np.arange(len(lengths))], [hash_slices(marked, edges)]
    for size in GRAM_SIZES:
        found = gram_hashes(codes, size)
        inside = word[:len(found)] == word[len(word) - len(found):]
        owners.append(word[:len(found)][inside])
        grams.append(found[inside])
    return np.concatenate(owners).astype(np.int32), (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """What each bucket adds to a word's log-odds (its embedding times the softmax weights), and how a text's passages weigh.

    ``weights`` are those of the worst passage, of the mean and of the constant. ``share`` is the score of texts without words.
    """

    bucket_odds: np.ndarray
    weights: np.ndarray
    share: float


def _spread(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges ``first[c]:first[c + 1]`` of the chosen: which one each item belongs to, and the items."""
    lengths = first[chosen + 1] - first[chosen]
    row = np.repeat(np.arange(len(chosen)), lengths)
    return row, np.arange(lengths.sum()) + np.repeat(first[chosen] - np.cumsum(lengths) + lengths, lengths)


def _sizes(passages: Passages) -> np.ndarray:
    return np.maximum(np.diff(passages.first), PASSAGE_LEAST)


def _text_odds(passages: Passages, n_texts: int, owner: np.ndarray, bucket: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """A row for each text: its worst passage's log-odds, the mean of all, and 1; zeros without any."""
    n = len(passages.starts) - 1
    word = np.bincount(owner, odds[bucket], n) / np.maximum(np.bincount(owner, minlength=n), 1)
    total = np.concatenate([[0.0], np.cumsum(word[passages.words])])
    passage = (total[passages.first[1:]] - total[passages.first[:-1]]) / _sizes(passages)
    count = np.bincount(passages.text, minlength=n_texts)
    worst = np.full(n_texts, -np.inf)
    np.maximum.at(worst, passages.text, passage)
    mean = np.bincount(passages.text, passage, n_texts) / np.maximum(count, 1)
    return np.where(count[:, None] > 0, np.stack([worst, mean, np.ones(n_texts)], axis=1), 0.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps the weights finite."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        score = _sigmoid(rows @ weights)
        slope = rows.T @ (score - labels) + 0.1 * weights
        bend = (rows * (score * (1 - score))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 8, rate: float = 0.1) -> ToxicityModel:
    """Train embeddings of ``size`` numbers and the softmax by AdaGrad on texts labelled 0 or 1.

    A passage counts as labelled like its text. The weights of worst passage and mean are then fitted to every
    fifth text, which the embeddings don't see. With one label only, or none, all texts get the same score.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), np.array([0, 0, bias]), share)
    passages = cut_passages(texts)
    owner, bucket = _subwords(passages.data, passages.starts)
    order = np.argsort(owner, kind="stable")
    bucket, grams = bucket[order], np.bincount(owner, minlength=len(passages.starts) - 1)
    owner, begins = owner[order], np.concatenate([[0], np.cumsum(grams)])
    rng = np.random.default_rng(11)
    # Rare n-grams weigh as much as common ones, or an insult would drown among everyday words.
    uses = np.bincount(passages.words, minlength=len(grams))
    scale = 1 / np.sqrt(np.bincount(bucket, (uses / np.maximum(grams, 1))[owner], BUCKETS) / len(passages.text) / PASSAGE + 1e-6)
    scale = scale.astype(np.float32)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = rng.normal(0, 1, size).astype(np.float32)
    seen_e, seen_s, seen_b = np.full(BUCKETS, 1e-8), np.full(size, 1e-8), 1e-8
    learned, sizes = np.flatnonzero(passages.text % 5 != 0), _sizes(passages)
    for _ in range(epochs):
        drawn = rng.permutation(learned)[:PER_EPOCH]
        for batch in np.array_split(drawn, max(1, len(drawn) // BATCH)):
            row, at = _spread(passages.first, batch)
            word = passages.words[at]
            use, at = _spread(begins, word)
            used = bucket[at]
            weight = scale[used] * (1 / grams[word] / sizes[batch][row]).astype(np.float32)[use]
            edges = np.searchsorted(row[use], np.arange(len(batch)))
            vectors = np.add.reduceat(embeddings[used] * weight[:, None], edges, axis=0)
            error = _sigmoid(vectors @ softmax + bias) - labels[passages.text[batch]]
            pull = np.bincount(used, weight * error[row][use], BUCKETS) / len(batch)
            touched = np.flatnonzero(pull)
            seen_e[touched] += pull[touched] ** 2
            step_s = vectors.T @ error / len(batch)
            embeddings[touched] -= np.outer(rate * pull[touched] / np.sqrt(seen_e[touched]), softmax).astype(np.float32)
            seen_s += step_s ** 2
            softmax -= (rate * step_s / np.sqrt(seen_s)).astype(np.float32)
            seen_b += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(seen_b)
    odds = (embeddings @ softmax * scale).astype(np.float32)
    rows = _text_odds(passages, len(texts), owner, bucket, odds)
    fitted = (np.arange(len(texts)) % 5 == 0) & (rows[:, 2] > 0)
    return ToxicityModel(odds, _fit_weights(rows[fitted], labels[fitted]), share)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The score of each text, 0 to 1; the share of toxic texts for a text without words."""
    passages = cut_passages(texts)
    rows = _text_odds(passages, len(texts), *_subwords(passages.data, passages.starts), model.bucket_odds)
    return np.where(rows[:, 2] > 0, _sigmoid(rows @ model.weights), model.share)


def excerpt(text: str, most: int = EXCERPT) -> str:
    """The text, or of one with over ``most`` bytes the words of as many whole passages as fit, drawn from all over it.

    A passage that takes an eighth of the room alone, as encoded data does, is never drawn.
    """
    if len(text.encode()) <= most:
        return text
    words = split_words(pa.array([text]), ALPHANUMERIC, lower=True)
    edges = np.append(np.arange(0, len(words.starts) - 1, PASSAGE), len(words.starts) - 1)
    sizes = np.diff(words.starts[edges] + edges)
    drawn = np.random.default_rng(3).permutation(np.flatnonzero(sizes <= most // 8))
    drawn = np.sort(drawn[np.cumsum(sizes[drawn]) <= most])
    return b" ".join(words.data[words.starts[w]:words.starts[w + 1]].tobytes()
                     for p in drawn for w in range(edges[p], edges[p + 1])).decode()


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = [excerpt(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("label")],
                                         ["doc_id", "text", "label"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, folds: int = 4, fold: int = 2) -> ToxicityModel:
    """Train on ``labels.toxic`` of at most ``sample`` documents outside the held-out fold, and of long ones on an excerpt."""
    chosen = labelled_sample(docs, labels, "toxic", sample, folds, fold).select(F.col("doc_id").cast("long"), "text", "label")
    rows = chosen.mapInArrow(_excerpts, "doc_id long, text string, label int").toArrow().sort_by("doc_id")
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row, from its text alone. Null texts count as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_texts(batch.column("text"), model), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
