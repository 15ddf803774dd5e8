"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Words are represented by character n-gram embeddings. Each text's word vectors are averaged and passed to a
linear softmax classifier, which is trained jointly with the embeddings. An unseen misspelling shares most
of its n-grams with the intended word, so the two get similar vectors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, log, xxhash64

from quire.llm import arrays
from quire.llm.frames import BATCH_BYTES, map_batches, batched_udf, save
from quire.operators.skew import broadcast_if_small
from quire.sources.storage import Location

_SHORTEST, _LONGEST = 3, 7
_BUCKET_BITS = 23
# Smoothing term added to the word count when averaging, so one word cannot dominate a very short text's score.
_BLANK_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the toxicity model.

    Up to ``max_rows`` labelled documents are sampled by id hash. If their bags exceed ``max_entries`` n-grams in
    total, the sample is truncated to the whole documents that fit. The ``vocabulary`` most discriminative n-grams
    get an embedding of size ``dim``; all others are treated as zero vectors. Each step drops a text's n-grams at
    a rate of up to ``dropout`` to simulate misspellings.
    """

    max_rows: int = 20_000
    max_entries: int = 8_000_000
    vocabulary: int = 2048
    dim: int = 16
    steps: int = 1500
    batch_rows: int = 256
    learning_rate: float = 0.02
    weight_decay: float = 1e-4
    dropout: float = 0.8


class NgramBags(NamedTuple):
    """Sparse text-by-n-gram matrix in COO format: row ``text``, column ``entry`` and averaging ``weight``."""

    text: np.ndarray
    entry: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Hash ``buckets`` of the n-grams that have an embedding, with a fixed ``scale`` factor for each."""

    buckets: np.ndarray
    scale: np.ndarray

    @cached_property
    def _entries(self) -> np.ndarray:
        entries = np.zeros(2**_BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        entries[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return entries

    def bags(self, texts: pa.Array) -> NgramBags:
        code_points, keys = _CodePoints.of(texts), []
        for buckets, within_word in code_points.subwords():
            entries = self._entries.take(buckets)
            positions = np.flatnonzero(within_word & (entries > 0))
            keys.append(code_points.text[positions] << 32 | entries[positions] - 1)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_ids, entry_ids = keys >> 32, keys & 2**32 - 1
        return NgramBags(
            text_ids,
            entry_ids,
            counts
            * self.scale[entry_ids]
            / (code_points.n_words[text_ids] + _BLANK_WORDS),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Binary classifier with one ``embeddings`` row per n-gram and a softmax layer (``weights`` and ``bias``)."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: NgramBags, n_texts: int) -> np.ndarray:
        """Return class probabilities per text. Both layers are linear, so embeddings are projected before averaging."""
        contributions = (self.embeddings @ self.weights).T[:, bags.entry] * bags.weight
        logits = self.bias + np.stack(
            [np.bincount(bags.text, values, n_texts) for values in contributions],
            axis=1,
        )
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.probabilities(self.vocabulary.bags(texts), len(texts))[:, 1]
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file so later corpora can be scored consistently."""
        fields = vars(self) | {
            "buckets": self.vocabulary.buckets,
            "scale": self.vocabulary.scale,
        }
        payload = {
            name: values.tolist()
            for name, values in fields.items()
            if name != "vocabulary"
        }
        Location(spark, path).create_text(json.dumps(payload))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ToxicityModel:
        fields = {
            name: np.array(values)
            for name, values in json.loads(Location(spark, path).read_text()).items()
        }
        vocabulary = Vocabulary(fields["buckets"].astype(np.int32), fields["scale"])
        weights = fields["weights"]
        return cls(
            vocabulary,
            fields["embeddings"].reshape(-1, len(weights)),
            weights,
            fields["bias"],
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Labels with nulls and extra columns are ignored. Texts are deduplicated and treated as toxic if any of their
    labels is toxic. Unless both classes are present, every text scores roughly the fraction of toxic labels.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = save(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_rows),
        "drawn_labels",
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    examples = save(
        labelled.groupBy("text").agg(F.max("toxic").cast("boolean").alias("toxic")),
        "examples",
    )
    vocabulary = _select_vocabulary(examples, config.vocabulary)

    def to_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = vocabulary.bags(batch["text"])
        entries = arrays.to_structs(
            entry=np.int32(bags.entry), weight=np.float32(bags.weight)
        )
        bag = arrays.to_lists(
            entries, np.searchsorted(bags.text, np.arange(len(batch) + 1))
        )
        return batch.drop_columns("text").append_column("bag", bag)

    schema = "toxic boolean, draw long, bag array<struct<entry: int, weight: float>>"
    features = save(
        map_batches(examples.withColumn("draw", xxhash64("text")), to_bags, schema),
        "bags",
    )
    sizes = (
        features.select("draw", F.size("bag").alias("size"))
        .orderBy("draw")
        .limit(config.max_rows)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= config.max_entries
    ]
    training_set = features.filter(
        col("draw") <= int(selected_hashes.max(initial=-(2**63)))
    )
    return _fit(vocabulary, training_set.toArrow().sort_by("draw"), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the toxicity probability of the full text, and ``predicted``, 1 if ``score >= threshold``.

    Scores depend only on the text; null or empty texts are scored from the model's bias alone. Rows are scored
    independently, so null or duplicate ids have no effect. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", batched_udf(model.scores, "double")("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _CodePoints(NamedTuple):
    """Lowercased words as zero-delimited code ``points``, with the source ``text`` index of each code point."""

    points: np.ndarray
    text: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _CodePoints:
        words = arrays.TokenizedTexts.split(
            pc.utf8_lower(texts), arrays.NOT_ALPHANUMERIC
        )
        joined = b"\0" + words.data.tobytes().replace(b" ", b"\0")
        points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        return cls(
            points,
            arrays.segment_ids(np.diff(np.flatnonzero(points == 0)[words.bounds])),
            np.diff(words.bounds),
        )

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash bucket at every position and a mask of n-grams within one word."""
        multiplier = np.uint32(arrays.HASH_MULTIPLIER >> np.uint64(32))
        hashes = (self.points + 1) * multiplier
        within_word = np.ones(len(self.points), bool)
        for length in range(2, _LONGEST + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + self.points[length - 1 :]
            ) * multiplier
            within_word = (
                within_word[:-1]
                if length == 2
                else within_word[:-1] & (self.points[length - 2 : -1] != 0)
            )
            if length >= _SHORTEST:
                yield hashes >> 32 - _BUCKET_BITS, within_word


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram bucket's document frequency in the partition's clean and toxic texts."""
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for batch in batches:
        for rows in arrays.iter_batch_slices(
            arrays.value_lengths(batch["text"]), BATCH_BYTES
        ):
            code_points = _CodePoints.of(batch["text"][rows])
            labels = batch["toxic"][rows].cast(pa.int64()).to_numpy()
            for buckets, within_word in code_points.subwords():
                keys = np.sort(
                    (code_points.text[: len(buckets)] << 32 | buckets)[within_word]
                )
                keys = keys[arrays.is_run_start(keys)]
                np.add.at(
                    counts.ravel(),
                    labels[keys >> 32] << _BUCKET_BITS | keys & 2**32 - 1,
                    np.int32(1),
                )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"bucket": np.int32(seen), "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_vocabulary(examples: DataFrame, size: int) -> Vocabulary:
    """Select the n-grams most indicative of toxicity, scaled by their cubed log-count ratio (Wang and Manning, 2012)."""
    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_counts = examples.coalesce(n_partitions).mapInArrow(
        _count_subwords, "bucket int, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    odds = (n_toxic + 1) / (n_clean + 1)
    ratio = log((col("toxic") + 1) / (col("clean") * odds + 1))
    ranked = (
        counts.withColumn("ratio", ratio)
        .filter("ratio > 0")
        .orderBy(expr("-sqrt(toxic) * ratio"), "bucket")
    )
    top_ngrams = ranked.limit(size if n_toxic and n_clean else 0).toArrow()
    return Vocabulary(
        top_ngrams["bucket"].to_numpy(), top_ngrams["ratio"].to_numpy() ** 3
    )


def _fit(
    vocabulary: Vocabulary, examples: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Minimise the cross-entropy of ``toxic`` given ``bag`` with Adam."""
    labels = examples["toxic"].to_numpy().astype(int)
    bag_column = examples["bag"].combine_chunks()
    sizes, (entry_ids, values) = arrays.value_lengths(bag_column), (
        field.to_numpy() for field in bag_column.flatten().flatten()
    )
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets(sizes)
    embeddings = np.zeros((len(vocabulary.buckets), config.dim))
    weights = rng.normal(0, config.dim**-0.5, (config.dim, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [0.9, 0.1])
    model = ToxicityModel(vocabulary, embeddings, weights, bias)
    parameters = (embeddings, weights, bias)
    first_moments = [0.0] * 3
    second_moments = [0.0] * 3
    for step in range(1, config.steps + 1 if len(entry_ids) else 0):
        rows = rng.integers(len(labels), size=config.batch_rows)
        text_ids = arrays.segment_ids(sizes[rows])
        positions = arrays.concat_ranges(offsets[rows], sizes[rows])
        keep_mask = (
            rng.random(len(positions))
            >= rng.uniform(0, config.dropout, len(rows))[text_ids]
        )
        bags = NgramBags(
            text_ids[keep_mask],
            entry_ids[positions[keep_mask]],
            values[positions[keep_mask]],
        )
        error = (model.probabilities(bags, len(rows)) - np.eye(2)[labels[rows]]) / len(
            rows
        )
        entry_errors = np.stack(
            [
                np.bincount(bags.entry, bags.weight * e[bags.text], len(embeddings))
                for e in error.T
            ],
            1,
        )
        gradients = (
            entry_errors @ weights.T + config.weight_decay * embeddings,
            embeddings.T @ entry_errors + config.weight_decay * weights,
            error.sum(axis=0),
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for i, (parameter, gradient) in enumerate(zip(parameters, gradients)):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient
            # Adapt the step size per layer. Per-element step sizes would train rare n-grams as fast as informative ones.
            second_moments[i] = 0.99 * second_moments[i] + 0.01 * np.mean(gradient**2)
            parameter -= (
                learning_rate
                * first_moments[i]
                / (np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-12)
            )
    return model
