"""A toxicity classifier based on compression distance.

Separate zstandard dictionaries are trained on the distinctive passages of toxic documents and on the windows of
non-toxic ones. Each window of a text (about a dozen words) is compressed twice: with the non-toxic dictionaries alone,
and with the toxic ones prepended, since abuse is embedded in ordinary words. A window's margin is the number of bytes
that the toxic dictionaries save. A logistic regression weighs how many windows reach each of several margin thresholds.

Each word is suffixed with two bytes of its hash. This makes a match to the end of a word worth more than a partial
match, and makes short words long enough for the compressor to match at all.
"""

from __future__ import annotations

import functools
import itertools
import math
import struct
import warnings
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from litlode.functions.arrays import (
    get_segment_ids,
    get_segment_positions,
    get_segment_offsets,
    to_list_array,
    to_matrix,
)
from litlode.llm.batches import slice_batches, sanitize_text, with_arrow_columns
from litlode.llm.labelled import sample_training_examples
from litlode.llm.toxic_passages import (
    split_normalized_words,
    find_toxic_passages,
    deduplicate_examples,
)
from litlode.llm.words import to_bytes_and_offsets, hash_words, segment_sums
from litlode.session import get_shuffle_partitions
from litlode.storage.scratch import checkpoint, materialize

WINDOW_BYTES = 112
MARGIN_THRESHOLDS = (1, 2, 3, 4, 6, 8, 10)
_TOP_K_WINDOWS = 3
_PASSAGE_WINDOWS = 16
_NUM_FEATURES = len(MARGIN_THRESHOLDS) + _TOP_K_WINDOWS + 2

# Approximate training text per task. More examples produce more dictionaries, so none becomes saturated.
_SHARD_BYTES = 8 << 20
# Training bytes per dictionary byte, for all windows and for near misses that resemble toxic content.
_GENERAL_RATIO, _NEAR_MISS_RATIO = 2000, 50
_MIN_DICTIONARY_BYTES = 2048
_MIN_TRAINING_SAMPLES = 8
# The format's initial repeat offsets, which directly precede the content of a trained dictionary.
_END_OF_HEADER = struct.pack("<3I", 1, 4, 8)
# Prevents zstandard from storing a short window uncompressed, which would hide the dictionary's savings.
_PADDING = b"\x01" * 32
# zstandard neither selects nor matches anything that starts in the last eight bytes of its input.
_TAIL = bytes(8)
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 30


class Dictionaries(NamedTuple):
    """The concatenated content of each class's trained dictionaries."""

    ordinary: bytes
    toxic: bytes


class ToxicityModel(NamedTuple):
    dictionaries: Dictionaries
    weights: np.ndarray
    bias: float


def split_into_windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return all windows in order and the count per text. A window holds the words that start in one byte range."""
    words = split_normalized_words(texts)
    suffix_buffer = pa.py_buffer(hash_words(words.values).astype("<u2") | 0x8080)
    hash_suffixes = pa.Array.from_buffers(
        pa.binary(2), len(words.values), [None, suffix_buffer]
    ).cast(pa.binary())
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(b" ", words.values, hash_suffixes, b"")
    )
    text_indices = get_segment_ids(words.per_text)
    window_indices = (
        offsets[:-1] - offsets[get_segment_offsets(words.per_text)[text_indices]]
    ) // WINDOW_BYTES
    is_start = (np.diff(window_indices, prepend=0) != 0) | (
        get_segment_positions(words.per_text) == 0
    )
    boundaries, data = [*offsets[:-1][is_start].tolist(), len(data)], data.tobytes()
    return [
        data[start:end] for start, end in itertools.pairwise(boundaries)
    ], np.bincount(text_indices[is_start], minlength=len(texts))


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose window and match tables are large enough to cover the whole dictionary."""
    size_log = max(16, len(content).bit_length() + 1)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        search_log=5,
        window_log=size_log,
        hash_log=size_log,
        chain_log=size_log,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _make_margin_scorer(
    dictionaries: Dictionaries,
) -> Callable[[Sequence[bytes]], np.ndarray]:
    compressors = build_compressor(dictionaries.ordinary), build_compressor(
        dictionaries.toxic + dictionaries.ordinary
    )

    def compute_margins(windows: Sequence[bytes]) -> np.ndarray:
        padded = [window + _PADDING for window in windows]
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, padded)), np.int64)
            for compressor in compressors
        )
        return non_toxic_sizes - toxic_sizes

    return compute_margins


def _peak_margin_features(margins: np.ndarray) -> list[float]:
    """Return a text's top margins and the maximum rolling sum of its clipped margins over `_PASSAGE_WINDOWS` windows."""
    top_margins = np.sort(
        np.concatenate([margins[margins > 0], np.zeros(_TOP_K_WINDOWS)])
    )[-_TOP_K_WINDOWS:]
    prefix_sums = np.cumsum(
        np.concatenate([np.zeros(_PASSAGE_WINDOWS + 1), (margins - 2).clip(0, 4)])
    )
    return [
        *top_margins,
        (prefix_sums[_PASSAGE_WINDOWS:] - prefix_sums[:-_PASSAGE_WINDOWS]).max(),
    ]


def _make_feature_extractor(
    dictionaries: Dictionaries,
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that aggregates each text's margins into a feature row, starting with the log window count."""
    compute_margins = _make_margin_scorer(dictionaries)

    def extract_features(texts: pa.Array) -> np.ndarray:
        windows, window_counts = split_into_windows(texts)
        margins = compute_margins(windows)
        threshold_counts = [
            segment_sums(margins >= threshold, window_counts)
            for threshold in MARGIN_THRESHOLDS
        ]
        peaks = [
            _peak_margin_features(text_margins)
            for text_margins in np.split(margins, np.cumsum(window_counts)[:-1])
        ]
        return np.log1p(np.column_stack([window_counts, *threshold_counts, peaks]))

    return extract_features


def _train_dictionary_content(
    windows: list[bytes], ratio: float, segment_bytes: int
) -> bytes:
    """Train a zstandard dictionary with one byte of capacity per `ratio` input bytes and return its content."""
    if not windows:
        return b""
    samples = [window + _TAIL for window in windows]
    dict_size = max(_MIN_DICTIONARY_BYTES, int(sum(map(len, samples)) / ratio))
    oversampled = samples * math.ceil(_MIN_TRAINING_SAMPLES / len(samples))
    dictionary = zstandard.train_dictionary(
        dict_size, oversampled, k=segment_bytes, d=8, split_point=1.0, level=1
    )
    return dictionary.as_bytes().partition(_END_OF_HEADER)[2]


def _train_toxic_dictionaries(windows: list[bytes]) -> bytes:
    """Train dictionaries iteratively, each on the windows that the earlier ones do not cover."""
    content = b""
    while windows:
        new_content = _train_dictionary_content(windows, ratio=0.5, segment_bytes=256)
        compress_baseline, compress_with_dict = (
            build_compressor(b"").compress,
            build_compressor(new_content).compress,
        )
        uncovered = [
            window
            for window in windows
            if len(compress_with_dict(window + _PADDING))
            > len(compress_baseline(_PADDING)) + 4
        ]
        content, windows = new_content + content, (
            uncovered if len(uncovered) < len(windows) else []
        )
    return content


def _train_non_toxic_dictionaries(toxic: bytes, windows: list[bytes]) -> bytes:
    """Train one dictionary on all windows and another on the hard negatives, which match the toxic content."""
    general_content = _train_dictionary_content(
        windows, _GENERAL_RATIO, segment_bytes=32
    )
    near_misses = list(
        itertools.compress(
            windows,
            _make_margin_scorer(Dictionaries(general_content, toxic))(windows) > 0,
        )
    )
    return (
        _train_dictionary_content(near_misses, _NEAR_MISS_RATIO, segment_bytes=20)
        + general_content
    )


def _train_in_shards(df: DataFrame, train: Callable[[list[bytes]], bytes]) -> bytes:
    """Apply `train` per shard to the windows of a materialized `text` column. The result is independent of row order."""

    def train_shard(shard: pa.Table) -> pa.Table:
        slices = slice_batches(shard["text"].sort().chunks)
        return pa.table(
            {
                "content": [
                    train(
                        [
                            window
                            for texts in slices
                            for window in split_into_windows(texts)[0]
                        ]
                    )
                ]
            }
        )

    num_shards = max(
        1,
        math.ceil((df.agg(F.sum(octet_length("text"))).first()[0] or 0) / _SHARD_BYTES),
    )
    sharded = df.select("text", pmod(xxhash64("text"), lit(num_shards)).alias("shard"))
    shard_contents = (
        sharded.repartition(4 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "content binary")
    )
    return b"".join(sorted(row.content for row in shard_contents.collect()))


def train_dictionaries(examples: DataFrame) -> tuple[Dictionaries, Dictionaries]:
    """Train the scoring and calibration dictionaries from materialized examples (doc_id, text, label).

    Both are a small fraction of the examples' size. The second pair, for calibration, omits passages found in only
    one example, so that each example compresses roughly as it would if it were held out.
    """
    passages = checkpoint(find_toxic_passages(examples))
    rare, recurring = (
        _train_in_shards(passages.filter(predicate), _train_toxic_dictionaries)
        for predicate in ("NOT recurs", "recurs")
    )
    non_toxic = _train_in_shards(
        examples.filter("label = 0"),
        functools.partial(_train_non_toxic_dictionaries, rare + recurring),
    )
    return Dictionaries(non_toxic, rare + recurring), Dictionaries(non_toxic, recurring)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, base_rate: float
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression. Return its weights and its bias, corrected from the sample rate to `base_rate`."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    inputs = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -inputs @ coefficients))
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + _RIDGE_PENALTY * coefficients
        )
    weights = coefficients[:-1] / std
    prior_correction = math.log(base_rate / (1 - base_rate)) - math.log(
        labels.mean() / (1 - labels.mean())
    )
    return weights, coefficients[-1] - weights @ mean + prior_correction


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    examples_per_class: int = 8_000,
    text: str = "text",
) -> ToxicityModel:
    """Fit on at most `examples_per_class` documents (doc_id, text) of each label in `labels` (doc_id, `label`).

    Duplicate ids resolve to the lexicographically greatest text, and near-duplicates count once. If either class has
    no examples, this warns and returns a model that predicts the base rate.
    """
    training_set = sample_training_examples(
        docs, labels, label, examples_per_class, text
    )
    repartitioned = training_set.rows.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )
    examples = deduplicate_examples(
        materialize(
            repartitioned.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
    )
    dictionaries, calibration_dictionaries = train_dictionaries(
        examples.withColumn("doc_id", xxhash64("doc_id"))
    )

    def make_batch_fn():
        extract_features = _make_feature_extractor(calibration_dictionaries)
        return lambda texts: [to_list_array(extract_features(texts))]

    with_features = with_arrow_columns(
        examples, [col("text")], "profile array<double>", make_batch_fn
    )
    sample = with_features.drop("text").toArrow().sort_by("doc_id")
    if len(sample["label"].unique()) < 2:
        warnings.warn(
            f"No examples of both values of '{label}'; every text gets the base rate",
            stacklevel=2,
        )
        return ToxicityModel(
            dictionaries,
            np.zeros(_NUM_FEATURES),
            math.log(training_set.base_rate / (1 - training_set.base_rate)),
        )
    calibration = _calibrate(
        to_matrix(sample["profile"]), sample["label"].to_numpy(), training_set.base_rate
    )
    return ToxicityModel(dictionaries, *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add or replace the `score` column with the probability that the text is toxic, based on all of its windows.

    Null texts and texts without words score 0. Scores depend only on the text, so duplicate rows score the same and ids
    may be null. In scripts without spaces each character is a word; any other run of letters is one word, however long.
    """

    def make_batch_fn():
        extract_features = _make_feature_extractor(model.dictionaries)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features = extract_features(texts)
            probabilities = np.exp(
                -np.logaddexp(0, -(features @ model.weights + model.bias))
            )
            return [np.where(features[:, 0] > 0, probabilities, 0.0)]

        return score_batch

    return with_arrow_columns(
        docs, [sanitize_text(text)], f"`{score}` double", make_batch_fn
    )
