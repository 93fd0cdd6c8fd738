"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad. The raw score of a text is the number of bytes that
the good dictionary saves over the bad one, per byte of text. A logistic curve fitted on a separate calibration set
converts it to a probability (Platt, 1999). A dictionary only helps until a frame has built up its own history, so
texts are compressed in short frames of similar size. This keeps the scores of long and short texts comparable.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    length,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from zstandard import ZstdCompressionDict, ZstdCompressor, train_dictionary

from peershelf.functions import aliased_exprs
from peershelf.models.logistic import fit_newton
from peershelf.sources.scratch import Scratch
from peershelf.tuning import spread

FRAME_BYTES, LEVEL = 384, 3
# Short texts carry little evidence, so each score is smoothed as if the text had this many extra neutral bytes.
NEUTRAL_BYTES = 64

_SHORT_TEXT_ZSTD_LEVEL = 19
_NON_BLANK_PATTERN = r"(?U)\S"
# The dictionary trainer needs a minimum number of frames and bytes, so smaller inputs are repeated.
_FEWEST_FRAMES, _FEWEST_BYTES = 16, 4096
# L2 penalty on the standardised slope. It keeps the slope finite when the classes are perfectly separable.
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Holds the (bad, good) compression `dictionaries` and the logistic curve that calibrates the raw score.

    If either class is missing from the training data, no curve is fitted and every text gets the log-odds `fallback`.
    """

    dictionaries: tuple[bytes, bytes]
    intercept: float = 0.0
    slope: float = 0.0
    fallback: float = 0.0

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, or 0 if it is null, empty or only whitespace."""
        n_bytes = octet_length(text).cast("double")
        evidence = self.intercept * n_bytes + self.slope * _bytes_saved(
            text, self.dictionaries
        )
        log_odds = self.fallback + evidence / (n_bytes + NEUTRAL_BYTES)
        return when(text.rlike(_NON_BLANK_PATTERN), 1 / (1 + exp(-log_odds))).otherwise(
            0.0
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    dictionary_bytes: int = 32 * 2**10,
    task_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit a model on the full texts of at most `sample_rows` documents labelled 0 or 1 in `labels` (doc_id, quality).

    Documents are sampled by hash. Half of each class trains its dictionary, with about `task_bytes` per task, and the
    other half calibrates the curve. Texts are deduplicated, so none leaks between the two splits. Blank texts, null
    labels and texts with conflicting labels are excluded. If either class is missing, as with an empty table, the
    score is the smoothed fraction of good texts, or 0.5 if there are no texts.
    """
    if task_bytes < 4 * dictionary_bytes:
        raise ValueError("a task has to take several times the size of a dictionary")
    texts = docs.select("doc_id", "text")
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS quality").filter(
        "quality IN (0, 1)"
    )
    candidates = valid_labels.join(texts.select("doc_id"), "doc_id", "semi").orderBy(
        xxhash64("doc_id"), "quality"
    )
    sample = (
        texts.join(broadcast(candidates.limit(sample_rows)), "doc_id")
        .groupBy("text")
        .agg(
            *aliased_exprs(
                label="min(quality)",
                greatest="max(quality)",
                has_words=f"bool_and(text RLIKE r'{_NON_BLANK_PATTERN}')",
            )
        )
        .filter("has_words AND label = greatest")
        .selectExpr("text", "label", "xxhash64(text) < 0 AS calibrates")
    )
    with Scratch(docs.sparkSession, "quality") as scratch:
        sample = scratch.store(spread(sample))
        dictionaries = _train_dictionaries(
            sample.filter("NOT calibrates"), dictionary_bytes, task_bytes, scratch
        )
        columns = _bytes_saved(col("text"), dictionaries), octet_length("text"), "label"
        calibration_data = np.array(
            sorted(sample.filter("calibrates").select(*columns).collect()), float
        ).reshape(-1, 3)
    return QualityModel(dictionaries, **_fit_logistic_curve(*calibration_data.T))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and `score` for every row. A score depends only on the full text, so duplicates score the same."""
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents that score at least `min_score`, with all columns unchanged."""
    return docs.filter(model.score(col("text")) >= min_score)


def _split_frames(data: bytes) -> list[bytes]:
    frame_size = len(data) // (len(data) // FRAME_BYTES + 1) + 1
    return [
        data[start : start + frame_size] for start in range(0, len(data), frame_size)
    ]


def _bytes_saved(text: Column, dictionaries: tuple[bytes, bytes]) -> Column:
    """Return the compressed size of a text with the first dictionary minus its size with the second.

    Zstandard stores tiny frames uncompressed regardless of the dictionary. Texts shorter than half a frame are
    therefore repeated to that length, which costs the same with both dictionaries, and compressed at a higher level
    that also uses the shortest matches.
    """

    @arrow_udf("bigint")
    def bytes_saved(texts: pa.Array) -> pa.Array:
        default_codecs, short_text_codecs = (
            [
                ZstdCompressor(level, ZstdCompressionDict(content), write_dict_id=False)
                for content in dictionaries
            ]
            for level in (LEVEL, _SHORT_TEXT_ZSTD_LEVEL)
        )

        def compute_savings(data: bytes) -> int:
            repeats = FRAME_BYTES // 2 // (len(data) + 1)
            (bad_codec, good_codec), frames = (
                (short_text_codecs, [b" ".join([data] * repeats)])
                if repeats
                else (default_codecs, _split_frames(data))
            )
            return sum(
                len(bad_codec.compress(frame)) - len(good_codec.compress(frame))
                for frame in frames
            )

        return pa.array(
            [compute_savings(value.as_py() or b"") for value in texts], pa.int64()
        )

    return bytes_saved(text.cast("binary"))


def _train_dictionaries(
    sample: DataFrame, size: int, task_bytes: int, scratch: Scratch
) -> tuple[bytes, bytes]:
    """Train one dictionary per class on the lines unique to one text. Shared lines are uninformative boilerplate.

    Input larger than `task_bytes` is reduced hierarchically: it is hashed into buckets, each bucket trains a
    dictionary, and those dictionaries become the input of the next round.
    """

    def train_bucket(bucket: pa.Table) -> pa.Table:
        frames = sorted(
            (
                frame
                for part in bucket["part"].to_pylist()
                for frame in _split_frames(part)
            ),
            key=zlib.crc32,
        )
        repeats = max(
            -(-_FEWEST_FRAMES // len(frames)),
            -(-_FEWEST_BYTES // sum(map(len, frames))),
        )
        dictionary = train_dictionary(
            size, frames * repeats, k=200, d=6, level=LEVEL, split_point=1.0
        )
        return pa.table({"label": bucket["label"][:1], "part": [dictionary.as_bytes()]})

    lines = sample.selectExpr(
        "label", r"explode(array_distinct(split(text, '\n'))) AS line"
    ).filter("line != ''")
    unique_lines = (
        lines.groupBy("line")
        .agg(*aliased_exprs(label="max(label)", n_texts="count(*)"))
        .filter("n_texts = 1")
    )
    parts = scratch.store(unique_lines.selectExpr("label", "binary(line) AS part"))
    while True:
        bytes_by_label = dict(
            parts.groupBy("label").agg(F.sum(length("part"))).collect()
        )
        if len(bytes_by_label) < 2:
            return b"", b""
        n_buckets = -(-max(bytes_by_label.values()) // task_bytes)
        bucketed = spread(
            parts.withColumn("lot", pmod(xxhash64("part"), lit(n_buckets))),
            "label",
            "lot",
        )
        parts = bucketed.groupBy("label", "lot").applyInArrow(
            train_bucket, "label int, part binary"
        )
        if n_buckets == 1:
            return tuple(bytes(content) for _, content in sorted(parts.collect()))
        parts = scratch.store(parts)


def _fit_logistic_curve(
    bytes_saved: np.ndarray, n_bytes: np.ndarray, labels: np.ndarray
) -> dict[str, float]:
    """Fit the calibration curve and return its parameters as `QualityModel` fields.

    Each example is also added with negated features and a flipped label, so that zero evidence gives log-odds of 0.
    """
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    features = np.column_stack([n_bytes, bytes_saved]) / (
        n_bytes[:, None] + NEUTRAL_BYTES
    )
    if not (n_good and n_bad and np.ptp(features[:, 1])):
        return {"fallback": float(np.log((n_good + 1) / (n_bad + 1)))}
    augmented = np.vstack([features, -features]), np.append(labels, 1 - labels)
    ((_, intercept, slope),) = fit_newton(
        *augmented, np.array([2 * len(labels)]), 2 * _L2_PENALTY * features[:, 1].var()
    )
    return {"intercept": float(intercept), "slope": float(slope)}
