"""Nearest-centroid language identification, with several centroids per language.

Texts are TF-IDF vectors of letter n-grams, compared by cosine similarity. Document frequencies and
rejection thresholds come from all labelled texts; only the centroids are fitted on a sample.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from tacklewise.llm.corpus import get_document_texts
from tacklewise.llm.letter_grams import NUM_FEATURES, SparseRows, count_ngrams, tf_idf
from tacklewise.llm.ragged import (
    to_list_array,
    list_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tacklewise.llm.tasks import (
    Columns,
    compute_histogram,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from tacklewise.operators.ranking import top_n_per_group
from tacklewise.session import new_temp_path, materialise_to_parquet
from tacklewise.sources.schemas import to_ddl

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
CENTROIDS_PER_LANGUAGE = 4
CLUSTERING_ROUNDS = 10

# Limits the size of the broadcast model (128 kB per centroid).
MAX_CENTROIDS = 1024

# Short texts are further from every centroid, so thresholds are set per power-of-two length band.
BANDS = 40

# Texts below this band (about 40 letters) are rejected only if every cosine similarity is zero.
FIRST_THRESHOLDED_BAND = 8

# Centroids above this similarity represent the same kind of text, regardless of their labels.
SAME_KIND_COSINE = 0.95

# A text is rejected when its similarity is both below this fraction of the mean for its language
# and length band, and this many standard deviations below that mean.
REJECTION_SHARE = 0.5
REJECTION_DEVIATIONS = 4

# Similarities are quantised to integers so that their sums do not depend on row order.
COSINE_STEPS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their language labels and per-band rejection thresholds (``least_cosines``)."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least_cosines: np.ndarray

    def nearest(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's nearest ``centroid``, ``cosine`` and ``band`` (0 if no letters)."""
        counts = count_ngrams(texts)
        similarities = np.zeros((len(texts), 1))
        if len(self.centroids):
            similarities = tf_idf(counts, self.idf).dot(self.centroids).astype(float)
        return {
            "centroid": similarities.argmax(axis=1),
            "cosine": similarities.max(axis=1).clip(0, 1),
            "band": np.frexp(segment_sums(counts.values, counts.offsets))[1],
        }


def fit_language_model(
    labelled: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    placed_path: str | None = None,
) -> LanguageModel:
    """Fit a model on the rows where both ``text`` and ``lang`` are non-null.

    Each language's centroids come from spherical k-means on at most ``sample_per_language``
    distinct texts, sampled by hash. To limit the effect of label noise, all but each language's
    main centroid are relabelled by majority vote of the texts assigned to them or similar centroids.

    If ``placed_path`` is set, each row's ``doc_id`` and nearest centroid go to a new table there.
    """
    id_exprs = ["bigint(doc_id) AS doc_id"] if placed_path else []
    all_rows = labelled.selectExpr(
        *id_exprs, "string(text) AS text", "string(lang) AS lang"
    )
    labelled = all_rows.select("text", "lang").dropna()
    max_languages = MAX_CENTROIDS // centroids_per_language
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages. Take fewer centroids each."
        )

    doc_freqs = compute_histogram(
        labelled, lambda batch: count_ngrams(batch["text"]).features, NUM_FEATURES
    )
    idf = 1 + np.log(
        (1 + sum(lang_counts.values())) / (1 + doc_freqs), dtype=np.float32
    )
    sample = _sample_vectors(labelled, lang_counts, sample_per_language, idf)
    fit_kmeans = partial(_fit_spherical_kmeans, clusters=centroids_per_language)
    centroids = map_groups(
        sample, ["lang"], fit_kmeans, "lang string, number int, centroid array<float>"
    )
    centroids = centroids.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    model = LanguageModel(
        idf,
        centroids["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES),
        centroids["lang"].to_numpy(),
        np.zeros((len(centroids), BANDS)),
    )
    if placed_path:
        assignments = materialise_to_parquet(
            _assign_centroids(all_rows, model), placed_path
        )
    else:
        assignments = _assign_centroids(labelled, model)
    return _calibrate_model(model, assignments) if len(centroids) else model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each document.

    A text too far from every centroid is rejected but keeps the nearest language; ties go to the
    centroid whose language sorts first. A null text or one without letters is labelled ``und`` and
    rejected. A model with no languages labels every text ``und`` and rejects only null or letterless
    texts. Texts are never truncated, and empty input returns no rows. Null and duplicate ids are
    handled by ``corpus.deduplicate_by_id``, and other columns are ignored.
    """
    texts = get_document_texts(documents)
    return _predict_languages(
        texts,
        model,
        lambda local_model, batch: local_model.nearest(batch["text"]).values(),
    )


def fit_and_identify(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Fit a model on ``training`` and return ``identify_languages`` results for both inputs.

    Centroid assignments from fitting are reused to avoid reading the training texts again.
    Every row of ``training`` must have a ``doc_id`` that is unique across both inputs.
    """
    spark = training.sparkSession
    path = new_temp_path(spark, "placed")
    model = fit_language_model(training, placed_path=path)
    assignments = spark.read.parquet(path)
    training_predictions = _predict_languages(
        assignments,
        model,
        lambda _, batch: columns_to_numpy(batch, "centroid", "cosine", "band"),
    )
    return training_predictions.union(identify_languages(documents, model))


def _predict_languages(
    df: DataFrame,
    model: LanguageModel,
    get_nearest: Callable[[LanguageModel, pa.RecordBatch], Iterable[np.ndarray]],
) -> DataFrame:
    """Predict each document's language from the centroid, cosine and band from ``get_nearest``."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        local_model = broadcast_model.value
        centroid, cosine, band = get_nearest(local_model, batch)
        languages, is_outlier = UNDETERMINED, False
        if len(local_model.centroids):
            languages = local_model.languages[centroid]
            is_outlier = cosine <= local_model.least_cosines[centroid, band]
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": np.where(band > 0, languages, UNDETERMINED),
            "score": cosine,
            "rejected": (band == 0) | is_outlier,
        }

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_batches(df, predict_batch, schema)


def _sample_vectors(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int, idf: np.ndarray
) -> DataFrame:
    def vectorise_batch(batch: pa.RecordBatch) -> Columns:
        vectors = tf_idf(count_ngrams(batch["text"]), idf)
        return {
            "lang": batch["lang"],
            "draw": batch["draw"],
            "features": to_list_array(vectors.features, vectors.offsets),
            "weights": to_list_array(vectors.values, vectors.offsets),
        }

    count_map = create_map(
        *[lit(item) for pair in (lang_counts or {"": 1}).items() for item in pair]
    )
    sampled = (
        labelled.withColumn("draw", xxhash64("text"))
        .filter(pmod("draw", count_map[col("lang")]) < sample_size)
        .distinct()
    )
    schema = "lang string, draw long, features array<int>, weights array<float>"
    non_empty = map_batches(sampled, vectorise_batch, schema).filter(
        "size(features) > 0"
    )
    return top_n_per_group(non_empty, ["draw"], sample_size, ["lang"])


def _fit_spherical_kmeans(sample: pa.RecordBatch, clusters: int) -> Columns:
    """Fit spherical k-means, initialising clusters from quantiles of similarity to the mean."""
    sample = sample.sort_by("place")
    features, weights = (
        sample[name].flatten().to_numpy() for name in ("features", "weights")
    )
    vectors = SparseRows(features, weights, list_offsets(sample["features"]))

    def compute_centroids(cluster_ids: np.ndarray) -> np.ndarray:
        flat_indices = (
            cluster_ids[offsets_to_segment_ids(vectors.offsets)] * NUM_FEATURES
            + vectors.features
        )
        totals = np.bincount(
            flat_indices, vectors.values, clusters * NUM_FEATURES
        ).reshape(clusters, NUM_FEATURES)
        totals = totals[totals.any(axis=1)]
        return (totals / np.linalg.norm(totals, axis=1, keepdims=True)).astype(
            np.float32
        )

    similarities = vectors.dot(compute_centroids(np.zeros(len(vectors), int)))[:, 0]
    centroids = compute_centroids(
        similarities.argsort(stable=True).argsort() * clusters // len(vectors)
    )
    for _ in range(CLUSTERING_ROUNDS):
        centroids = compute_centroids(vectors.dot(centroids).argmax(axis=1))
    count = len(centroids)
    return {
        "lang": sample["lang"][:count],
        "number": range(count),
        "centroid": list(centroids),
    }


def _assign_centroids(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its nearest ``centroid``, length ``band`` and ``cosine`` similarity."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    passthrough_cols = dict(df.drop("text").dtypes)
    return map_batches(
        df,
        lambda batch: {name: batch[name] for name in passthrough_cols}
        | broadcast_model.value.nearest(batch["text"]),
        f"{to_ddl(passthrough_cols)}, centroid int, band int, cosine double",
    )


def _calibrate_model(model: LanguageModel, assignments: DataFrame) -> LanguageModel:
    """Return the model with centroid labels and thresholds calibrated on all labelled texts."""
    quantised = F.round(col("cosine") * COSINE_STEPS).cast("long")
    stats = (
        assignments.filter("lang IS NOT NULL AND band > 0")
        .groupBy("lang", "centroid", "band")
        .agg(
            F.count("*").alias("n"),
            F.sum(quantised).alias("sum"),
            F.sum(quantised * quantised).alias("squares"),
        )
        .toArrow()
        .to_pandas()
    )
    languages = _majority_vote_labels(model, stats)
    matching_stats = stats[stats["lang"] == languages[stats["centroid"]]]
    return replace(
        model,
        languages=languages,
        least_cosines=_compute_rejection_thresholds(matching_stats, languages),
    )


def _majority_vote_labels(model: LanguageModel, stats: pd.DataFrame) -> np.ndarray:
    languages, original_labels = np.unique(model.languages, return_inverse=True)
    label_counts = stats.pivot_table("n", "centroid", "lang", "sum", fill_value=0)
    votes = label_counts.reindex(
        index=range(len(original_labels)), columns=languages, fill_value=0
    ).to_numpy()
    majority_labels = (
        (model.centroids @ model.centroids.T > SAME_KIND_COSINE) @ votes
    ).argmax(axis=1)

    is_original_label = original_labels[:, None] == np.arange(len(languages))
    keeps_label = ~votes.any(axis=1)
    keeps_label[np.where(is_original_label, votes, -1).argmax(axis=0)] = True
    return languages[np.where(keeps_label, original_labels, majority_labels)]


def _compute_rejection_thresholds(
    stats: pd.DataFrame, languages: np.ndarray
) -> np.ndarray:
    totals = stats.groupby(["lang", "band"]).sum()
    mean = totals["sum"] / totals["n"]
    stddev = np.sqrt((totals["squares"] / totals["n"] - mean**2).clip(lower=0))
    raw_thresholds = np.minimum(
        REJECTION_SHARE * mean, mean - REJECTION_DEVIATIONS * stddev
    )
    # Forward-fill empty bands from shorter ones, then backfill, halving the threshold per band.
    by_band = (
        raw_thresholds.unstack()
        .reindex(index=languages, columns=range(BANDS))
        .ffill(axis=1)
    )
    lengths = 2.0 ** np.arange(BANDS)
    thresholds = (
        ((by_band / lengths).bfill(axis=1) * lengths).fillna(0).clip(lower=0).to_numpy()
    )
    return thresholds * (np.arange(BANDS) >= FIRST_THRESHOLDED_BAND) / COSINE_STEPS
