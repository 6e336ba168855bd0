"""Exact Jaccard similarity self-join of documents on word shingles, using a token-group matrix.

1. Documents with identical shingle sets are deduplicated into one equivalence *class*. Prefix
   filtering prunes sets that share too few prefix tokens with other sets to reach the threshold.
2. The remaining classes are partitioned by similarity into *groups* of bounded size. Each group
   is stored with the union of its members' tokens, which is its column of the matrix.
3. A class's overlap with that union is an upper bound on its overlap with any member. Each class
   probes the matrix with its rarest tokens to find candidate groups, and is compared only with
   its own group and the candidates whose upper bound meets the threshold.
4. Each group comparison emits link counts and a spanning forest rather than all matching pairs.

The matrix is from Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (2021).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, mode, xxhash64

from tacklewise.llm.components import connected_components
from tacklewise.llm.corpus import get_document_texts
from tacklewise.llm.ragged import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tacklewise.llm.shingles import build_shingle_sets, compute_word_log_frequencies
from tacklewise.llm.tasks import Columns, map_batches
from tacklewise.operators.joins import selective_join, aggregate_by_key, union_all
from tacklewise.session import Scratch, checkpoint

GROUP_MEMBERS = 512

# A set with more tokens than this counts as several members towards the group size.
TOKENS_PER_MEMBER = 512

TOKENS_PER_MATMUL = 4096

# Prefixes are extended so that matching sets share two prefix tokens, plus one per this many
# tokens. This prunes sets that overlap only by chance or in a short passage.
TOKENS_PER_MEETING = 20

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, lead array<long>, quorum long"
)
MEMBER_SCHEMA = "group_id long, doc_id long, copies long, tokens array<long>"
LINK_SCHEMA = "doc_id long, root long, links long"


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = GROUP_MEMBERS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
    ``n_links`` for each document. A-Z are lower-cased, and texts are never truncated. A text with
    too few words forms one shingle; a null text or one without words has no shingles or links.
    Empty input returns no rows. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``,
    and other columns are ignored. ``group_size`` bounds work per task without affecting the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be over 0 and at most 1."
        )
    spark = documents.sparkSession
    share = Fraction(threshold).limit_denominator(1_000_000)
    texts = get_document_texts(documents)
    word_log_freqs = spark.sparkContext.broadcast(compute_word_log_frequencies(texts))
    shingle_kwargs = {"shingle_words": shingle_words, "commonness": word_log_freqs}

    with Scratch(spark) as scratch:
        compute_signatures = partial(
            _compute_set_signatures, share=share, **shingle_kwargs
        )
        signatures = scratch.store(
            map_batches(texts, compute_signatures, SIGNATURE_SCHEMA)
        )
        classes = scratch.store(
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        )
        assignments = scratch.store(
            _assign_groups(signatures, classes, group_size, scratch)
        )
        assigned_texts = selective_join(texts, assignments, ["doc_id"])
        groups = scratch.store(
            _aggregate_groups(
                map_batches(
                    assigned_texts,
                    partial(_build_member_sets, **shingle_kwargs),
                    MEMBER_SCHEMA,
                )
            )
        )

        within_group = groups.filter("size(members) > 1").select("members")
        comparisons = union_all(
            [within_group, _find_candidate_group_pairs(groups, share, scratch)]
        )
        links = scratch.store(
            map_batches(comparisons, partial(_compare_groups, share=share), LINK_SCHEMA)
        )
        components = connected_components(links.select("doc_id", "root"), scratch)

        link_counts = links.groupBy("doc_id").sum("links").toDF("class_id", "n")
        linked = link_counts.join(
            components.toDF("class_id", "component"), "class_id", "left"
        )
        return checkpoint(
            signatures.join(
                classes.join(linked, "class_id", "left"), "digest", "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, class_id, doc_id) AS component_id",
                "coalesce(copies - 1, 0) + coalesce(n, 0) AS n_links",
            )
        )


def _compute_set_signatures(
    batch: pa.RecordBatch, share: Fraction, shingle_words: int, commonness: Broadcast
) -> Columns:
    """Compute each set's size, digest, prefix (``lead``) and minimum prefix overlap (``quorum``).

    The prefix length is the number of tokens a matching set may lack, plus an extension. The
    prefixes of two matching sets therefore share at least as many tokens as the smaller extension.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * share.numerator // share.denominator)

    def prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(2 + sizes // TOKENS_PER_MEETING, min_overlap(sizes))

    tokens, offsets = build_shingle_sets(batch["text"], shingle_words, commonness.value)
    sizes = np.diff(offsets)
    prefix_lengths = sizes - min_overlap(sizes) + prefix_extension(sizes)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(token_set)
            for token_set in np.split(tokens, offsets[1:-1])
        ],
        "lead": to_list_array(
            tokens[concat_ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        ),
        "quorum": prefix_extension(min_overlap(sizes)),
    }


def _build_member_sets(
    batch: pa.RecordBatch, shingle_words: int, commonness: Broadcast
) -> Columns:
    tokens = to_list_array(
        *build_shingle_sets(batch["text"], shingle_words, commonness.value)
    )
    return {
        **{name: batch[name] for name in ("group_id", "doc_id", "copies")},
        "tokens": tokens,
    }


def _assign_groups(
    signatures: DataFrame, classes: DataFrame, group_size: int, scratch: Scratch
) -> DataFrame:
    """Assign a group to each class that passes the prefix filter.

    Each prefix token is labelled with the minimum hash of the classes that share it. A class uses
    the mode of those hashes as its blocking key (``mark``), so near-duplicates get the same key.
    Oversized blocks are hash-partitioned into several groups.
    """
    hashed = signatures.withColumn("mark", xxhash64("digest"))
    prefix_tokens = hashed.selectExpr(
        "doc_id", "n_shingles", "quorum", "mark", "explode(lead) AS token"
    )
    shared_tokens = scratch.store(
        prefix_tokens.groupBy("token")
        .agg(F.min("mark").alias("least_mark"), F.max("mark").alias("greatest_mark"))
        .filter("least_mark < greatest_mark")
        .drop("greatest_mark")
    )
    candidates = scratch.store(
        selective_join(prefix_tokens, shared_tokens, ["token"])
        .groupBy(
            "doc_id", "quorum", expr(f"ceil(n_shingles / {TOKENS_PER_MEMBER}) AS room")
        )
        .agg(
            mode("least_mark", deterministic=True).alias("mark"),
            F.count("*").alias("met"),
        )
        .filter("met >= quorum")
        .join(classes.withColumnRenamed("class_id", "doc_id"), "doc_id")
        .select("doc_id", "copies", "room", "mark")
    )
    group_counts = aggregate_by_key(
        candidates, ["mark"], f"ceil(sum(room) / {group_size}) AS parts"
    )
    return candidates.join(group_counts, "mark").selectExpr(
        "doc_id", "copies", "xxhash64(mark, pmod(xxhash64(doc_id), parts)) AS group_id"
    )


def _aggregate_groups(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("group_id")
        .agg(expr("collect_list(struct(doc_id, copies, tokens)) AS members"))
        .withColumn("token_union", expr("array_distinct(flatten(members.tokens))"))
    )


def _find_candidate_group_pairs(
    groups: DataFrame, share: Fraction, scratch: Scratch
) -> DataFrame:
    """Pair a group's ``members`` with candidate matches (``visitors``) from each earlier group.

    A match contains at least ``share`` of a class's tokens, so the probe can safely skip fewer than
    that many, most frequent first. Candidates are then filtered by their overlap upper bound.
    """

    def threshold_predicate(count: str, size: str) -> str:
        return f"bigint({count}) * {share.denominator} >= bigint({size}) * {share.numerator}"

    matrix = groups.selectExpr("explode(token_union) AS token", "group_id")
    token_frequencies = scratch.store(
        matrix.groupBy("token").count().filter("count > 1")
    )
    queries = groups.selectExpr("group_id AS home", "inline(members)")
    query_tokens = queries.withColumn("size", F.size("tokens")).selectExpr(
        "home", "doc_id", "size", "explode(tokens) AS token"
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, token)"
    )
    probes = scratch.store(
        selective_join(query_tokens, token_frequencies, ["token"])
        .withColumn("place", expr(frequency_rank))
        .filter(threshold_predicate("place", "size"))
        .groupBy("token", "home")
        .agg(collect_list("doc_id").alias("asking"))
    )
    candidates = scratch.store(
        selective_join(matrix, probes, ["token"])
        .filter("home < group_id")
        .groupBy("group_id", "home")
        .agg(expr("array_distinct(flatten(collect_list(asking))) AS asking"))
        .selectExpr("explode(asking) AS doc_id", "group_id")
    )
    return (
        queries.join(candidates, "doc_id")
        .join(groups.select("group_id", "token_union"), "group_id")
        .filter(
            threshold_predicate(
                "size(array_intersect(token_union, tokens))", "size(tokens)"
            )
        )
        .groupBy("group_id", "home")
        .agg(expr("collect_list(struct(doc_id, copies, tokens)) AS visitors"))
        .join(groups.select("group_id", "members"), "group_id")
        .select("members", "visitors")
    )


def _compare_groups(batch: pa.RecordBatch, share: Fraction) -> Columns:
    """Compare each group's ``members`` with its ``visitors``, or with each other if that is null."""
    results = [
        _find_links(members.values, candidates.values, share)
        for members, candidates in zip(batch["members"], batch["visitors"], strict=True)
    ]
    return dict(zip(("doc_id", "root", "links"), np.hstack(results), strict=True))


def _find_links(
    members: pa.StructArray, candidates: pa.StructArray | None, share: Fraction
) -> np.ndarray:
    """Return a 3 x N array: linked class ids, their local component's minimum id, and link counts."""
    combined = (
        members if candidates is None else pa.concat_arrays([members, candidates])
    )
    ids, copies, sets = combined.flatten()
    ids = ids.to_numpy()
    copies = copies.to_numpy()
    sizes = np.diff(list_offsets(sets))
    query_start = 0 if candidates is None else len(members)
    member_slice = slice(len(members))
    query_slice = slice(query_start, None)

    overlap = _intersection_sizes(sets, member_slice, query_slice)
    union = sizes[member_slice, None] + sizes[None, query_slice] - overlap
    left, right = np.nonzero(overlap * share.denominator >= union * share.numerator)
    right = right + query_start
    edges = np.stack([left, right])[:, left < right]
    src, dst = edges.ravel(), edges[::-1].ravel()

    link_counts = np.zeros_like(ids)
    roots = ids.copy()
    np.add.at(link_counts, src, copies[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return np.stack([ids, roots, link_counts])[:, link_counts > 0]


def _intersection_sizes(sets: pa.ListArray, rows: slice, columns: slice) -> np.ndarray:
    """Compute pairwise intersection sizes of two slices of ``sets`` using binary matrix products."""
    _, token_ids, token_counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = token_counts[token_ids] > 1
    set_ids = offsets_to_segment_ids(list_offsets(sets))[is_shared]
    block_ids, positions = np.divmod(
        lengths_to_offsets(token_counts > 1)[token_ids[is_shared]], TOKENS_PER_MATMUL
    )
    overlap = np.zeros((len(sets[rows]), len(sets[columns])), np.int64)
    for block in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block
        incidence = np.zeros((len(sets), positions[in_block].max() + 1), np.float32)
        incidence[set_ids[in_block], positions[in_block]] = 1
        overlap += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlap
