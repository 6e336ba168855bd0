"""Infer each host's page template.

Tokens with the same occurrence count on every page of a host form an *equivalence class*: they come
from the same part of the template. A class is *valid* if its tokens always appear in the same order
and its occurrences nest with those of the other classes. The hierarchy of valid classes is the
template; the gaps between their tokens are its slots. This follows Arasu and Garcia-Molina,
"Extracting structured data from web pages" (2003).

A host's pages are never collected into one task. Each token's occurrence vector is reduced to a
hash that can be merged across tasks, and each page is validated against the classes independently.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct
from xxhash import xxh3_64_intdigest

from tacklewise.llm.markup import Token, tokenise, find_non_boilerplate_blocks
from tacklewise.llm.tasks import Columns, map_batches
from tacklewise.operators.joins import aggregate_by_key

# Minimum fraction of a host's pages that must contain a class. This caps the number of tokens in a
# host's classes at ten times the token count of its average page.
MIN_SHARE = 0.1
MIN_PAGES = 2

# Two articles can easily share a line, so static text requires higher support than markup.
MIN_PAGES_FOR_TEXT = 3


@dataclass(frozen=True)
class ClassOccurrence:
    """A class's token order, validity, parent class and occurrence count on one page."""

    order: list[int]
    is_valid: bool
    parent: int | None
    occurrences: int


def find_equivalence_classes(pages: DataFrame) -> DataFrame:
    """Return frequent classes as ``host``, ``class_id``, ``support``, ``keys`` and ``has_text``.

    ``pages`` must have a unique ``page_id``, a ``host`` and ``html``. A class must contain markup.
    Text found only on duplicates of one page is treated as content, regardless of their number.
    """
    schema = (
        "host string, page_id long, content long, keys array<long>, counts array<int>"
    )
    token_counts = map_batches(pages, _count_tokens, schema).selectExpr(
        "host", "page_id", "content", "inline(arrays_zip(keys, counts)) AS (key, count)"
    )
    token_stats = token_counts.groupBy("host", "key", expr("count < 0 AS is_text")).agg(
        count("*").alias("support"),
        expr("bit_xor(xxhash64(page_id, abs(count))) AS class_id"),
        expr("min(content) < max(content) AS on_different_pages"),
    )
    return (
        token_stats.filter(f"support >= {MIN_PAGES}")
        .filter(
            f"NOT is_text OR on_different_pages AND support >= {MIN_PAGES_FOR_TEXT}"
        )
        .join(aggregate_by_key(pages, ["host"], "count(*) AS pages"), "host")
        .filter(f"support >= {MIN_SHARE} * pages")
        .groupBy(struct("host", "class_id", "support").alias("class"))
        .agg(
            expr("sort_array(collect_list(key)) AS keys"),
            expr("bool_or(is_text) AS has_text"),
            expr("bool_and(is_text) AS only_text"),
        )
        .filter("NOT only_text")
        .select("class.*", "keys", "has_text")
    )


def align_classes(
    tokens: list[Token], class_by_key: Mapping[int, int]
) -> dict[int, ClassOccurrence]:
    """Return a ``ClassOccurrence`` for each class on the page, validating order and nesting."""
    sequence = _class_tokens(tokens, class_by_key)
    keys_by_class = defaultdict(list)
    for key in sequence:
        keys_by_class[class_by_key[key]].append(key)
    orders = {
        class_id: list(dict.fromkeys(keys)) for class_id, keys in keys_by_class.items()
    }
    counts = {
        class_id: len(keys_by_class[class_id]) // len(keys)
        for class_id, keys in orders.items()
    }
    unordered = {
        c for c, keys in keys_by_class.items() if keys != orders[c] * counts[c]
    }

    class_stack = [None]
    parents = {}
    invalid = set(unordered)
    for key in sequence:
        if (class_id := class_by_key[key]) in invalid:
            continue
        if key == orders[class_id][0]:
            parents.setdefault(class_id, class_stack[-1])
            class_stack.append(class_id)
        while class_stack[-1] != class_id:
            invalid.add(class_stack.pop())
        if key == orders[class_id][-1]:
            class_stack.pop()
    return {
        class_id: ClassOccurrence(
            order, class_id not in invalid, parents.get(class_id), counts[class_id]
        )
        for class_id, order in orders.items()
    }


def build_class_hierarchy(classes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the classes that are valid on all their pages, adding ``parent`` and ``repeats``.

    ``occurrences`` has one row per ``align_classes`` result, with the token order hashed. A class
    whose parent differs between pages gets a null parent.
    """
    class_stats = occurrences.groupBy("host", "class_id").agg(
        expr("bool_and(is_valid) AND min(order_hash) = max(order_hash) AS is_valid"),
        expr("if(min(parent) = max(parent), min(parent), NULL) AS parent"),
        expr("max(occurrences) > 1 AS repeats"),
    )
    return classes.join(
        class_stats.filter("is_valid").drop("is_valid"), ["host", "class_id"]
    )


def iter_tokenised_pages[T](
    batch: pa.RecordBatch, column: str, transform: Callable[[object], T]
) -> Iterator[tuple[list[Token], T]]:
    """Yield each page's tokens and its transformed ``column`` value, which is cached per host."""
    host_cache = {}
    for row, (host, html) in enumerate(
        zip(batch["host"].to_pylist(), batch["html"], strict=True)
    ):
        if host not in host_cache:
            host_cache[host] = transform(batch[column][row].as_py())
        yield tokenise(html.as_py()), host_cache[host]


def hash_keys(keys: list[int]) -> int:
    return xxh3_64_intdigest(repr(keys)) >> 1


def _count_tokens(pages: pa.RecordBatch) -> Columns:
    """Count the occurrences of each token per page. Text tokens get negative counts."""
    content_hashes, keys, counts = [], [], []
    for html in pages["html"].to_pylist():
        tokens = tokenise(html)
        token_counts = Counter(token.key for token in tokens if not token.text)
        token_counts.subtract(token.key for token in tokens if token.text)
        content_hashes.append(
            hash_keys([tokens[i].key for i in find_non_boilerplate_blocks(tokens)])
        )
        keys.append(list(token_counts))
        counts.append(list(token_counts.values()))
    id_columns = {name: pages[name] for name in ("host", "page_id")}
    return {**id_columns, "content": content_hashes, "keys": keys, "counts": counts}


def _class_tokens(tokens: list[Token], class_by_key: Mapping[int, int]) -> list[int]:
    """Return the keys of the page's tokens that belong to a class.

    If an element contains only static text from another class, such as a notice among paragraphs,
    its tags are skipped because they play a different role there than elsewhere on the page.
    """
    skipped = set()
    for i, token in enumerate(tokens):
        element = token.element
        if (
            token.text
            and token.key in class_by_key
            and element.end - element.first == 3
        ):
            if class_by_key.get(element.path) != class_by_key[token.key]:
                skipped |= {i - 1, i + 1}
    return [
        t.key
        for i, t in enumerate(tokens)
        if t.key in class_by_key and i not in skipped
    ]
