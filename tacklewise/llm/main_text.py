"""Extract the main article text from web pages using templates inferred per host.

Static template text is removed, along with blocks that the markup identifies as boilerplate and
*records*: repeating classes with their own static text, such as reader comments and teasers. The
article is the container with the most remaining text, with a strong preference for the container
selected on the host's other pages.
"""

from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    trim,
)

from tacklewise.llm.corpus import deduplicate_by_id
from tacklewise.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LANDMARK_TAGS,
    Element,
    Token,
    find_non_boilerplate_blocks,
)
from tacklewise.llm.tasks import Columns, map_batches
from tacklewise.llm.templates import (
    align_classes,
    find_equivalence_classes,
    hash_keys,
    build_class_hierarchy,
    iter_tokenised_pages,
)
from tacklewise.operators.ranking import top_n_per_group
from tacklewise.session import Scratch, materialise_to_parquet

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# Keep votes for this many containers per host. Smoothing gives unvoted containers this share.
CONTAINERS_PER_HOST = 16
UNVOTED_SHARE = 0.05

# Outside paragraphs and headings, a block above this link density is treated as navigation.
MAX_LINK_SHARE = 0.7

# An <article> above this fraction of static text is a duplicate of other pages, not template text.
MAX_TEMPLATE_TEXT_SHARE = 0.7

CLASS_OCCURRENCE_SCHEMA = "class_id: long, order_hash: long, is_valid: boolean, parent: long, occurrences: int"


@dataclass(frozen=True)
class Template:
    """A host's token-to-class mapping, record token keys and vote share per container."""

    class_of: dict[int, int] = field(default_factory=dict)
    record_keys: frozenset[int] = frozenset()
    box_shares: dict[int, float] = field(default_factory=dict)

    @classmethod
    def of(cls, row: dict | None) -> "Template":
        """Build a template from an ``infer_templates`` row, or an empty one if ``row`` is None."""
        if row is None:
            return cls()
        classes = {entry["class_id"]: entry for entry in row["classes"]}
        record_ids = {
            class_id
            for class_id, entry in classes.items()
            if entry.get("repeats") and entry["has_text"]
        }
        while child_ids := {
            class_id
            for class_id in classes.keys() - record_ids
            if classes[class_id].get("parent") in record_ids
        }:
            record_ids |= child_ids
        votes = dict(row.get("votes") or [])
        return cls(
            {
                key: class_id
                for class_id, entry in classes.items()
                for key in entry["keys"]
            },
            frozenset(
                key for class_id in record_ids for key in classes[class_id]["keys"]
            ),
            {path: count / sum(votes.values()) for path, count in votes.items()},
        )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer a ``template`` per ``host``: a hierarchy of valid ``classes`` and container ``votes``.

    The result is materialised and can be reused for later pages from the same hosts.
    """
    pages = _with_host(pages).filter("host != ''")
    with Scratch(pages.sparkSession) as scratch:
        classes = scratch.store(find_equivalence_classes(pages))
        candidates = scratch.store(
            _group_classes_by_host(classes).selectExpr(
                "host", "struct(classes) AS draft"
            )
        )
        schema = (
            f"host string, box long, sightings array<struct<{CLASS_OCCURRENCE_SCHEMA}>>"
        )
        analysed_pages = scratch.store(
            map_batches(pages.join(candidates, "host"), _analyse_pages, schema)
        )

        valid_classes = build_class_hierarchy(
            classes, analysed_pages.selectExpr("host", "inline(sightings)")
        )
        container_counts = analysed_pages.dropna().groupBy("host", "box").count()
        votes = (
            top_n_per_group(
                container_counts, [desc("count"), "box"], CONTAINERS_PER_HOST, ["host"]
            )
            .groupBy("host")
            .agg(expr("map_from_entries(collect_list(struct(box, count))) AS votes"))
        )
        templates = _group_classes_by_host(valid_classes).join(votes, "host", "left")
        return materialise_to_parquet(
            templates.selectExpr("host", "struct(classes, votes) AS template")
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` (one block per line) for each page.

    Character references are decoded and whitespace within a block is collapsed. Pages are never
    truncated, and empty input returns no rows. Null HTML or a page without an article produces
    empty text. If the URL is null or has no host, or the host has no template, extraction uses only
    the page's own markup and text. Ties between containers go to the first. Null and duplicate ids
    are handled by ``corpus.deduplicate_by_id``, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_article_text(*page)
            for page in iter_tokenised_pages(batch, "template", Template.of)
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    pages_with_templates = _with_host(pages).join(templates, "host", "left")
    return map_batches(
        pages_with_templates, extract_batch, "page_id long, url string, text string"
    )


def extract_article_text(tokens: list[Token], template: Template) -> str:
    """Extract the article text from a single tokenised page."""
    content_indices = _find_content_blocks(tokens, template)
    if (container := _find_main_container(tokens, content_indices, template)) is None:
        return ""
    article = _find_enclosing_article(container)
    # Keep records when the article itself consists of them, as in a thread of posts.
    excluded_keys = (
        frozenset() if container.path in template.record_keys else template.record_keys
    )
    block_indices = [
        i
        for i in content_indices
        if article.first <= i < article.end
        and tokens[i].element.path not in excluded_keys
    ]
    headline_indices = [
        i for i in content_indices if tokens[i].element.tag == "h1" and i < article.end
    ]
    if (
        headline_indices
        and headline_indices[-1] < article.first
        and article.tag != "article"
    ):
        block_indices.insert(0, headline_indices[-1])
    return "\n".join(tokens[i].text for i in block_indices)


def _with_host(pages: DataFrame) -> DataFrame:
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    host = regexp_extract(lower(trim(coalesce("url", lit("")))), HOST_PATTERN, 1)
    return deduplicate_by_id(typed_pages, "page_id", "html").withColumn("host", host)


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    class_struct = struct(*[name for name in classes.columns if name != "host"])
    return classes.groupBy("host").agg(collect_list(class_struct).alias("classes"))


def _analyse_pages(pages: pa.RecordBatch) -> Columns:
    """Return each page's class occurrences and its vote for the main container."""
    container_paths, class_occurrences = [], []
    for tokens, draft in iter_tokenised_pages(pages, "draft", Template.of):
        container = _find_main_container(
            tokens, _find_content_blocks(tokens, draft), draft
        )
        container_paths.append(container and container.path)
        class_occurrences.append(
            [
                (
                    class_id,
                    hash_keys(alignment.order),
                    alignment.is_valid,
                    alignment.parent,
                    alignment.occurrences,
                )
                for class_id, alignment in align_classes(tokens, draft.class_of).items()
            ]
        )
    return {
        "host": pages["host"],
        "box": container_paths,
        "sightings": class_occurrences,
    }


def _find_content_blocks(tokens: list[Token], template: Template) -> list[int]:
    """Return the indices of blocks that are not static template text, boilerplate or navigation."""

    def is_navigation(block: Token) -> bool:
        is_prose = block.element.tag == "p" or block.element.tag in HEADING_TAGS
        return not is_prose and block.link_chars > MAX_LINK_SHARE * len(block.text)

    def text_length(indices: set[int]) -> int:
        return sum(len(tokens[i].text) for i in indices)

    block_indices = {
        i for i in find_non_boilerplate_blocks(tokens) if not is_navigation(tokens[i])
    }
    static_indices = {i for i in block_indices if tokens[i].key in template.class_of}
    if (
        static_indices
        and len(articles := {t.element for t in tokens if t.element.tag == "article"})
        == 1
    ):
        article_indices = {
            i
            for i in block_indices
            for article in articles
            if article.first <= i < article.end
        }
        if text_length(
            static_indices & article_indices
        ) > MAX_TEMPLATE_TEXT_SHARE * text_length(article_indices):
            static_indices -= article_indices
    return sorted(block_indices - static_indices)


def _find_main_container(
    tokens: list[Token], content_indices: list[int], template: Template
) -> Element | None:
    """Return the eligible container with the most non-link text, weighted by its vote share."""
    cumulative_blocks = [0, *accumulate(bool(token.text) for token in tokens)]
    nearest_container, nearest_landmark = {}, {}
    for element in dict.fromkeys(token.element for token in tokens):
        is_landmark = element.tag in LANDMARK_TAGS and not element.is_furniture
        is_standalone = (
            element.is_named and not element.is_repeated and element.tag != "td"
        )
        has_multiple_blocks = (
            cumulative_blocks[element.end] - cumulative_blocks[element.first] > 1
        )
        is_container = (
            is_landmark
            or element.tag in CONTAINER_TAGS
            and (is_standalone or has_multiple_blocks)
        )
        parent = element.parent or element
        nearest_container[element] = (
            element if is_container else nearest_container.get(parent, parent)
        )
        nearest_landmark[element] = (
            element if is_landmark else nearest_landmark.get(parent)
        )

    text_lengths = Counter()
    for block in (tokens[i] for i in content_indices):
        text_lengths[nearest_container[block.element]] += max(
            len(block.text) - block.link_chars, 0
        )
    # If the page has a unique article or main landmark, search only landmarks, even if empty.
    if any(
        _is_unique_landmark(element)
        for element in set(nearest_landmark.values()) - {None}
    ):
        text_lengths = {
            container: length
            for container, length in text_lengths.items()
            if nearest_landmark.get(container)
        }
    vote_shares = template.box_shares
    return max(
        text_lengths,
        key=lambda container: text_lengths[container]
        * (vote_shares.get(container.path, 0) + UNVOTED_SHARE),
        default=None,
    )


def _is_unique_landmark(element: Element) -> bool:
    return not any(
        node.is_repeated or node.is_furniture for node in element.with_ancestors()
    )


def _find_enclosing_article(container: Element) -> Element:
    """Return the closest ``<article>``, falling back to ``container`` or its parent if repeated."""
    for element in container.with_ancestors():
        if element.tag == "article":
            return element
    return container.parent if container.is_repeated else container
