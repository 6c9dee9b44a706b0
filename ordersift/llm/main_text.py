"""Extract the main text of web pages using per-host consensus.

On a single page, a long teaser or unmarked comment thread can outscore a short article. However, a site places its
articles at a consistent DOM path. Each page therefore scores its containers and votes for the generalized path of the
best one. Spark aggregates the votes by host, and a second pass extracts each page using the consensus paths.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.corpus import text_or_empty
from ordersift.llm.html_blocks import LAYOUT_TAGS, Block, Container, Page, parse_page
from ordersift.operators.joins import lookup_join, with_group_aggregates
from ordersift.operators.scratch import materialize

DEFAULT_MIN_VOTES = 2
DEFAULT_MIN_SHARE = 0.1

# Fraction of a container's score propagated to its parent. A wrapper therefore outscores its best child only if it
# also contains a substantial amount of other text.
_SCORE_PROPAGATION_FACTOR = 0.7
# Score multipliers for semantic tags that mark the main content.
_SEMANTIC_TAG_WEIGHTS = {"article": 2.0, "main": 1.3}

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:[Ww]{3}\.)?([^/?#:]*)"
)


def extract_main_text(
    pages: DataFrame,
    min_votes: int = DEFAULT_MIN_VOTES,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Parse each row's ``html`` and return ``page_id``, ``url``, ``text``, the container ``path`` and ``by_consensus``.

    A consensus path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so a host can have several
    layouts. Each page uses the most-voted consensus path at which it has text, falling back to its own highest-scoring
    container. Blocks are trimmed, whitespace-normalized and joined with a newline.

    Null or empty HTML, or a page with only boilerplate, gives empty text and a null path. Pages whose URL is null or
    has no host are scored independently. Ties in votes are broken by container score, then by document order.
    Duplicate rows each vote and each get a result. Pages are never truncated, other columns are ignored, and empty
    input gives empty output.
    """
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"), "url", _extract_host("url"), html
    )
    voting_pages = pages_with_host.filter(F.col("host") != "").select("host", "html")
    vote_counts = materialize(
        voting_pages.mapInArrow(_emit_path_votes, "host string, path_key bigint")
        .filter(F.isnotnull("path_key"))
        .groupBy("host", "path_key")
        .agg(F.count("*").alias("votes"))
    ).rows
    # min_share bounds the number of consensus paths per host, regardless of its page and path counts.
    consensus_paths = (
        with_group_aggregates(vote_counts, "host", F.sum("votes").alias("turnout"))
        .filter(
            (F.col("votes") >= min_votes)
            & (F.col("votes") >= min_share * F.col("turnout"))
        )
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("path_key", "votes"))).alias(
                "winners"
            )
        )
    )
    output_schema = (
        "page_id bigint, url string, text string, path string, by_consensus boolean"
    )
    return lookup_join(pages_with_host, consensus_paths, "host").mapInArrow(
        _extract_batches, output_schema
    )


def _extract_host(url_col: str) -> Column:
    return F.lower(F.regexp_extract(text_or_empty(url_col), _HOST_PATTERN, 1)).alias(
        "host"
    )


def _score_containers(page: Page) -> dict[Container, float]:
    """Score each container that has text, mainly by its non-link character count. Results are in document order.

    Text in the same container as a headline gets counted again, as a bonus that does not propagate to ancestors.
    """
    text_scores = Counter()
    for block in page.blocks:
        text_scores[block.container] += len(block.text) - 0.9 * block.link_chars
    headline_bonus = {
        block.container: text_scores[block.container]
        for block in page.blocks
        if block.heading == 1
    }
    for container in reversed(page.containers):
        if container.parent and container in text_scores:
            text_scores[container.parent] += (
                _SCORE_PROPAGATION_FACTOR * text_scores[container]
            )
    return {
        container: text_scores[container]
        * _SEMANTIC_TAG_WEIGHTS.get(container.tag, 1.0)
        + headline_bonus.get(container, 0.0)
        for container in page.containers
        if container in text_scores
    }


def _select_best_container(page: Page, votes: dict[int, int]) -> Container | None:
    scores = _score_containers(page)
    return max(
        scores,
        key=lambda container: (votes.get(container.path_key, 0), scores[container]),
        default=None,
    )


def _blocks_within(page: Page, roots: set[Container]) -> list[Block]:
    subtree_containers = set(roots)
    for container in page.containers:
        if container.parent in subtree_containers:
            subtree_containers.add(container)
    return [block for block in page.blocks if block.container in subtree_containers]


def _extract_article_text(page: Page, container: Container) -> str:
    """Join the text of all containers with the given container's path, since an article may span several of them.

    Anonymous layout elements share a path regardless of content, so one with multiple blocks is extracted on its own.
    """
    blocks = _blocks_within(page, {container})
    if container.step not in LAYOUT_TAGS or len(blocks) == 1:
        blocks = _blocks_within(
            page,
            {
                other
                for other in page.containers
                if other.path_key == container.path_key
            },
        )
    return "\n".join(
        block.text
        for block in [
            *_find_preceding_headline(page, blocks[0], container.parent),
            *blocks,
        ]
    )


def _find_preceding_headline(
    page: Page, first_block: Block, parent: Container | None
) -> list[Block]:
    """Return the nearest preceding headline in ``parent``, if any, unless the article already starts with a heading."""
    if first_block.heading:
        return []
    preceding_blocks = takewhile(lambda block: block is not first_block, page.blocks)
    return [
        block
        for block in preceding_blocks
        if block.heading == 1 and block.container is parent
    ][-1:]


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best_containers = (
            _select_best_container(parse_page(html.as_py()), {})
            for html in batch["html"]
        )
        path_keys = pa.array(
            [container and container.path_key for container in best_containers],
            pa.int64(),
        )
        yield pa.record_batch([batch["host"], path_keys], ["host", "path_key"])


def _extract_page(
    html: str, consensus_paths: Sequence[tuple[int, int]] | None
) -> tuple[str, str | None, bool]:
    page = parse_page(html)
    votes = dict(consensus_paths or ())
    if container := _select_best_container(page, votes):
        return (
            _extract_article_text(page, container),
            container.path,
            container.path_key in votes,
        )
    return "", None, False


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result_type = pa.struct(
        [("text", pa.string()), ("path", pa.string()), ("by_consensus", pa.bool_())]
    )
    for batch in batches:
        pages = zip(batch["html"], batch["winners"], strict=True)
        results = pa.array(
            [_extract_page(html.as_py(), paths.as_py()) for html, paths in pages],
            result_type,
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *results.flatten()],
            ["page_id", "url", *result_type.names],
        )
