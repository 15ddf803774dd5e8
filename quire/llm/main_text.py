"""Extract the main text from web pages, using per-host suffix arrays to detect boilerplate.

A site repeats its template on every page, regardless of how it is marked up. Each host's pages are tokenized
into streams of words and tags. In the suffix array of the concatenated streams, occurrences of an n-gram are
adjacent, which gives the number of distinct pages containing it. Blocks covered by n-grams that appear on a
large fraction of the host's pages are removed, leaving the article.

Ads and comments vary between pages, so frequency alone cannot detect them. They are filtered out by their
markup, or because they lie outside the element containing the longest unique text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from quire.llm import arrays
from quire.llm.frames import BATCH_BYTES, join_lookup, batched_udf, save
from quire.llm.html_blocks import ARTICLE, MAIN, Block, Page
from quire.operators.skew import get_broadcast_row_limit, skew_join

_HOST = "_quire_host"
_TEMPLATE = "_quire_template"
_HOST_IN_URL = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)"
# Boilerplate thresholds per block: fraction of words covered by the template, and fraction of characters in links.
_COVERED, _LINKED = 0.7, 0.5
# Weight multiplier for text that is marked up as the article or that follows the title.
_CONTENT_TRUST_FACTOR = 4


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying an n-gram of ``min_tokens`` words and tags as part of a host's template.

    The n-gram must appear on at least two pages and on at least ``share`` of the host's pages. Articles
    quote and syndicate each other, so the stricter ``article_pages`` and ``article_share`` thresholds apply
    inside an ``article`` element, or when removal would leave a page without text.
    """

    min_tokens: int = 6
    share: float = 0.3
    article_pages: int = 5
    article_share: float = 0.6

    def is_template(self, pages: Column, total: Column) -> Column:
        return (pages > 1) & (pages / total >= self.share)

    def applies_in_articles(self, pages: Column, total: Column) -> Column:
        return (pages >= self.article_pages) & (pages / total >= self.article_share)


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule(), *, shard_bytes: int = 2**22
) -> DataFrame:
    """Add each page's article as ``text``, one block per line, to a DataFrame with ``url`` and ``html``.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML yields
    an empty string. Duplicate pages are counted once, so duplicate rows keep their text. Pages without a
    host are extracted from markup alone. No ID column is required, and an existing ``text`` column is replaced.

    Hosts with more than ``shard_bytes`` of HTML are hash-partitioned into shards of about that size, each
    with its own suffix array. Sharding does not affect the result.
    """
    host = regexp_extract(lower("url"), _HOST_IN_URL, 1)
    pages = pages.drop(_TEMPLATE).withColumn(_HOST, xxhash64(host))
    ngrams = _find_template_ngrams(
        pages.filter(host != "").select(_HOST, "html"), rule, shard_bytes
    )
    templates = ngrams.groupBy(_HOST).agg(
        collect_list(struct("run", "in_articles")).alias(_TEMPLATE)
    )
    if ngrams.count() <= get_broadcast_row_limit(pages.sparkSession):
        pages = pages.join(broadcast(templates), _HOST, "left")
    else:
        packed = pages.select(
            _HOST, xxhash64("url", "html").alias("spread"), struct("*").alias("page")
        )
        pages = skew_join(packed, templates, [_HOST], "left").select(
            "page.*", _TEMPLATE
        )
    extract_udf = batched_udf(
        lambda html, template: _extract_article_texts(rule.min_tokens, html, template),
        "string",
    )
    return pages.withColumn("text", extract_udf("html", _TEMPLATE)).drop(
        _HOST, _TEMPLATE
    )


def _find_template_ngrams(
    pages: DataFrame, rule: TemplateRule, shard_bytes: int
) -> DataFrame:
    """Return each host's template n-gram hashes, at most its mean page length divided by ``rule.share``.

    Uses the SON algorithm (Savasere, Omiecinski and Navathe, 1995): an n-gram that is frequent across a host
    is also frequent in at least one shard, and so is reported. Each shard that omits it may still contain it
    on one page. A host is rescanned only if those uncounted pages could change the classification.
    """
    shard_counts = pages.groupBy(_HOST).agg(
        ceil(F.sum(octet_length("html")) / shard_bytes).alias("shards")
    )
    large_hosts = save(shard_counts.filter("shards > 1"), "large_hosts")
    partial_counts = _count_repeats_by_shard(
        pages, large_hosts, rule.min_tokens, rule.share
    ).groupBy(_HOST, "run")
    counts = save(
        partial_counts.agg(
            F.sum("pages").alias("pages"), count_if("abridged").alias("heard")
        ),
        "repeats",
    )
    host_totals = counts.filter("run IS NULL AND pages > 1").selectExpr(
        _HOST, "pages AS total", "heard AS abridged"
    )

    min_pages = col("pages")
    max_pages = expr("pages + abridged - heard")
    total = col("total")
    same_scope = rule.applies_in_articles(min_pages, total) == rule.applies_in_articles(
        max_pages, total
    )
    ngrams = save(
        join_lookup(
            counts.filter("run IS NOT NULL"), save(host_totals, "host_sizes"), [_HOST]
        )
        .filter(rule.is_template(max_pages, total))
        .select(
            _HOST,
            "run",
            "total",
            "pages",
            (rule.is_template(min_pages, total) & same_scope).alias("settled"),
        ),
        "templates",
    )
    ambiguous = ngrams.filter("NOT settled").drop("pages")
    if not ambiguous.isEmpty():
        rescan_pages = join_lookup(
            pages, save(ambiguous.select(_HOST).distinct(), "doubtful_hosts"), [_HOST]
        )
        partial_counts = join_lookup(
            _count_repeats_by_shard(rescan_pages, large_hosts, rule.min_tokens, 0),
            ambiguous,
            [_HOST, "run"],
        )
        exact_counts = partial_counts.groupBy(ambiguous.columns).agg(
            F.sum("pages").alias("pages")
        )
        ngrams = ngrams.filter("settled").unionByName(
            save(exact_counts.filter(rule.is_template(min_pages, total)), "recounted")
        )
    return ngrams.select(
        _HOST, "run", rule.applies_in_articles(min_pages, total).alias("in_articles")
    )


def _count_repeats_by_shard(
    pages: DataFrame, large_hosts: DataFrame, length: int, min_support: float
) -> DataFrame:
    """Apply :func:`_count_repeated_ngrams` to each shard. Duplicate pages hash to the same shard."""
    streams = pages.mapInArrow(_tokenize_pages, f"{_HOST} long, stream binary")
    shard_id = pmod(xxhash64("stream"), col("shards")).alias("shard")
    sharded = join_lookup(streams, large_hosts, [_HOST], "left").select(
        _HOST, "stream", shard_id
    )
    schema = f"{_HOST} long, run long, pages long, abridged boolean"
    return sharded.groupBy(_HOST, "shard").applyInArrow(
        lambda shard: _count_repeated_ngrams(length, min_support, shard), schema
    )


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's compressed token stream, deduplicating within the task to reduce shuffle volume."""
    compressor = zstandard.ZstdCompressor(level=1)
    seen = set()
    for batch in batches:
        for chunk in arrays.iter_batch_slices(
            arrays.value_lengths(batch["html"]), BATCH_BYTES
        ):
            hosts, streams = [], []
            for host, html in zip(
                batch[_HOST][chunk].to_pylist(), batch["html"][chunk].to_pylist()
            ):
                tokens = Page(html).tokens.encode()
                if (dedup_key := (host, xxhash.xxh3_128_intdigest(tokens))) not in seen:
                    seen.add(dedup_key)
                    hosts.append(host)
                    streams.append(compressor.compress(tokens))
            yield pa.record_batch(
                {
                    _HOST: pa.array(hosts, pa.int64()),
                    "stream": pa.array(streams, pa.binary()),
                }
            )


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions and their ranks, sorted by the first ``depth`` symbols and then by position."""
    ranks, prefix_length = symbols, 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.concatenate(
            [ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)]
        )
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
        prefix_length = prefix_length + step
    entries = np.sort(ranks << 32 | np.arange(len(ranks)))
    return entries & 2**32 - 1, entries >> 32


def _count_repeated_ngrams(
    length: int, min_support: float, shard: pa.Table
) -> pa.Table:
    """Return page counts for n-grams on multiple pages of a shard, plus a null ``run`` row with the page total.

    An unsharded host has a null shard ID. A shard of a larger host also reports single-page n-grams if one
    page is enough to reach ``min_support``, and otherwise flags its output as ``abridged``.
    """
    streams = [
        zstandard.decompress(stream) for stream in shard["stream"].unique().to_pylist()
    ]
    tokens = arrays.TokenizedTexts.split(pa.array(streams, pa.binary()))
    positions, ranks = build_suffix_array(tokens.codes(), length)
    page_ids = arrays.segment_ids(np.diff(tokens.bounds))[positions]
    in_bounds = positions + length <= tokens.bounds[page_ids + 1]
    positions = positions[in_bounds]
    ranks = ranks[in_bounds]
    page_ids = page_ids[in_bounds]
    group_starts = np.flatnonzero(arrays.is_run_start(ranks))
    page_counts = np.add.reduceat(
        arrays.is_run_start(ranks, page_ids), group_starts, dtype=np.int64
    )
    is_sharded = shard["shard"][0].is_valid
    is_small = 1 / len(streams) >= min_support
    keep_mask = (page_counts > 1) | (is_sharded and is_small)
    ngram_starts = positions[group_starts[keep_mask]]
    hashes = arrays.hash_slices(
        tokens.data, tokens.starts[ngram_starts], tokens.starts[ngram_starts + length]
    ).view(np.int64)
    hashes = pa.chunked_array([hashes, pa.nulls(1, pa.int64())])
    page_counts = np.append(page_counts[keep_mask], len(streams))
    host = pa.repeat(shard[_HOST][0], len(hashes))
    is_pruned = pa.repeat(is_sharded and not is_small, len(hashes))
    return pa.table(
        {_HOST: host, "run": hashes, "pages": page_counts, "abridged": is_pruned}
    )


def _extract_article_texts(
    length: int, htmls: pa.Array, templates: pa.Array
) -> pa.Array:
    pages = list(map(Page, htmls.to_pylist()))
    tokens = arrays.TokenizedTexts.split(
        pa.array([page.tokens for page in pages], pa.string())
    )
    hashes = np.split(tokens.hashes(length).view(np.int64), tokens.bounds[1:])
    content_blocks = map(
        partial(_filter_content_blocks, length),
        pages,
        hashes,
        (template.values for template in templates),
    )
    return pa.array(
        [
            "\n".join(block.text for block in _select_article_blocks(blocks))
            for blocks in content_blocks
        ],
        pa.string(),
    )


def _filter_content_blocks(
    length: int, page: Page, runs: np.ndarray, template: pa.Array | None
) -> list[Block]:
    """Filter out link-heavy blocks and blocks covered by the template. ``runs`` holds one n-gram hash per token."""

    def drop_template_blocks(hashes: np.ndarray) -> list[Block]:
        starts = np.flatnonzero(np.isin(runs, hashes))
        coverage = arrays.lengths_to_offsets(
            arrays.span_coverage(len(runs) + length, starts, starts + length) > 0
        )
        return [
            b
            for b in blocks
            if coverage[b.stop] - coverage[b.start] < _COVERED * (b.stop - b.start)
        ]

    blocks = [
        block
        for block in page.blocks
        if block.zone == ARTICLE or block.linked <= _LINKED * len(block.text)
    ]
    if template is None:
        return blocks
    template_hashes, in_articles = (
        field.to_numpy(zero_copy_only=False) for field in template.flatten()
    )
    non_template = set(drop_template_blocks(template_hashes))
    candidates = drop_template_blocks(template_hashes[in_articles])
    content_blocks = [
        block for block in candidates if block.zone == ARTICLE or block in non_template
    ]
    return (
        content_blocks
        or candidates
        or [block for block in blocks if block.zone == ARTICLE]
    )


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select blocks marked up as the article, falling back to the title and the element range with the most text."""
    for zone in (ARTICLE, MAIN):
        zone_blocks = [block for block in blocks if block.zone >= zone]
        if any(
            block.tag == "h1" for block in zone_blocks
        ) or _CONTENT_TRUST_FACTOR * _size(zone_blocks) >= _size(blocks):
            if zone == ARTICLE:
                # If any article element has a title, treat the untitled ones as teasers or comments.
                titled_articles = {
                    block.story for block in zone_blocks if block.tag == "h1"
                }
                return [
                    block
                    for block in zone_blocks
                    if block.story in titled_articles or not titled_articles
                ]
            blocks = zone_blocks
    title_idx = next(
        (i for i, block in enumerate(blocks) if block.tag == "h1"), len(blocks)
    )
    weights = Counter()
    after_title = {block.holder for block in blocks[title_idx + 1 : title_idx + 3]}
    for block in blocks:
        weights[block.holder] += len(block.text) * (
            _CONTENT_TRUST_FACTOR if block.holder in after_title else 1
        )
    best_kind = max(weights, key=weights.get).kind
    containers = [container for container in weights if container.kind == best_kind]
    start = min(container.start for container in containers)
    stop = max(container.stop for container in containers)
    return [
        block
        for i, block in enumerate(blocks)
        if block.start < stop and (block.start >= start or i == title_idx)
    ]


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
