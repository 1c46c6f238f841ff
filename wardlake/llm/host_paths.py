"""Extract the main text of web pages using per-host consensus on container paths.

Scoring a page in isolation fails when its article is short and another element is long. Pages on the same host share a
template, however, so each page votes for the tag-and-class path of its best container. A second pass then extracts
text from every page using its host's winning paths.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from wardlake.entities import to_ddl
from wardlake.functions.columns import coalesce_zero
from wardlake.llm.frames import Columns, map_batches
from wardlake.llm.html_outline import Outline
from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import Materialized, snapshot

_ROOT_PATH = Outline(None).root.path

# A boilerplate path has at most this many distinct texts, or exceeds this link density on most pages.
_FEW_TEXTS, _LINK_SHARE = 8, 0.4
# A reader comment path starts with a byline on at least this fraction of the pages that contain it.
_SIGNED_SHARE = 0.9

_PATH_FEATURES_SCHEMA = {
    "checksum": "long",
    "link_share": "double",
    "vote": "boolean",
    "named": "boolean",
    "signed": "boolean",
    "thread": "boolean",
}
_VOTE_SCHEMA = {
    "host": "string",
    "path": "string",
    "page": "long",
    **_PATH_FEATURES_SCHEMA,
}


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    *,
    min_votes: int = 3,
    min_share: float = 0.05,
) -> DataFrame:
    """Return each page's article text and its path as ``page_id, url, text, n_chars, path, by_consensus``.

    The text contains the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed, as is host-level boilerplate (``fixtures``): elements found on many pages that always show one of a few
    texts, have a high link density, or repeat with a leading byline, as reader comments do regardless of class name.

    A path wins if it gets at least ``min_votes`` votes from at least ``min_share`` of its host's pages. Duplicate
    pages vote once. If a page contains several winning paths, those with a headline and paragraphs take priority,
    followed by vote count and then path name. A page with no winning path, or whose URL has no host, falls back to its
    own best container.

    Null or empty HTML yields empty text, and long pages are not truncated. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    url = pages[url_col].cast("string")
    pages = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        url.alias("url"),
        extract_host(url).alias("host"),
        pages[html_col].cast("string").cast("binary").alias("html"),
    )
    votes_df = map_batches(
        pages.where("host != ''").select("host", "html"),
        _compute_path_votes,
        to_ddl(_VOTE_SCHEMA),
        "html",
    )
    consensus = _compute_host_consensus(votes_df, min_votes, min_share)
    enriched_df = salted_join(
        pages, consensus, ["host"], "left", spread_by=["page_id", "url"]
    )
    output_schema = "page_id long, url string, text string, n_chars long, path string, by_consensus boolean"
    return map_batches(enriched_df, _extract_batch, output_schema, "html")


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or leading "www.", or an empty string if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]{0,253})"
    return regexp_extract(lower(coalesce(url, lit(""))), pattern, 1)


def _compute_host_consensus(
    votes_df: DataFrame, min_votes: int, min_share: float
) -> Materialized:
    """Compute each host's content paths (``winners``, best first) and boilerplate paths (``fixtures``).

    The result's ``count`` is the total number of these paths, not the number of rows.
    """
    deduplicated_df = votes_df.groupBy("host", "path", "page").agg(
        *(F.max(name).alias(name) for name in _PATH_FEATURES_SCHEMA)
    )
    distinct_texts = approx_count_distinct("checksum")
    is_repetitive = distinct_texts.between(1, _FEW_TEXTS) & (
        count("checksum") >= min_votes * distinct_texts
    )
    is_link_heavy = 2 * count_if(col("link_share") > _LINK_SHARE) > count("checksum")
    is_comment_thread = (count_if("thread") >= min_votes) & (
        count_if("signed") >= _SIGNED_SHARE * count("*")
    )
    path_stats = deduplicated_df.groupBy("host", "path").agg(
        count("*").alias("pages"),
        count_if("vote").alias("votes"),
        (
            is_comment_thread | ((is_repetitive | is_link_heavy) & ~bool_or("named"))
        ).alias("stock"),
    )
    path_stats = snapshot(path_stats.where(col("pages") >= min_votes))
    host_stats = path_stats.derive(
        path_stats.rows.where(col("path") == _ROOT_PATH).selectExpr(
            "host", "pages AS host_pages"
        )
    )

    votes = col("votes")
    pages = col("pages")
    host_pages = col("host_pages")
    is_boilerplate = col("stock") & (pages >= min_share * host_pages)
    is_winner = (
        ~is_boilerplate & (votes >= min_votes) & (votes >= min_share * host_pages)
    )
    sort_key = struct(-votes, "path")
    consensus_df = (
        salted_join(path_stats.rows, host_stats, ["host"], spread_by=["path"])
        .where(is_winner | is_boilerplate)
        .groupBy("host")
        .agg(
            sort_array(collect_list(when(is_winner, sort_key)))["path"].alias(
                "winners"
            ),
            collect_list(when(is_boilerplate, col("path"))).alias("fixtures"),
        )
    )
    materialized = snapshot(
        consensus_df, paths=coalesce_zero(F.sum(size("winners") + size("fixtures")))
    )
    return replace(materialized, count=materialized.metrics["paths"])


def _parse_outline(html: bytes | None) -> Outline:
    return Outline((html or b"").decode("utf-8-sig", errors="replace"))


def _compute_path_votes(pages: pa.RecordBatch) -> Columns:
    """Return one row of features per page and path.

    ``named`` flags the root, article-like names and article headlines, whose text may repeat without being boilerplate.
    """
    rows = []
    for page in pages.to_pylist():
        outline = _parse_outline(page["html"])
        best = outline.best()
        for path, parts in outline.parts.items():
            checksum = sum(part.checksum for part in parts) or None
            link_share = sum(part.link_characters for part in parts) / (
                sum(part.characters for part in parts) or 1
            )
            vote = best in parts and best.characters > best.link_characters
            named = path == _ROOT_PATH or any(
                part.appeal > 1 or (part.tag == "h1" and part.in_article)
                for part in parts
            )
            features = (
                checksum,
                link_share,
                vote,
                named,
                all(part.signed for part in parts),
                path in outline.threads,
            )
            rows.append(
                (page["host"], path, outline.root.checksum + best.checksum, *features)
            )
    return dict(zip(_VOTE_SCHEMA, zip(*rows)))


def _extract_batch(pages: pa.RecordBatch) -> Columns:
    rows = []
    for page in pages.to_pylist():
        outline, boilerplate_paths = _parse_outline(page["html"]), set(
            page["fixtures"] or ()
        )
        container_paths = {container.path for container in outline.containers}
        article_paths = {
            container.path for container in outline.containers if container.is_headed
        }
        consensus_path = next(
            (
                path
                for paths in (article_paths, container_paths)
                for path in page["winners"] or ()
                if path in paths
            ),
            None,
        )
        if consensus_path is None:
            boilerplate_paths |= outline.threads
        path = consensus_path or outline.best(boilerplate_paths).path
        text = outline.text_under(path, boilerplate_paths)
        rows.append(
            (
                page["page_id"],
                page["url"],
                text,
                len(text),
                path,
                consensus_path is not None,
            )
        )
    return dict(
        zip(("page_id", "url", "text", "n_chars", "path", "by_consensus"), zip(*rows))
    )
