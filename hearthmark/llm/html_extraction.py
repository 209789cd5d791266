"""Extract the main text of HTML pages by removing the template lines they share with neighbouring pages.

Pages with adjacent URLs on the same host nearly always use the same template. Their lines are aligned by longest
common subsequence, and the aligned lines are removed from both. Markup handles the two cases this comparison misses:
boilerplate that varies between pages, such as adverts and comments, is removed when labelled as such, and text inside
a marked article is kept even if a neighbouring page quotes it.

Pages are parsed once. Only line hashes are sorted, using range partitioning to spread a large host over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
)
from xxhash import xxh3_64_intdigest

from hearthmark.functions.sql import let
from hearthmark.llm.html_lines import Line, Page, Region
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_contents,
    rows_of,
    materialize_table,
    sanitize_text,
)
from hearthmark.llm.urls import extract_host, extract_path
from hearthmark.operators.scan import with_last_preceding_row
from hearthmark.operators.skew import join_lookup

# A page outline has one entry for the title, followed by one per line. Boilerplate lines have size 0.
_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("size", "<u4"), ("deletable", "?")])


def longest_common_subsequence(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of a longest common subsequence in both arrays, using Hirschberg's linear-space algorithm."""
    mask_a = np.zeros(len(a), bool)
    mask_b = np.zeros(len(b), bool)
    common = set(a.tolist()) & set(b.tolist())
    stack = (
        [
            [
                np.flatnonzero([value in common for value in seq.tolist()])
                for seq in (a, b)
            ]
        ]
        if common
        else []
    )
    while stack:
        rows, columns = stack.pop()
        for step in (1, -1):
            min_len = min(len(rows), len(columns))
            match_len = np.argmin(
                np.append(
                    a[rows[::step][:min_len]] == b[columns[::step][:min_len]], False
                )
            )
            mask_a[rows[::step][:match_len]], mask_b[columns[::step][:match_len]] = (
                True,
                True,
            )
            rows = rows[::step][match_len:][::step]
            columns = columns[::step][match_len:][::step]
        if len(rows) == 1 and len(matches := columns[b[columns] == a[rows[0]]]):
            mask_a[rows[0]], mask_b[matches[0]] = True, True
        elif len(rows) > 1 and len(columns):
            upper, lower = np.array_split(rows, 2)
            forward = _lcs_lengths(a[upper], b[columns])
            backward = _lcs_lengths(a[lower[::-1]], b[columns[::-1]])
            split = np.argmax(forward + backward[::-1])
            stack += [(upper, columns[:split]), (lower, columns[split:])]
    return mask_a, mask_b


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    lengths = np.zeros(len(b) + 1, np.int32)
    for value in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == value))
        )
    return lengths


def _find_template_lines(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the template lines to remove from each of two outlines.

    Near-duplicate pages share content as well as a template, so no lines are returned for them. A pair counts as
    near-duplicate if almost no unique text would remain, or if the titles match and the text is mostly the same.
    """
    pages = first[1:], second[1:]
    masks = longest_common_subsequence(pages[0]["hash"], pages[1]["hash"])
    unique_ratios = [
        page["size"][~mask].sum() / max(page["size"].sum(), 1)
        for page, mask in zip(pages, masks, strict=True)
    ]
    same_title = first[0]["size"] > 0 and first[0]["hash"] == second[0]["hash"]
    if min(unique_ratios) == 0 or max(unique_ratios) < (0.25 if same_title else 0.05):
        return [np.empty(0, np.int64)] * 2
    return [
        np.flatnonzero(mask & page["deletable"])
        for page, mask in zip(pages, masks, strict=True)
    ]


def _is_boilerplate(line: Line, has_article: bool) -> bool:
    """Return whether a non-article line is labelled as boilerplate, is mostly links, or is outside a marked article."""
    if line.region == Region.ARTICLE:
        return False
    return (
        line.region == Region.FURNITURE
        or line.mostly_links
        or (has_article and line.region == Region.UNMARKED)
    )


def _parse_pages(sources: pa.Array) -> Columns:
    texts, outlines, boilerplate = [], [], []
    for page in map(Page, sources.to_pylist()):
        has_article = any(
            line.region in (Region.ARTICLE, Region.INSET) for line in page.lines
        )
        boilerplate.append(
            [
                index
                for index, line in enumerate(page.lines)
                if _is_boilerplate(line, has_article)
            ]
        )
        entries = [
            (page.title, False),
            *((line.text, line.region != Region.ARTICLE) for line in page.lines),
        ]
        outline = np.array(
            [
                (xxh3_64_intdigest(text.encode()), len(text), deletable)
                for text, deletable in entries
            ],
            _OUTLINE_DTYPE,
        )
        outline["size"][1:][boilerplate[-1]] = 0
        texts.append("\n".join(line.text for line in page.lines))
        outlines.append(outline.tobytes())
    return [texts, outlines, boilerplate]


def _compare_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        row_ids, template_lines = [], []
        for left_id, left, right_id, right in rows_of(batch):
            matches = _find_template_lines(
                np.frombuffer(left, _OUTLINE_DTYPE),
                np.frombuffer(right, _OUTLINE_DTYPE),
            )
            row_ids += [
                row_id
                for row_id, lines in zip((left_id, right_id), matches, strict=True)
                if len(lines)
            ]
            template_lines += [lines.tolist() for lines in matches if len(lines)]
        yield [row_ids, template_lines]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, one line per block, in page order.

    ``shared_lines`` counts lines removed by page comparison; ``marked_lines`` counts further lines removed by markup.

    Each page is compared with the previous and next page on its host in URL order, with ties broken by id. A page with
    no URL, no neighbour, or only duplicate neighbours is cleaned using markup alone. Null or empty HTML yields empty
    text, and long pages are not truncated. Duplicate rows are preserved, other columns are ignored, and empty input
    yields an empty result.
    """
    parsed_schema = "text string, outline binary, furniture array<int>"
    parsed = map_contents(
        pages.select("page_id", "url", sanitize_text("html")),
        _parse_pages,
        parsed_schema,
    )
    indexed = materialize_table(
        parsed.withColumn("row", monotonically_increasing_id()), "zstd"
    )

    url = col("url")
    keyed = indexed.select(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "page_id",
        "row",
        "outline",
    )
    paired = with_last_preceding_row(
        keyed.where("host != ''"),
        ["host"],
        ["path", "page_id", "row"],
        ["outline"],
        "other",
    )
    pairs = paired.where("other IS NOT NULL").selectExpr(
        "row", "outline", "other.row AS other_row", "other.outline AS other_outline"
    )
    template = map_batches(
        pairs, _compare_outlines, "row bigint, lines array<int>"
    ).groupBy("row")
    joined = join_lookup(
        indexed,
        template.agg(flatten(collect_list("lines")).alias("shared")),
        ["row"],
        "left",
    )

    shared_sql = "array_distinct(coalesce(shared, array()))"
    body_sql = f"transform(array_except(sequence(0, size(lines) - 1), concat({shared_sql}, furniture)), at -> lines[at])"
    return joined.selectExpr(
        "page_id",
        "url",
        f"array_join({let('lines', 'split(text, chr(10))', body_sql)}, chr(10)) AS text",
        f"size({shared_sql}) AS shared_lines",
        f"size(array_except(furniture, {shared_sql})) AS marked_lines",
    )
