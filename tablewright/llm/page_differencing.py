"""Main text extraction that diffs each web page against the nearest page on the same host.

Pages with adjacent paths most likely share a template, so lines that appear in both in the same order are
boilerplate. Diffing alone misses boilerplate that varies between pages, and would remove a paragraph that two
articles happen to share. Markup takes precedence wherever it resolves these cases (see ``html_lines``).
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import (
    nest_columns,
    text_or_empty,
    unnest_columns,
    with_struct_fields,
)
from tablewright.llm.html_lines import extract_content_lines
from tablewright.llm.neighbours import with_neighbours
from tablewright.llm.url_filter import parse_host_and_path

_LINES_TYPE = pa.list_(pa.struct([("text", pa.string()), ("certain", pa.bool_())]))


def extract_main_text(
    pages: DataFrame,
    max_overlap: float = 0.9,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with ``text``: each page's main content blocks in page order, one per line.

    Each page is compared with whichever of its two neighbours in path order has the longer common path prefix; ties
    go to the earlier one. A neighbour is skipped as a duplicate if it has the same path or shares more than
    ``max_overlap`` of the text. A page with no usable neighbour, such as one with a null or malformed URL, keeps all
    lines that pass the markup filter.

    Null or empty HTML yields empty text, and long pages are not truncated. Duplicate rows are preserved, and empty
    input yields empty output. Other input columns are preserved, except one named ``text``. The extracted lines are
    shuffled once and the HTML is never shuffled; large hosts are spread across tasks.
    """

    @F.arrow_udf("array<struct<text: string, certain: boolean>>")
    def parse_lines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                [
                    (line.text, line.certain)
                    for line in extract_content_lines(html.as_py())
                ]
                for html in htmls
            ],
            _LINES_TYPE,
        )

    @F.arrow_udf("array<int>")
    def find_shared_lines(
        outlines: pa.Array, prev_outlines: pa.Array, next_outlines: pa.Array
    ) -> pa.Array:
        triples = (
            [outline.as_py() for outline in triple]
            for triple in zip(outlines, prev_outlines, next_outlines)
        )
        return pa.array(
            [
                _find_template_lines(page, neighbours, max_overlap)
                for page, *neighbours in triples
            ],
            pa.list_(pa.int32()),
        )

    lines = parse_lines(F.make_valid_utf8(text_or_empty(html_column)))
    nested = nest_columns(
        pages,
        without=html_column,
        **parse_host_and_path(text_or_empty(url_column)),
        lines=lines
    )
    outline = F.struct(
        "host",
        "path",
        F.transform("lines", lambda line: F.xxhash64(line.text)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line.text)).alias("lengths"),
    )
    nested = nested.withColumns(
        {"tie": F.xxhash64(F.to_json("row")), "outline": outline}
    )
    paired = with_neighbours(nested, ["host", "path", "tie"], "outline")
    aligned = with_struct_fields(
        paired,
        F.struct(find_shared_lines("outline", "previous", "next").alias("shared")),
    )
    boilerplate_indices = F.filter("shared", lambda i: ~F.col("lines")[i].certain)
    content_indices = F.array_except(
        F.transform("lines", lambda _, i: i), boilerplate_indices
    )
    return unnest_columns(
        aligned,
        text=F.array_join(
            F.transform(content_indices, lambda i: F.col("lines")[i].text), "\n"
        ),
    )


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory (Hirschberg 1975)."""
    min_length = min(len(left), len(right))
    if (left[:min_length] == right[:min_length]).all():
        return list(range(min_length))
    if len(left) == 1:
        return [0] if left[0] in right else []
    mid = len(left) // 2
    split = int(
        (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    second_half = [
        mid + i for i in longest_common_subsequence(left[mid:], right[split:])
    ]
    return longest_common_subsequence(left[:mid], right[:split]) + second_half


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _find_template_lines(
    page: dict, neighbours: list[dict], max_overlap: float
) -> list[int]:
    """Return the indices of the lines that a page shares with its nearest non-duplicate neighbour."""
    candidates = [
        other
        for other in neighbours
        if other["host"] == page["host"] != "" and other["path"] != page["path"]
    ]
    for other in sorted(
        candidates,
        key=lambda other: -len(os.path.commonprefix([page["path"], other["path"]])),
    ):
        common_hashes = set(page["hashes"]).intersection(other["hashes"])
        indices = [i for i, h in enumerate(page["hashes"]) if h in common_hashes]
        page_hashes, other_hashes = (
            np.array([h for h in side["hashes"] if h in common_hashes])
            for side in (page, other)
        )
        shared_indices = [
            indices[i] for i in longest_common_subsequence(page_hashes, other_hashes)
        ]
        if sum(page["lengths"][i] for i in shared_indices) <= max_overlap * sum(
            page["lengths"]
        ):
            return shared_indices
    return []
