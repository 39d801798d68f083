"""Training the extractor on a table of labelled pages, and running it over a crawl."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, xxhash64

from tallyloom.llm.documents import text_or_empty
from tallyloom.llm.extraction.crf import ChainCrf, fit_crf
from tallyloom.llm.extraction.dom import Block, join_blocks_into_lines
from tallyloom.llm.extraction.features import STEP_KINDS, extract_page_features
from tallyloom.llm.tables import take_sample

EXAMPLE_SCHEMA = "lot long, size long, features array<array<string>>, steps array<long>, labels array<boolean>"


def train_extractor(
    labelled: DataFrame, max_pages: int = 2000, max_blocks: int = 100_000
) -> ChainCrf:
    """Fit the model to a random sample of pages that have their main `text` beside their `html`.

    The sample has at most `max_pages` whole pages and `max_blocks` blocks in all. The main text holds one
    block per line. A null text marks nothing as main, and a page without blocks is no example. Without any
    example the model extracts nothing.
    """
    pages = labelled.select(
        xxhash64("html", "text").alias("lot"),
        _html_or_empty().alias("html"),
        text_or_empty().alias("text"),
    )
    examples = take_sample(
        pages.mapInArrow(_label_blocks, EXAMPLE_SCHEMA), max_pages, max_blocks
    ).to_pydict()
    return fit_crf(
        examples["features"], examples["steps"], examples["labels"], STEP_KINDS
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """The pages with the column `text`: the blocks of their `html` that the model labels as main, one per line.

    Character references are decoded, and within a block all white space and `<br>` become single spaces.
    Scripts, styles, form controls and hidden elements hold no text.

    A null or empty page, like one without an article, gives the empty text. Time is linear in the size of
    a page, however deep it nests. Every row is read by itself, so repeated rows pass through and no rows give
    no rows. A column named `text` is replaced, and all others are kept.
    """

    @arrow_udf("string")
    def main_texts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in htmls], pa.string()
        )

    return pages.withColumn("text", main_texts(_html_or_empty()))


def extract_page_text(html: str, model: ChainCrf) -> str:
    """The main text of one page."""
    page = extract_page_features(html)
    return "\n".join(
        join_blocks_into_lines(
            compress(page.blocks, model.viterbi(page.features, page.steps))
        )
    )


def derive_block_labels(blocks: list[Block], text: str) -> list[bool]:
    """Which blocks make up a main text. Order tells a headline from its copy in a menu.

    A line of the page counts whole, or else without the inline elements that stand out in it.
    """
    wanted = [" ".join(line.split()) for line in text.split("\n")]
    offered = []
    known = set(wanted)
    for _, line in groupby(blocks, lambda block: block.line):
        whole = list(line)
        offered.append(
            whole
            if join_blocks_into_lines(whole)[0] in known
            else [b for b in whole if not b.element.is_inline]
        )
    texts = ["".join(join_blocks_into_lines(line)) for line in offered]
    matches = SequenceMatcher(None, texts, wanted, autojunk=False).get_matching_blocks()
    main = {
        id(block)
        for start, _, count in matches
        for line in offered[start : start + count]
        for block in line
    }
    return [id(block) in main for block in blocks]


def _html_or_empty() -> Column:
    return make_valid_utf8(coalesce("html", lit("")))


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            page = extract_page_features(row["html"])
            if labels := derive_block_labels(page.blocks, row["text"]):
                drawn = {"lot": row["lot"], "size": len(labels)}
                examples.append(
                    drawn
                    | {"features": page.features, "steps": page.steps, "labels": labels}
                )
        if examples:
            yield pa.RecordBatch.from_pylist(examples)
