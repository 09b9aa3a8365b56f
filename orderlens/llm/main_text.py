"""The main text of web pages, without what surrounds it.

A page is a row of flat text blocks.  For each block a decision tree sees how
many words it has, how many of them are links, the same of the blocks before and
after it, and what the markup says about its place.  The tree is trained on a
small table of labelled blocks and then applied as a plain SQL expression.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.page_blocks import page_blocks
from orderlens.llm.tables import free_name

FEATURES = (
    "words", "links", "section", "heading", "words_before", "links_before", "words_after", "links_after",
)
_DEPTH = 8

# Labelled blocks, a row of them for each page: words, percent of the words in links, kind of section (-2 surely
# aside, -1 aside by name, 0 unknown, 1 main), heading or not, and whether the block is main text.
LABELLED_PAGES = (
    # An article between menu, advert and footer.
    ((1, 100, -2, 0, 0), (2, 100, -2, 0, 0), (9, 0, -2, 0, 0), (8, 0, 1, 1, 1), (70, 2, 1, 0, 1), (4, 0, 1, 0, 1), (14, 0, -2, 0, 0)),
    # Short articles, and an article with lists of links.
    ((1, 100, -2, 0, 0), (40, 0, -2, 0, 0), (2, 0, 1, 1, 1), (1, 0, 1, 0, 1), (30, 0, -2, 0, 0)),
    ((5, 0, 1, 1, 1), (3, 100, 1, 0, 1), (12, 100, 1, 0, 1), (1, 100, 1, 0, 1), (55, 10, 1, 0, 1), (60, 0, -2, 0, 0), (80, 3, -2, 0, 0)),
    # Long comments and notices beside a main text.
    ((35, 5, -1, 0, 0), (7, 0, 1, 1, 1), (120, 0, 1, 0, 1), (6, 0, -2, 1, 0), (45, 0, -2, 0, 0), (90, 0, -2, 0, 0), (3, 100, -1, 0, 0)),
    ((60, 0, -1, 0, 0), (25, 40, -1, 0, 0), (4, 0, -1, 1, 0), (15, 0, 1, 0, 1), (15, 0, 1, 0, 1), (8, 0, -1, 0, 0)),
    # What surrounds the main text can be of any length.
    ((2, 0, -2, 0, 0), (11, 0, -2, 0, 0), (16, 0, -2, 0, 0), (18, 5, -2, 0, 0), (22, 0, -2, 1, 0), (28, 0, -1, 0, 0), (38, 0, -2, 0, 0),
     (17, 0, 1, 0, 1), (50, 0, -2, 0, 0), (65, 2, -2, 0, 0), (19, 0, -1, 0, 0), (110, 0, -2, 0, 0), (150, 0, -1, 0, 0), (16, 0, -1, 0, 0)),
    ((21, 0, -1, 0, 0), (33, 0, -1, 0, 0), (44, 0, -1, 1, 0), (75, 0, -1, 0, 0), (14, 0, 1, 1, 1), (24, 60, 1, 0, 1), (33, 0, -2, 0, 0),
     (17, 0, -2, 0, 0), (15, 0, -2, 0, 0), (26, 0, -2, 0, 0), (85, 0, -2, 0, 0), (20, 0, -2, 0, 0), (19, 0, -2, 0, 0)),
    # So can the blocks of an article, and those beside them.
    ((90, 0, -2, 0, 0), (2, 0, 1, 1, 1), (1, 0, 1, 0, 1), (2, 0, 1, 0, 1), (140, 0, 1, 0, 1), (12, 0, 1, 0, 1), (1, 0, 1, 0, 1), (60, 0, 1, 0, 1),
     (3, 0, 1, 1, 1), (250, 1, 1, 0, 1), (25, 0, 1, 0, 1), (5, 0, 1, 0, 1)),
    ((30, 0, 1, 0, 1), (45, 0, 1, 0, 1), (80, 0, 1, 0, 1), (18, 0, 1, 0, 1), (11, 0, 1, 0, 1), (100, 0, 1, 0, 1), (35, 0, 1, 0, 1),
     (2, 0, 1, 0, 1), (65, 0, 1, 0, 1), (22, 0, 1, 0, 1), (2, 100, 1, 0, 1), (13, 0, 1, 0, 1)),
    # Pages that name no sections: only words and links tell.
    ((1, 100, 0, 0, 0), (2, 100, 0, 0, 0), (1, 100, 0, 0, 0), (6, 0, 0, 1, 1), (48, 0, 0, 0, 1), (65, 4, 0, 0, 1), (9, 0, 0, 0, 1),
     (52, 0, 0, 0, 1), (7, 30, 0, 0, 0), (2, 100, 0, 0, 0), (5, 0, 0, 0, 0)),
    ((3, 100, 0, 0, 0), (4, 0, 0, 0, 0), (9, 0, 0, 1, 1), (22, 0, 0, 0, 1), (31, 6, 0, 0, 1), (4, 0, 0, 1, 1), (27, 0, 0, 0, 1),
     (40, 0, 0, 0, 1), (3, 0, 0, 0, 0), (2, 100, 0, 0, 0), (8, 75, 0, 0, 0)),
    ((10, 90, 0, 0, 0), (3, 0, 0, 1, 0), (2, 100, 0, 0, 0), (3, 100, 0, 0, 0), (6, 100, 0, 0, 0), (11, 0, 0, 1, 1), (90, 1, 0, 0, 1),
     (33, 12, 0, 0, 1), (12, 0, 0, 0, 1), (75, 0, 0, 0, 1), (20, 85, 0, 0, 0), (4, 50, 0, 0, 0), (6, 0, 0, 0, 0)),
    ((2, 0, 0, 0, 0), (2, 100, 0, 0, 0), (18, 0, 0, 0, 1), (24, 0, 0, 0, 1), (19, 0, 0, 0, 1), (1, 100, 0, 0, 0), (3, 0, 0, 0, 0)),
)


def _with_neighbours(words: list[int], links: list[float]) -> dict[str, list[float]]:
    """Words and link shares of the blocks before and after, 0 at the ends."""
    return {
        "words_before": [0, *words][:len(words)], "links_before": [0.0, *links][:len(links)],
        "words_after": [*words, 0][1:], "links_after": [*links, 0.0][1:],
    }


def train_block_tree(spark: SparkSession, pages=LABELLED_PAGES) -> str:
    """A decision tree over labelled blocks, as an SQL condition on a struct
    ``b`` with the fields in ``FEATURES``."""
    rows = []
    for page in pages:
        words, links, sections, headings, labels = zip(*page)
        beside = _with_neighbours(list(words), list(links))
        columns = [words, links, sections, headings, *(beside[c] for c in FEATURES[4:])]
        rows += [(float(y), Vectors.dense(*x)) for y, *x in zip(labels, *columns)]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=_DEPTH, maxBins=len(rows), seed=1).fit(table)

    def condition(node) -> str:
        if node.subtreeDepth() == 0:
            return "true" if node.prediction() == 1 else "false"
        split = node.split()
        left, right = condition(node.leftChild()), condition(node.rightChild())
        return f"if(b.{FEATURES[split.featureIndex()]} <= {split.threshold()}, {left}, {right})"

    return condition(model._java_obj.rootNode())


def _blocks(html: Column) -> Column:
    """The blocks of a page with their features."""
    fields = ", ".join(f"{c}: double" for c in FEATURES)

    @F.arrow_udf(f"array<struct<text: string, {fields}>>")
    def cut(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        columns: dict[str, list[float]] = {c: [] for c in FEATURES}
        ends = [0]
        for html in pages.to_pylist():
            blocks = page_blocks(html)
            words = [b.words for b in blocks]
            links = [100.0 * b.linked_words / b.words for b in blocks]
            found = {"words": words, "links": links, "section": [b.section for b in blocks],
                     "heading": [b.heading for b in blocks], **_with_neighbours(words, links)}
            texts += [b.text for b in blocks]
            for c in FEATURES:
                columns[c] += found[c]
            ends.append(len(texts))
        arrays = [pa.array(texts, pa.string()), *(pa.array(map(float, columns[c]), pa.float64()) for c in FEATURES)]
        structs = pa.StructArray.from_arrays(arrays, names=["text", *FEATURES])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)

    return cut(html)


def with_main_text(pages: DataFrame, html_column: str = "html", keep_html: bool = True) -> DataFrame:
    """The pages with ``main_text``: the blocks that the tree takes for main
    text, each on a line of its own.

    It is empty where a page is null, empty or holds no main text.  Every row
    and other column stays; ``keep_html`` false leaves the page itself out.  If
    the name is taken, the new column gets underscores in front.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if keep_html or c != html_column]
    name = free_name(pages, "main_text")
    is_text = train_block_tree(pages.sparkSession)
    cut = pages.select(*kept, _blocks(F.col(f"`{html_column}`")).alias(name))
    joined = F.expr(f"array_join(transform(filter(`{name}`, b -> {is_text}), b -> b.text), '\n')")
    return cut.withColumn(name, joined)
