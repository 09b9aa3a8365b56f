"""Lines that many documents share, removed from all but the latest document.

An index of line hashes grows batch by batch, as a corpus does.  It is a set
of sorted runs in levels: each batch adds one run, and when a level holds
``RUNS_PER_LEVEL`` runs they are merged into one run of the next level.  A run
has one row per line: in how many documents the batch held it, and the latest
of them.  Before a batch is added it is merge-anti-joined with the runs: lines
that are already known to be common, and whose latest document cannot change,
add nothing and are left out.  So boilerplate is stored once and not with
every batch.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys are held as 128-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlens.llm.tables import free_name, staged
from orderlens.session import fresh_folder

SHORTEST_KEY = 20
LEAST_DOCUMENTS = 3
RUNS_PER_LEVEL = 3
BATCHES = 5

_KEYS = ["h1", "h2"]
_LINES = r"split({text}, '\n', -1)"


def _line_key(line: str) -> str:
    trimmed = rf"trim(BOTH ' \t\n\u000B\u000C\r' FROM {line})"
    return f"translate({trimmed}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


class LineIndex:
    """Levelled sorted runs of line hashes in the shared work folder."""

    def __init__(self, spark, least_documents: int = LEAST_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self._spark = spark
        self._least = least_documents
        self._per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def _write_run(self, lines: DataFrame, level: int) -> None:
        path = fresh_folder(self._spark, f"line-run-{level}")
        lines.sortWithinPartitions(*_KEYS).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self._spark.read.schema(lines.schema).parquet(path))

    @staticmethod
    def _merged(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*_KEYS).agg(F.sum("documents").alias("documents"), F.max("latest").alias("latest"))

    def _runs(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        first, *others = runs
        for run in others:
            first = first.unionByName(run)
        return first

    def add(self, lines: DataFrame) -> None:
        """Adds a batch with columns ``h1``, ``h2`` and ``id``: one row for
        each different line of a document."""
        new = lines.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("latest"))
        runs = self._runs()
        if runs is not None:
            common = runs.filter(F.col("documents") >= self._least).alias("common")
            new = new.alias("new").join(
                common.hint("merge"),
                [F.col(f"new.{k}") == F.col(f"common.{k}") for k in _KEYS]
                + [F.col("common.latest") >= F.col("new.latest")],
                "left_anti",
            )
        self._write_run(new, 0)
        level = 0
        while len(self.levels[level]) >= self._per_level:
            together, *others = self.levels[level]
            for run in others:
                together = together.unionByName(run)
            self.levels[level] = []
            self._write_run(self._merged(together), level + 1)
            level += 1

    def common_lines(self) -> DataFrame:
        """``h1``, ``h2`` and ``latest`` of the lines that enough documents
        hold."""
        return self._merged(self._runs()).filter(F.col("documents") >= self._least).drop("documents")


def _document_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Long enough lines: document, position, hashes of the key, and whether
    the line is the document's first with this key."""
    keyed = docs.select(
        F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_hash"),
        F.expr(f"""sort_array(transform(
            filter(transform({_LINES.format(text=text)}, (x, i) -> named_struct('key', {_line_key('x')}, 'i', i)),
                   x -> char_length(x.key) >= {SHORTEST_KEY}),
            x -> named_struct('h1', xxhash64(x.key), 'h2', xxhash64(1, x.key), 'i', x.i)))""").alias("lines"),
    )
    return keyed.select("id", "text_hash", "lines", F.posexplode("lines").alias("k", "line")).select(
        "id", "text_hash", "line.h1", "line.h2", F.col("line.i").alias("position"),
        F.expr("NOT (get(lines, k - 1).h1 <=> line.h1 AND get(lines, k - 1).h2 <=> line.h2)").alias("is_first"),
    )


def _without_lines(text: str, dropped: str) -> str:
    """SQL of the text without the lines at the sorted positions ``dropped``:
    the stretches between them, joined again."""
    lines = _LINES.format(text=text)
    return f"""array_join(flatten(transform(array({lines}), lines -> flatten(transform(
        sequence(0, size({dropped})),
        i -> slice(lines, coalesce(get({dropped}, i - 1) + 1, 0) + 1,
                   coalesce(get({dropped}, i), size(lines)) - coalesce(get({dropped}, i - 1) + 1, 0)))))), '\\n')"""


def _batches(lines: DataFrame, count: int) -> list[DataFrame]:
    """The lines in batches of whole documents.  Where ids are numbers, the
    latest documents come first: later batches then add the fewest lines."""
    if not isinstance(lines.schema["id"].dataType, NumericType):
        part = F.pmod(F.xxhash64("id"), F.lit(count))
        return [lines.filter(part == k) for k in range(count)]
    shares = [k / count for k in range(1, count)]
    edges = [None, *(sorted(set(lines.approxQuantile("id", shares, 0.01))) if shares else []), None]
    batches = []
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = lines
        if low is not None:
            batch = batch.filter(F.col("id") >= low)
        if high is not None:
            below = F.col("id") < high
            batch = batch.filter(below | F.col("id").isNull() if low is None else below)
        batches.append(batch)
    return batches


def drop_common_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batches: int = BATCHES,
) -> DataFrame:
    """Every row with its text freed of common lines and, as a last struct
    column ``lines``, ``total`` and ``dropped`` line counts.

    A line is common if its key has 20 characters or more and three documents
    hold it; it stays in the document with the largest id.  Each row is a
    document.  A null text becomes the empty text, one empty line.  Rows with
    a null id are the earliest.  An existing column ``lines`` keeps its name,
    and the new one has an underscore in front.
    """
    spark = docs.sparkSession
    into, text = free_name(docs, "lines"), free_name(docs, "plain")
    doc, text_hash, gone = (free_name(docs, n) for n in ("line_doc", "text_hash", "dropped"))
    plain = docs.withColumn(text, F.coalesce(F.col(f"`{text_column}`"), F.lit("")))
    lines = staged(_document_lines(plain, id_column, text), "document-lines")

    index = LineIndex(spark)
    for batch in _batches(lines.filter("is_first"), batches):
        index.add(batch)

    dropped = (
        lines.join(index.common_lines(), _KEYS)
        .filter(F.coalesce(F.col("id") < F.col("latest"), F.col("latest").isNotNull()))
        .groupBy(F.col("id").alias(doc), F.col("text_hash").alias(text_hash))
        .agg(F.sort_array(F.collect_set("position")).alias(gone))
    )
    joined = plain.join(
        dropped,
        F.col(f"`{id_column}`").eqNullSafe(F.col(doc)) & (F.xxhash64(text) == F.col(text_hash)),
        "left",
    )
    kept = F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.expr(_without_lines(text, gone)))
    counts = F.struct(
        F.expr(f"size({_LINES.format(text=text)})").cast("bigint").alias("total"),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("dropped"),
    )
    return joined.select(
        *[kept.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns], counts.alias(into)
    )
