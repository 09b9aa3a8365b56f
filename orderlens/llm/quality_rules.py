"""Quality filtering by rules that vote, instead of rules that must all pass.

Each rule looks at one property of a text and votes good, votes bad or
abstains.  Expectation-maximisation over the whole corpus estimates how far
each rule can be trusted, and a document is dropped if its votes leave little
probability of good quality.  Two limits hold whatever the votes: a text
needs 50 words, and at most half of its words may lie in repeated phrases.

Everything is made of built-in functions.  A text is measured within its own
row: its three-word windows are sorted by hash, and equal neighbours are
repeats, so no phrase is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.label_model import count_votes, fit_label_model
from orderlens.llm.tables import SPACE, WORD, free_name, staged

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: In doubt a document stays.
KEEP_FROM = 0.1

#: rule: (measure, bad, good).  A measure outside both abstains.
RULES: dict[str, tuple[str, str, str]] = {
    "symbols_per_word": ("n_symbols / n_words", "> 0.15", "< 0.03"),
    "marks_per_word": ("n_marks / n_words", "> 0.25", "< 0.05"),
    "capital_words": ("n_capital_words / n_words", "> 0.4", "< 0.1"),
    "letter_share": ("n_letters / word_chars", "< 0.88", "> 0.92"),
    "word_length": ("word_chars / n_words", "NOT BETWEEN 2.5 AND 12", "BETWEEN 3 AND 10"),
    "repeated_words": ("n_repeat_words / n_words", "> 0.3", "< 0.1"),
    "repeated_lines": ("n_dup_lines / n_lines", "> 0.4", "< 0.1"),
}

_MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marks", "n_capital_words", "n_letters",
)


def _repeated_words(windows: str) -> str:
    """Words covered by windows whose hash occurs again, from windows sorted
    by hash: positions of equal neighbours, then the stretch each one adds."""
    positions = f"""sort_array(transform(
        filter({windows}, (x, k) -> x.h <=> get({windows}, k - 1).h OR x.h <=> get({windows}, k + 1).h),
        x -> x.i))"""
    return f"""aggregate({positions}, named_struct('upto', 0, 'n', 0L),
        (done, i) -> named_struct('upto', i + 3, 'n', done.n + i + 3 - greatest(i, done.upto)),
        done -> done.n)"""


def measured(docs: DataFrame, into: str, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """The rows with a struct column of the text's measures."""
    words, windows, text = (free_name(docs, n) for n in ("words", "windows", "plain"))
    others = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != text_column]
    split = docs.select(*others, F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias(text)).select(
        "*", F.expr(rf"regexp_extract_all({text}, r'{WORD}', 0)").alias(words)
    )
    hashed = split.select("*", F.expr(f"""
        CASE WHEN size({words}) < 4 THEN array() ELSE sort_array(transform(
            sequence(0, size({words}) - 3),
            i -> named_struct('h', xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), 'i', i))) END
    """.replace("array()", "cast(array() AS array<struct<h: bigint, i: int>>)")).alias(windows))
    lines = rf"filter(split({text}, '\n', -1), x -> x RLIKE r'[^\x20\x09-\x0D]')"
    measures = {
        "n_words": f"size({words})",
        "word_chars": f"char_length(array_join({words}, ''))",
        "n_symbols": rf"regexp_count({text}, r'[#*$%&|<>]')",
        "n_dup_lines": f"size({lines}) - size(array_distinct({lines}))",
        "n_repeat_words": _repeated_words(windows),
        "n_lines": f"size({lines})",
        "n_marks": f"regexp_count({text}, r'[!?]')",
        "n_capital_words": rf"regexp_count({text}, r'\p{{Lu}}{{2,}}')",
        "n_letters": rf"char_length(array_join(regexp_extract_all({text}, r'\p{{L}}+', 0), ''))",
    }
    struct = F.struct(*[F.expr(sql).cast("bigint").alias(name) for name, sql in measures.items()])
    return hashed.withColumn(into, struct).drop(words, windows, text)


def rule_votes(measures: str) -> list[Column]:
    """One vote per rule from the struct column ``measures``; a rule whose
    measure has no base, as in an empty text, abstains."""
    votes = []
    for measure, bad, good in RULES.values():
        top, bottom = (f"{measures}.{name}" for name in measure.split(" / "))
        ratio = f"({top} / nullif({bottom}, 0))"
        votes.append(F.expr(f"CASE WHEN {ratio} {bad} THEN -1 WHEN {ratio} {good} THEN 1 ELSE 0 END"))
    return votes


def judge_documents(docs: DataFrame, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Every row with a struct column ``quality``: the measures, ``base_failed``,
    ``probability`` (of good quality) and ``kept``.

    A null text counts as empty and fails.  Repeated rows are judged alike.
    If the table has a column ``quality`` already, the new one has an
    underscore in front.  With ``keep_text=False`` the text is left out.
    """
    name = free_name(docs, "quality")
    rated = staged(measured(docs, name, text_column, keep_text), "quality-measures")
    votes = rule_votes(name)
    model = fit_label_model(count_votes(rated, votes), len(votes))
    failed = F.expr(
        f"{name}.n_words < {LEAST_WORDS} OR "
        f"100 * {name}.n_repeat_words > {MOST_REPEATED_PERCENT} * {name}.n_words"
    )
    probability = model.probability_column(votes)
    return rated.withColumn(name, F.struct(
        *[F.col(f"{name}.{m}") for m in _MEASURES],
        failed.alias("base_failed"),
        probability.alias("probability"),
        (~failed & (probability >= KEEP_FROM)).alias("kept"),
    ))


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text is judged good, with their columns unchanged."""
    judged = judge_documents(docs, text_column)
    name = judged.columns[-1]
    return judged.filter(F.col(f"{name}.kept")).drop(name)
