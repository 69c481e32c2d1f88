"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs treat a forum like an encyclopedia.  Here every (language,
source) group gets fences from quantile sketches of its own metrics: a
document is dropped when a metric lies far outside the middle half of its
group.  The sketches merge, so a group of any size is summarised in
constant memory and before any row is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus
from veldcast.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Interquartile ranges beyond the quartiles at which a metric is out of line.
REACH = 4.0
#: Rows that a group needs for fences of its own; smaller groups share those of their language.
LEAST_GROUP = 100
#: Per metric, the least interquartile range assumed, so that uniform groups don't reject small deviations; times REACH, those of shares stay well below MAX_REPEAT_PERCENT.
LEAST_SPREAD = {"mean_word_chars": 0.5, "symbols_per_word": 0.05, "dup_line_share": 0.075, "repeat_share": 0.075}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_trigram_words(words: list[str]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    first: dict[tuple[str, str, str], int] = {}
    repeated: set[int] = set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        seen = first.setdefault(window, i)
        if seen != i:
            repeated.update((seen, seen + 1, seen + 2, i, i + 1, i + 2))
    return len(repeated)


def text_counts(text: str) -> tuple[int, int, int, int, int, int]:
    """The counts named by COUNTS, and the number of lines that hold a word."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated_trigram_words(words),
        len(lines),
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text; a null text has none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch.pop("text")], columns=[*COUNTS, "n_lines"])
            yield pd.concat([batch.reset_index(drop=True), counts], axis=1)

    known = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema if f.name != "text")
    return known.mapInPandas(count, f"{kept}, {', '.join(f'{c} long' for c in [*COUNTS, 'n_lines'])}")


def metrics() -> dict[str, Column]:
    """The figures that are compared within a group."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def group_fences(measured: DataFrame, reach: float = REACH) -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each metric.

    Taken from the rows that pass the base rules, so that hopeless documents
    don't widen the fences.
    """
    sketches = (
        measured.filter(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(*[F.kll_sketch_agg_double(value).alias(name) for name, value in metrics().items()])
    )
    language = sketches.groupBy(F.col("lang").alias("whole_lang")).agg(
        *[F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in LEAST_SPREAD]
    )
    sketches = sketches.join(language, F.col("lang").eqNullSafe(F.col("whole_lang")))
    fences = []
    for name, least in LEAST_SPREAD.items():
        own = F.kll_sketch_get_n_double(name) >= LEAST_GROUP
        sketch = F.when(own, F.col(name)).otherwise(F.col(f"{name}_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        margin = reach * F.greatest(high - low, F.lit(least))
        fences += [(low - margin).alias(f"{name}_low"), (high + margin).alias(f"{name}_high")]
    return sketches.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *fences)


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows.  ``kept``: passes that and lies within the fences of its group.
    Null languages and sources form groups of their own; a null text is
    empty and fails; each input row gives one row; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measure(docs).withColumn("base_failed", failed).checkpoint()  # texts are counted once, for fences and verdicts
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    within = F.lit(True)
    for name, value in metrics().items():
        within = within & value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return measured.join(group_fences(measured), same_group, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table."""
    return judge(corpus.documents(spark, data_dir))
