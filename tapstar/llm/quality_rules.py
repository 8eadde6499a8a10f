"""Heuristic quality rules, defined as thresholds and compiled into a single projection of built-in expressions.

Each text is split into words and lines once and reduced to the metrics in :func:`counts`. A :class:`Threshold`
bounds one count or the ratio of two. No set of thresholds requires a shuffle, join or UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.llm.text import evaluate_once, lines, null_to_empty, strip, words

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from have "
    "de la le et les des en un du une que pour est par qui dans avec sur pas au "
    "der die und den von zu das mit sich auf für ist im nicht dem ein eine als "
    "el y los se del las por con no su una para es al lo"
).split()
_START_BITS = 31
_BULLET_PATTERN = r"^[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"\.{3}|…$"


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on the metric ``count``, or on its ratio to the metric ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the metrics struct violates the bounds. Integer arithmetic keeps boundary cases exact."""

        def diff_from_bound(bound: float) -> Column:
            ratio = Fraction(str(bound))
            return (
                metrics[self.count] * ratio.denominator
                - (metrics[self.per] if self.per else 1) * ratio.numerator
            )

        below_min = (
            F.lit(False) if self.least is None else diff_from_bound(self.least) < 0
        )
        return (
            below_min
            if self.most is None
            else below_min | (diff_from_bound(self.most) > 0)
        )


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=20),
    Threshold("repeated_passages", "n_repeat_words", "n_words", most=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", least=2, most=15),
    Threshold("symbols", "n_symbols", "n_words", most=0.25),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.03),
    Threshold("shouting", "n_capital_words", "n_words", most=0.5),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("cut_lines", "n_ellipsis_lines", "n_lines", most=0.5),
)


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the :func:`counts`, the violated threshold names (``broken``) and a ``kept`` flag per row.

    All counts are zero for a null or empty text, so it violates minimum counts but no ratios. Bounds are inclusive,
    and long texts are not truncated. Rows are evaluated independently, so null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    # The explode stops the optimiser from pushing down later filters, which would duplicate the count expressions.
    metrics_df = documents.select(
        "doc_id", F.explode(F.array(counts(F.col("text"), stop_words))).alias("counts")
    )
    violations = _violated_thresholds(F.col("counts"), thresholds)
    return metrics_df.select(
        "doc_id",
        "counts.*",
        violations.alias("broken"),
        (F.size(violations) == 0).alias("kept"),
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    violations = evaluate_once(
        counts(F.col("text"), stop_words),
        lambda metrics: _violated_thresholds(metrics, thresholds),
    )
    return documents.where(F.size(violations) == 0)


def counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the text metrics that thresholds can refer to. Blank lines are not counted.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters from ``SYMBOLS``, and ``n_dup_lines``
    counts lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by an n-gram of
    ``REPEAT_WINDOW`` words that occurs more than once.
    """

    def compute_metrics(parsed: Column) -> Column:
        tokens = parsed["words"]
        text_lines = parsed["lines"]
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.length(
                F.regexp_replace(null_to_empty(text), f"[^{SYMBOLS}]+", "")
            ),
            "n_dup_lines": F.size(text_lines) - F.size(F.array_distinct(text_lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_capital_words": F.regexp_count(
                null_to_empty(text), F.lit(r"\p{Lu}{2}\S*")
            ),
            "n_lines": F.size(text_lines),
            "n_bullet_lines": F.size(
                F.filter(
                    text_lines,
                    lambda line: F.left(strip(line), F.lit(2)).rlike(_BULLET_PATTERN),
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(
                    text_lines,
                    lambda line: F.right(strip(line), F.lit(3)).rlike(
                        _ELLIPSIS_PATTERN
                    ),
                )
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(lines(text), lambda line: strip(line) != "")
    return evaluate_once(
        F.struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_metrics,
    )


def _violated_thresholds(metrics: Column, thresholds: Sequence[Threshold]) -> Column:
    names = [
        F.when(threshold.is_broken(metrics), threshold.name) for threshold in thresholds
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is packed into one long, with its hash in the high bits and its start position in the low bits.
    Words are compared only when the hashes match.
    """

    def unpack_start(ngram: Column) -> Column:
        return ngram.bitwiseAND((1 << _START_BITS) - 1).cast("int")

    def unpack_hash(ngram: Column) -> Column:
        return F.shiftright(ngram, _START_BITS)

    def sort_key(ngram: Column) -> Column:
        return F.struct(
            unpack_hash(ngram).alias("hash"),
            F.slice(tokens, unpack_start(ngram), REPEAT_WINDOW).alias("words"),
        )

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(sort_key(left) == sort_key(right), 0)
            .when(sort_key(left) < sort_key(right), -1)
            .otherwise(1)
        )

    def count_covered_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda value, index: F.shiftleft(value, _START_BITS) + index + 1
        )
        candidates = _filter_adjacent_duplicates(F.sort_array(ngrams), unpack_hash)
        duplicates = _filter_adjacent_duplicates(
            F.array_sort(candidates, compare), sort_key
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            evaluate_once(
                F.sort_array(F.transform(duplicates, unpack_start)),
                _interval_union_length,
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(tokens) > REPEAT_WINDOW, evaluate_once(ngram_hashes, count_covered_words)
    ).otherwise(0)


def _filter_adjacent_duplicates(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    def keep_duplicates(array: Column) -> Column:
        return F.filter(
            array,
            lambda value, index: key(value).isin(
                key(F.get(array, index - 1)), key(F.get(array, index + 1))
            ),
        )

    return evaluate_once(values, keep_duplicates)


def _interval_union_length(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
