"""Line- and document-level quality filtering with built-in expressions only: one scan, no shuffle, no Python UDFs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lines that consist of one of these are menu entries.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "print this page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "sitemap",
    "skip to content",
    "skip to main content",
)
# Short lines that contain one of these are legal or technical notices.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"[.!?…؟।][\"'”’»)\]]*(?:\s|$)|[。！？]|[:;]\s*$"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>»/]\s"
_LINE_RULES = ("navigation", "boilerplate", "punctuation")
_OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "lost_share",
    *(f"n_{rule}_lines" for rule in _LINE_RULES),
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents. Line-level ratios are relative to the line's word count."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    max_separator_share: float = 0.2
    max_punctuation_run_share: float = 0.3
    max_notice_words: int = 30
    menu_entries: Sequence[str] = MENU_ENTRIES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from ``text`` and flag whether each document passes the quality thresholds.

    A line fails the *navigation* rule if it is a menu entry or a list of them, *boilerplate* if it is a short notice,
    and *punctuation* if it has no sentence terminator or too many punctuation runs. Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
      ``n_repeat_words`` (words in a window that occurs more than once), all computed on the original text;
    - ``base_failed``: too few words or too many repeated words;
    - ``clean_text``, the number of lines removed by each rule, and ``lost_share``, the fraction of word characters
      removed;
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    A text without failing lines is unchanged. A null or empty text has zero counts and is not kept. Rows are evaluated
    independently, so ids, duplicates and other columns have no effect. Empty input returns no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    classified_lines = F.transform(
        F.split(text, "\n"), lambda line: _classify_line(line, rules)
    )
    assessment = _evaluate_once(
        classified_lines,
        lambda lines: _evaluate_once(
            _compute_document_metrics(text, lines, rules),
            lambda metrics: _apply_document_rules(lines, metrics, rules),
        ),
    )
    # Use a generator so downstream filters don't duplicate the whole expression for each column they reference.
    return docs.drop(*_OUTPUT_COLUMNS).select("*", F.inline(F.array(assessment)))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark's subexpression elimination doesn't cover lambdas."""
    return F.transform(F.array(value), body)[0]


def _classify_line(line: Column, rules: QualityRules) -> Column:
    def apply_line_rules(words: Column) -> Column:
        n_words = F.size(words)
        is_short = n_words <= rules.max_notice_words
        n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
        is_navigation = (
            n_separators >= F.greatest(F.lit(2.0), rules.max_separator_share * n_words)
        ) | (
            is_short
            & line.rlike(
                rf"(?iu)^[\s\p{{P}}]*+{_build_alternation_pattern(rules.menu_entries)}[\s\p{{P}}]*+$"
            )
        )
        is_boilerplate = is_short & line.rlike(
            rf"(?iu)(?<!\p{{L}}){_build_alternation_pattern(rules.boilerplate_phrases)}"
        )
        has_excess_punctuation = (
            F.regexp_count(line, F.lit(_PUNCTUATION_RUN_PATTERN))
            > rules.max_punctuation_run_share * n_words
        )
        failed_rule = (
            F.when(n_words == 0, F.lit(None))
            .when(is_navigation, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN) | has_excess_punctuation,
                "punctuation",
            )
        )
        n_chars = F.length(F.array_join(words, ""))
        return F.struct(
            line.alias("line"),
            words.alias("words"),
            n_chars.alias("chars"),
            failed_rule.alias("failure"),
        )

    return _evaluate_once(
        F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0), apply_line_rules
    )


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _compute_document_metrics(
    text: Column, lines: Column, rules: QualityRules
) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line["chars"] > 0)["line"]
    n_repeat_words = _evaluate_once(
        F.flatten(lines["words"]),
        lambda words: _count_repeated_words(words, rules.repeat_window),
    )
    metrics = {
        "n_words": _array_sum(F.transform(lines, lambda line: F.size(line["words"]))),
        "word_chars": _array_sum(lines["chars"]),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": n_repeat_words,
        "lost_chars": _array_sum(
            F.filter(lines, lambda line: line["failure"].isNotNull())["chars"]
        ),
    }
    return F.struct(
        *[metric.cast("long").alias(name) for name, metric in metrics.items()]
    )


def _apply_document_rules(
    lines: Column, metrics: Column, rules: QualityRules
) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failure"] == rule)).cast(
            "long"
        )

    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    lost_share = metrics["lost_chars"] / F.greatest(metrics["word_chars"], F.lit(1))
    derived_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "lost_share": lost_share,
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in _LINE_RULES},
        "clean_text": F.array_join(
            F.filter(lines, lambda line: line["failure"].isNull())["line"], "\n"
        ),
    }
    return F.struct(
        *[
            (derived_columns[name] if name in derived_columns else metrics[name]).alias(
                name
            )
            for name in _OUTPUT_COLUMNS
        ]
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any ``width``-word window that occurs more than once."""

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        starts = _evaluate_once(
            F.sort_array(indexed_windows), _find_duplicate_window_starts
        )
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates,
            _evaluate_once(
                starts, lambda ordered: _count_covered_words(ordered, width)
            ),
        ).otherwise(0)

    positions = F.sequence(F.lit(1), F.size(words) - width + 1)
    windows = F.transform(
        positions, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )
    return F.when(
        F.size(words) > width, _evaluate_once(windows, count_from_windows)
    ).otherwise(0)


def _find_duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, idx: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, idx - 1)["window"], F.get(ordered, idx + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column, width: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, truncating each at the next start, if any."""
    return _array_sum(
        F.transform(
            starts,
            lambda start, idx: F.least(F.get(starts, idx + 1) - start, F.lit(width)),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
