"""Line-first cleaning: drop lines that break a rule, then documents that lose too much text.

Every line is judged alone by three rules:

- *punctuation*: many words end in a run of marks (``!!``, ``###``);
- *navigation*: the line is a chain of short entries between separators;
- *boilerplate*: a short line carries a stock phrase of web pages or notices.

A document is rejected when its base figures are poor (too short, or mostly
repeated passages) or when the removed lines held too large a share of its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from strata.llm.text import BLANKS, per_text, quoted, repeated_lines, repeated_word_positions, with_results, without

#: Phrases of page furniture and legal notices, lower case.
STOCK_PHRASES = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "forgot your password",
    "licensed under",
    "log in to",
    "privacy policy",
    "read more",
    "released under the",
    "share this",
    "sign up for",
    "subscribe to",
    "terms of service",
    "terms of use",
)
SYMBOLS = b"#*$%&|<>"
#: How a word ends that closes with a run of one mark.
DOUBLE_MARKS = {mark + mark for mark in (b"!", b"?", b"#", b"*", b"$", b"%", b"&", b"=", b"~", b"^", b"+", b"@", b"_")}
SEPARATOR = re.compile(r"[|»›•→·]")

RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("word_chars", LongType()),
        StructField("n_symbols", LongType()),
        StructField("n_dup_lines", LongType()),
        StructField("n_repeat_words", LongType()),
        StructField("base_failed", BooleanType()),
        StructField("kept", BooleanType()),
        StructField("lost_share", DoubleType()),
        StructField("n_punctuation_lines", LongType()),
        StructField("n_navigation_lines", LongType()),
        StructField("n_boilerplate_lines", LongType()),
        StructField("clean_text", StringType()),
    ]
)
ARROW_RESULT = pa.struct(
    [(f.name, {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}[
        f.dataType.typeName()]) for f in RESULT]
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules; shares are between 0 and 1."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.3
    max_marked_share: float = 0.3
    min_separators: int = 3
    words_per_entry: int = 4
    boilerplate_words: int = 25


def broken_rule(line: str, words: list[bytes], rules: LineRules) -> str | None:
    """The first rule that a line breaks, if any; ``words`` are the line's words."""
    marked = sum(word[-2:] in DOUBLE_MARKS for word in words)
    if marked > rules.max_marked_share * len(words):
        return "punctuation"
    if len(SEPARATOR.findall(line)) >= max(rules.min_separators, len(words) / rules.words_per_entry):
        return "navigation"
    if len(words) <= rules.boilerplate_words:
        lower = line.lower()
        if any(phrase in lower for phrase in STOCK_PHRASES):
            return "boilerplate"
    return None


def judge(raw: bytes, rules: LineRules) -> dict:
    """Base figures, rule counts, cleaned text and verdict of one text."""
    words = raw.split()
    text = raw.decode("utf-8", "replace")
    kept_lines, lost = [], 0
    broken = {"punctuation": 0, "navigation": 0, "boilerplate": 0}
    for line in text.split("\n"):
        line_words = line.encode().split()
        rule = broken_rule(line, line_words, rules) if line_words else None
        if rule:
            broken[rule] += 1
            lost += len(line_words)
        else:
            kept_lines.append(line)
    repeats = repeated_word_positions(words)
    base_failed = len(words) < rules.min_words or repeats > rules.max_repeat_share * len(words)
    lost_share = lost / len(words) if words else 0.0
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - len(without(raw, BLANKS))),
        "n_symbols": len(raw) - len(without(raw, SYMBOLS)),
        "n_dup_lines": repeated_lines(raw),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": not base_failed and lost_share <= rules.max_lost_share,
        "lost_share": lost_share,
        "n_punctuation_lines": broken["punctuation"],
        "n_navigation_lines": broken["navigation"],
        "n_boilerplate_lines": broken["boilerplate"],
        "clean_text": "\n".join(kept_lines),
    }


def apply_line_rules(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add the figures, the verdict ``kept`` and ``clean_text`` to every row.

    One pass without a shuffle. A null or empty text has no words, fails the
    base rule and has an empty ``clean_text``; repeated rows are judged alike;
    an empty table gives an empty result. Input columns with the name of a
    result column are replaced, all others pass through.
    """
    verdict = per_text(lambda raw: judge(raw, rules), RESULT, ARROW_RESULT)
    return with_results(docs, verdict(F.col(quoted(text))), RESULT)
