"""Token counts of a SentencePiece vocabulary, unit by unit.

No piece of the vocabulary continues past a line feed, and none has a space
after another character. A segmentation therefore never crosses those places,
and a text falls into independent units: a line feed, or spaces with the
characters that follow them. That makes counting a finite-state job. The
transducer reads units, and each transition carries the number of tokens that
its unit emits; the library itself supplies that number the first time the unit
is seen.

Long texts are read in chunks. A chunk's state map says what the chunk does from
any state it may be entered in: it completes the unit left open before it (its
head), emits tokens, and leaves a unit open (its tail). State maps compose
associatively, and folding them in order gives the count of the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from strata.llm.text import per_text, quoted, with_results

CHUNK_CHARACTERS = 1 << 16
#: Transitions kept in memory by one worker; beyond it the table starts anew.
MAX_TRANSITIONS = 400_000
UNIT = re.compile(r"\n| *[^ \n]+| +")
CUT = re.compile(r"\n|(?<=[^ ]) ")

RESULT = StructType(
    [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
)
ARROW_RESULT = pa.struct([("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])


@dataclass(frozen=True)
class StateMap:
    """Effect of a stretch of text: text up to its first cut, tokens between cuts, text after the last.

    A stretch without a cut is all ``head`` and has no ``tail``.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class Transducer:
    """Counts tokens of texts exactly as the library does for a model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        self.line_feed = self.library.encode("\n")[-1]
        self.separable = self._separable()
        self.emitted: dict[str, int] = {}

    def _separable(self) -> bool:
        """Whether the vocabulary and its normaliser let texts be cut as this module describes."""
        pieces = (self.library.id_to_piece(i) for i in range(self.library.vocab_size()))
        crossing = any("\n" in piece or "▁" in piece.lstrip("▁") for piece in pieces)
        as_written = self.library.decode(self.library.encode(" \n  a ﬁ\t b ")) == " \n  a ﬁ\t b "
        return not crossing and as_written

    def count(self, text: str) -> int:
        """Tokens of a text without begin, end or added special tokens."""
        if not text:
            return 0
        if not self.separable:
            return len(self.library.encode(text))
        text = " " + text.replace("▁", " ")  # the library puts a space first and writes spaces as this mark
        chunks = (text[at : at + CHUNK_CHARACTERS] for at in range(0, len(text), CHUNK_CHARACTERS))
        whole = reduce(self.compose, map(self.state_map, chunks))
        return whole.tokens + self.tokens_of(whole.head) + self.tokens_of(whole.tail or "")

    def state_map(self, chunk: str) -> StateMap:
        """The map of one chunk; whether its edges are cuts is left to composition."""
        first = CUT.search(chunk)
        if first is None:
            return StateMap(chunk)
        last = max(chunk.rfind("\n"), self._last_space_cut(chunk))
        return StateMap(chunk[: first.start()], self.tokens_of(chunk[first.start() : last]), chunk[last:])

    @staticmethod
    def _last_space_cut(chunk: str) -> int:
        at = chunk.rfind(" ")
        while at > 0 and chunk[at - 1] == " ":
            at -= 1
        return at if at > 0 else -1

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two adjoining stretches; associative."""
        if left.tail is None and right.tail is None:
            return self.state_map(left.head + right.head)
        if left.tail is None:
            joined = self.state_map(left.head + right.head)
            if joined.tail is None:
                return StateMap(joined.head, right.tokens, right.tail)
            return StateMap(joined.head, joined.tokens + self.tokens_of(joined.tail) + right.tokens, right.tail)
        if right.tail is None:
            joined = self.state_map(left.tail + right.head)
            if joined.tail is None:
                return StateMap(left.head, left.tokens, joined.head)
            return StateMap(left.head, left.tokens + self.tokens_of(joined.head) + joined.tokens, joined.tail)
        return StateMap(left.head, left.tokens + self.tokens_of(left.tail + right.head) + right.tokens, right.tail)

    def tokens_of(self, stretch: str) -> int:
        """Tokens emitted by a stretch that starts and ends at a cut."""
        units = UNIT.findall(stretch)
        if len(self.emitted) > MAX_TRANSITIONS:
            self.emitted.clear()
        unseen = [unit for unit in set(units) if unit not in self.emitted]
        if unseen:
            self._compile(unseen)
        return sum(map(self.emitted.__getitem__, units))

    def _compile(self, units: list[str]) -> None:
        """Add transitions, all units in one call with line feeds between them."""
        words = [unit for unit in units if unit != "\n"]
        self.emitted["\n"] = 1
        tokens = self.library.encode("\n" + "".join(f"{word}\n" for word in words))
        ends = [at for at, token in enumerate(tokens) if token == self.line_feed]
        for unit, start, end in zip(words, ends[:-1], ends[1:], strict=True):
            self.emitted[unit] = end - start - 1


@lru_cache(maxsize=2)
def transducer(model_file: str) -> Transducer:
    """The worker's transducer for a model, compiled once per Python process."""
    return Transducer(SparkFiles.get(model_file) if "/" not in model_file else model_file)


def count_tokens(
    spark: SparkSession, docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    The model file is shipped to the executors. A null or empty text has zero
    bytes and tokens. Rows are handled one by one, so repeated rows get equal
    results and an empty table an empty one; input columns named like a result
    are replaced.
    """
    spark.sparkContext.addFile(model_file)
    shipped = model_file.rsplit("/", 1)[-1]

    def figures(raw: bytes) -> dict:
        tokens = transducer(shipped).count(raw.decode("utf-8", "replace"))
        return {"n_bytes": len(raw), "n_tokens": tokens, "over_limit": tokens > limit}

    return with_results(docs, per_text(figures, RESULT, ARROW_RESULT)(F.col(quoted(text))), RESULT)
