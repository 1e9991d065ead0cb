"""Find secrets: known token formats, and literals assigned to names that promise one.

Formats are found by pattern. Beyond them, source and configuration text is
lexed into assignments (``name = "literal"``, ``"name": "literal"``,
``name => other_name``, ``NAME=value``, ``name: value``). A name bound to a
constant passes it on, so in ``a = "..."; password = a`` the literal counts as a
password's value. Literals are scored by how sensitive their target names are
and by how random they look.

Configuration files leave values unquoted. Such a value is another name only if
the text assigns that name, and a literal otherwise. Unquoted paths, addresses
and expressions are told from secrets by being made of words.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.llm.text import per_text, quoted, with_results

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

#: One assignment: a name, perhaps quoted or typed, and a quoted literal or the place where an unquoted value starts.
#: Names start only where a word does and are read as a whole, so that long words are read once.
LITERAL = (
    r'''[bfru]{0,2}(?:"""(?P<long_double>[^"]*+(?:"(?!"")[^"]*+)*+)"""|\'\'\'(?P<long_single>[^']*+(?:'(?!\'\')[^']*+)*+)\'\'\''''
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`)"""
)
ASSIGNMENT = re.compile(
    r"""(?P<first>^[\x20\t]*(?:-\x20+)?(?:export\x20+)?["']?)?(?<![\w.-])[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+)["'\]]?"""
    r"""(?:\x20*:\x20*[A-Za-z_][\w.]*+(?=\x20*=))?\x20*(?:=>|:=|(?<![=!<>])=(?!=)|:(?![:/]))\x20*"""
    rf"""(?:{LITERAL}|(?=[^\s"'`]))""",
    re.ASCII | re.MULTILINE,
)
#: A further literal that is joined to the one before, and one that follows it in a list.
JOINED = re.compile(rf"\s*\+\s*{LITERAL}", re.ASCII)
LISTED = re.compile(rf"\x20*,\x20*{LITERAL}", re.ASCII)
#: Several names that take one literal each.
NAME_LIST = re.compile(
    rf"(?<![\w.-])(?<!,)(?<!,\x20)(?P<names>[A-Za-z_][\w.]*+(?:,\x20?[A-Za-z_][\w.]*+)++)\x20*=\x20*\(?{LITERAL}", re.ASCII
)
#: An unquoted value that fills its line up to the end or a comment, and one that shares its line.
LINE_VALUE = re.compile(r"\S++(?=[^\S\n]*(?:$|[^\S\n](?:[#;]|//)))", re.MULTILINE)
SHARED_VALUE = re.compile(r"[^\s,;&]++")
#: An unquoted value that may be another name, as it is or as a shell writes it.
NAME = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?[;,]?", re.ASCII)
#: How paths, addresses, calls and subscripts begin.
REFERENCE = re.compile(r"[A-Za-z]+:[/\\]|\.{0,2}/|~/|[\w.:>-]*[(\[{<]", re.ASCII)
#: Stretches of one kind of character; words and names are made of few long ones.
STRETCH = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[!@#$%^&*+=?~|\\]")
#: Parts of names whose values are secret, with the weight each lends to a literal.
SENSITIVE_NAMES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "apikey": 3, "privatekey": 3, "accesskey": 3,
    "credential": 2, "token": 2, "auth": 2, "signature": 1, "encryptionkey": 3, "connectionstring": 2, "salt": 1,
}
#: Whole literals that stand for a value to be filled in: templates, masks and phrases such as ``your-password``.
PLACEHOLDER = re.compile(
    r"""<[^<>]*>|\{\{.*\}\}|\$?\{[\w.:-]*\}|\$\([^()]*\)|(?-i:\$[A-Z_][A-Z_0-9]*|\$[a-z_]+)|%\(\w+\)s|%[A-Za-z_]+%|<%.*%>"""
    r"""|[xX]+|\*+|\.+|(?:your|change|insert|enter|replace|example|dummy|fake)"""
    r"""(?:[-_. ]?(?:your|my|the|this|me|it|here|own|new|secret|private|access|api|auth|db|user|password|passwd|pwd|passphrase|token|key|value))*""",
    re.ASCII | re.IGNORECASE,
)
THRESHOLD = 4.0

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
RESULT = StructType(
    [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    + [
        StructField("format_sha256", StringType()),
        StructField("secret_spans", ArrayType(SPAN)),
        StructField("redacted_text", StringType()),
    ]
)
ARROW_RESULT = pa.struct(
    [(f"n_{kind}", pa.int64()) for kind in KINDS]
    + [
        ("format_sha256", pa.string()),
        ("secret_spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
        ("redacted_text", pa.string()),
    ]
)
Found = tuple[int, int, int, int, int]  # start, place of the kind in KINDS, end, then the value's own start and end


def known_formats(text: str) -> list[Found]:
    """Matches of the format patterns, leftmost and non-overlapping for each kind."""
    found = [
        (m.start(), 0, m.end(), m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED
    ]
    found += [
        (m.start(), 1, m.end(), m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS
    ]
    found += [(m.start(), 2, m.end(), m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def sensitivity(name: str) -> int:
    """Weight of the most telling part of a name, however it is cased or joined."""
    plain = re.sub(r"[^a-z]", "", name.rsplit(".", 1)[-1].lower())
    return max((weight for part, weight in SENSITIVE_NAMES.items() if part in plain), default=0)


def randomness(literal: str) -> float:
    """Bits of entropy per character, lessened for short literals, zero for sentences and placeholders."""
    if len(literal) < 6 or " " in literal.strip() or PLACEHOLDER.fullmatch(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return entropy * min(1.0, len(literal) / 12)


def jumbled(value: str) -> bool:
    """Whether letters, cases, digits and marks alternate more often than they do in words."""
    changes, end = 0, -1
    for m in STRETCH.finditer(value):
        changes += m.start() == end
        end = m.end()
    return changes >= 3 and 5 * changes >= len(value)


def is_secret(literal: str, weight: int, unquoted: bool) -> bool:
    """Whether a literal is random enough for the weight of its names.

    Unquoted words count only where the name promises a secret outright, and
    only if they are no path, address or expression.
    """
    if not weight:
        return False
    if unquoted and (weight < 3 or REFERENCE.match(literal)) and not jumbled(literal):
        return False
    return weight + randomness(literal) - 0.5 >= THRESHOLD


def quoted_literals(text: str, first: re.Match, more: re.Pattern) -> list[tuple[int, int]]:
    """Spans of the literal that ends a match and of those that ``more`` finds right behind it."""
    spans, m = [], first
    while m:
        spans.append(m.span(m.lastgroup))
        m = more.match(text, m.end())
    return spans


def assigned_literals(text: str) -> list[Found]:
    """Literals that reach a sensitive name, directly or through other names.

    In ``a=b=value`` the name ``a`` also gets what ``b`` gets. All steps take
    time in proportion to the text.
    """
    literals: list[tuple[str, int, int, str, bool]] = []  # name, start, end, value, whether it is unquoted
    sources: dict[str, set[str]] = defaultdict(set)  # the names that a name takes its values from
    unquoted, names, shared_end = [], set(), 0
    for m in NAME_LIST.finditer(text):
        spans = quoted_literals(text, m, LISTED)
        literals += [(name.strip(), *span, text[slice(*span)], False) for name, span in zip(m["names"].split(","), spans)]
    for m in ASSIGNMENT.finditer(text):
        name, start = m["name"], m.end()
        names |= {name, name.rsplit(".", 1)[-1]}
        if unquoted and unquoted[-1][3] and m.start("name") < unquoted[-1][2]:  # this assignment is the last one's value
            unquoted[-1][2] = m.start("name")
            sources[unquoted[-1][0]].add(name)
        if m.lastgroup != "name":
            spans = quoted_literals(text, m, JOINED)
            literals.append((name, spans[0][0], spans[-1][1], "".join(text[a:b] for a, b in spans), False))
            continue
        value = LINE_VALUE.match(text, start) if m["first"] is not None else None
        nested = value is None and start < shared_end
        if value is None and not nested:
            value = SHARED_VALUE.match(text, start)
            shared_end = value.end() if value else start
        unquoted.append([name, start, value.end() if value else shared_end, nested])
    for name, start, end, _ in unquoted:
        other = NAME.fullmatch(text, start, end)
        if other and other[1] in names:
            sources[name].add(other[1])
        else:
            literals.append((name, start, end, text[start:end], True))
    weights: dict[str, int] = {}
    own = {name: sensitivity(name) for name in {*sources, *(name for name, *_ in literals)}}
    for sensitive in sorted(filter(own.get, own), key=own.get, reverse=True):  # a name keeps the first, highest weight
        reached = [sensitive]
        while reached:
            name = reached.pop()
            if name not in weights:
                weights[name] = own[sensitive]
                reached += sources.get(name, ())
    return sorted(
        {(start, 3, end, start, end) for name, start, end, value, bare in literals if is_secret(value, weights.get(name, 0), bare)}
    )


def outside(found: list[Found], formats: list[Found]) -> list[Found]:
    """Those found that lie within no span of the formats; both are sorted by start."""
    left, at, covered = [], 0, 0
    for literal in found:
        while at < len(formats) and formats[at][0] <= literal[0]:
            covered = max(covered, formats[at][2])
            at += 1
        if literal[2] > covered:
            left.append(literal)
    return left


def scan(raw: bytes) -> dict:
    """All spans of a text, in code points, and the text with every secret value replaced."""
    text = raw.decode("utf-8", "replace")
    formats = known_formats(text)
    spans = sorted(formats + outside(assigned_literals(text) if "=" in text or ":" in text else [], formats))
    pieces, at = [], 0
    for start, end in sorted((start, end) for _, _, _, start, end in spans):
        if start >= at:
            pieces += [text[at:start], "[SECRET]"]
        at = max(at, end)
    counts = Counter(KINDS[kind] for _, kind, _, _, _ in spans)
    return {f"n_{kind}": counts[kind] for kind in KINDS} | {
        "format_sha256": hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _, _ in formats).encode()).hexdigest(),
        "secret_spans": [{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _, _ in spans],
        "redacted_text": "".join(pieces) + text[at:],
    }


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts by kind, the spans, a digest of the format spans, and ``redacted_text``.

    Spans are in code points with an exclusive end. Each text is read whole and
    alone, without a shuffle: a null or empty one has no spans, repeated rows
    get equal results, an empty table gives an empty one, and input columns
    named like a result are replaced.
    """
    return with_results(docs, per_text(scan, RESULT, ARROW_RESULT)(F.col(quoted(text))), RESULT)
