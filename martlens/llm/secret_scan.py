"""Finding credentials in texts through an inverted index of trigrams.

Every rule's regular expression yields a Boolean query over trigrams that any
match must contain: sequences demand all their trigrams, alternatives any of
theirs. For each batch of rows one pass lists which rows contain each trigram
that some rule asks for, however many rules there are. These postings are
intersected and united as the query says, and the expression runs on the
remaining rows only. A rule without a mandatory trigram, such as a long
hexadecimal number, reads every row. The index lives as long as its batch, so
nothing is shuffled and texts of any length are searched whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from re import _constants as ops
from re import _parser as parser

#: Alternatives that a literal prefix may branch into before it is cut.
MOST_BRANCHES = 64
#: Bytes that are turned into trigrams at a time.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Rule:
    """``group`` must have ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, regex: re.Pattern, text: str) -> list[tuple[int, int, str]]:
        found = (m for m in regex.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least)
        return [(m.start(), m.end(), self.kind) for m in found]


#: Credentials by how they are introduced or by their general form.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Credentials whose issuer marks them with a prefix of its own, as publicly documented, and keys in their usual wrapping.
MARKED_RULES = (
    Rule("age_key", r"AGE-SECRET-KEY-1[0-9A-Z]{58}"),
    Rule("atlassian", r"ATATT3[A-Za-z0-9_=-]{60,}"),
    Rule("aws_session", r"ASIA[A-Z0-9]{16}"),
    Rule("databricks", r"dapi[0-9a-f]{32}"),
    Rule("digitalocean", r"do[opr]_v1_[0-9a-f]{64}"),
    Rule("docker", r"dckr_pat_[A-Za-z0-9_-]{27}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("github_fine", r"github_pat_[A-Za-z0-9_]{82}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("google_oauth", r"GOCSPX-[A-Za-z0-9_-]{28}"),
    Rule("grafana", r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}"),
    Rule("hugging_face", r"hf_[A-Za-z]{34}"),
    Rule("json_web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("mailgun", r"key-[0-9a-f]{32}"),
    Rule("new_relic", r"NRAK-[A-Z0-9]{27}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("postman", r"PMAK-[0-9a-f]{24}-[0-9a-f]{34}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^-]*(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"),
    Rule("pypi", r"pypi-AgEI[A-Za-z0-9_-]{50,}"),
    Rule("sendgrid", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    Rule("shopify", r"shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("slack_hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{40,}"),
    Rule("square", r"sq0(?:atp|csp)-[A-Za-z0-9_-]{22,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]{1,64}:[^\s/:@]{3,64}@[A-Za-z0-9]"),
    Rule("vault", r"hvs\.[A-Za-z0-9_-]{24,}"),
)
RULES = BASE_RULES + MARKED_RULES

#: A query is True (no condition), a trigram, or ("and" | "or", parts).
Query = bool | str | tuple


def trigram_query(pattern: str) -> Query:
    """The condition on lower-cased trigrams that every match of ``pattern`` meets."""
    parts: list[Query] = []

    def close(words: set[str]) -> None:
        parts.append(_any([_all([w[i : i + 3] for i in range(len(w) - 2) if w[i : i + 3].isascii()]) for w in sorted(words)]))

    def walk(items, words: set[str]) -> set[str]:
        """Extends the possible literal texts so far; closes them where they can't be followed."""
        for op, value in items:
            options = _texts(op, value)
            if options is None or len(words) * len(options) > MOST_BRANCHES:
                close(words)
                words = {""}
                if op is ops.MAX_REPEAT and value[0] > 0 or op is ops.SUBPATTERN:
                    words = walk(value[-1], words)
                    close(words)
                    words = {""}
            else:
                words = {a + b for a, b in product(words, options)}
        return words

    close(walk(parser.parse(pattern), {""}))
    return _all(parts)


def _texts(op, value) -> set[str] | None:
    """All texts that one element matches, if they are few and fixed; else None."""
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.MAX_REPEAT and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    if op is ops.SUBPATTERN:
        return _sequence(value[-1])
    if op is ops.BRANCH:
        branches = [_sequence(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(v).lower() for _, v in value}
    return None


def _sequence(items) -> set[str] | None:
    words = {""}
    for op, value in items:
        options = _texts(op, value)
        if options is None or len(words) * len(options) > MOST_BRANCHES:
            return None
        words = {a + b for a, b in product(words, options)}
    return words


def _all(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    return True if True in parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1]))
    return {query} if isinstance(query, str) else set()


def matching_rows(query: Query, postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Which rows meet ``query``, from the rows listed under each trigram."""
    if isinstance(query, tuple):
        combine: Callable = np.logical_and if query[0] == "and" else np.logical_or
        return combine.reduce([matching_rows(part, postings, rows) for part in query[1]])
    return postings[query] if isinstance(query, str) else np.ones(rows, bool)


def trigram_postings(texts: pa.LargeStringArray, trigrams: Iterable[str]) -> dict[str, np.ndarray]:
    """Which texts contain each of the ASCII ``trigrams``, in either case, from one pass over the texts' bytes.

    Bytes that occur in no trigram count as one letter, so three letters make a small number and a table says what it means.
    """
    wanted = sorted(trigrams)
    letters = sorted(set("".join(wanted)))
    bits = len(letters).bit_length()
    number = np.zeros(256, np.uint32)
    for n, letter in enumerate(letters, 1):
        number[[ord(letter), ord(letter.upper())]] = n
    code = lambda a, b, c: a << 2 * bits | b << bits | c
    meaning = np.zeros(1 << 3 * bits, np.uint16)
    for n, trigram in enumerate(wanted, 1):
        meaning[code(*number[[ord(letter) for letter in trigram]])] = n
    found = np.zeros((len(wanted), len(texts)), bool)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    for at in range(ends[0], ends[-1] - 2, BLOCK):
        n = number[np.frombuffer(data, np.uint8, min(BLOCK + 2, ends[-1] - at), at)]
        seen = meaning[code(n[:-2], n[1:-1], n[2:])]
        places = np.flatnonzero(seen)
        rows = np.searchsorted(ends, places + at, "right") - 1
        whole = places + at + 3 <= ends[rows + 1]  # not across two texts
        found[seen[places[whole]] - 1, rows[whole]] = True
    return dict(zip(wanted, found))


def find_secrets(texts: pd.Series, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of every secret in each text, in code points, by start and then by rule."""
    column = pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = trigram_postings(column, set().union(*map(trigrams_of, queries)))
    found: list[list[tuple[int, int, str]]] = [[] for _ in range(len(column))]
    for rule, query in zip(rules, queries):
        regex = rule.regex()
        for row in np.flatnonzero(matching_rows(query, postings, len(column))):
            found[row] += rule.spans(regex, column[row].as_py())
    for spans in found:
        spans.sort(key=lambda span: span[0])  # stable: rules keep their order
    return found


def secret_spans(text: str | Column) -> Column:
    """The secrets in ``text``: an array of (start, end, kind), ends exclusive; empty for null and empty texts."""

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in found] for found in find_secrets(texts)])

    return spans(text)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted(text: str | Column) -> Column:
    """``text`` with every secret replaced by a note of its kind; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) if s else t for t, s in zip(texts, find_secrets(texts))], dtype=object)

    return clean(text)
