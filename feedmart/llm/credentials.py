"""Finding secrets in texts: by known forms, and by how many guesses a value would take.

Three forms are fixed: assignments to a credential name, access key ids and long hex runs.
Beyond them, values that stand in a credential context (after ``password is``, ``auth:`` and
the like, or in a URL's user part) are secrets if they are hard to guess.  The cost of
guessing is the cheapest way to write the value as a row of words, dates, repeats, keyboard
walks and characters tried one by one, found by dynamic programming.  Words are ranked by how
often the documents use them, so that ``the password is incorrect`` holds no secret.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date
from math import log10
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.texts import use_small_batches
from feedmart.session import checkpoint_root

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Any name with a value after it; names are tried from their start, so long ones cost no more than they are long.
CONTEXT = re.compile(
    r"""(?<![a-z0-9_-])(?:(?P<name>[a-z0-9_-]++)["']?(?:\x20*+(?:=>|:=|[:=])\x20*+|\x20(?:is|was)\x20)["']?(?:(?:basic|bearer|token)\x20++)?"""
    r"""|bearer\x20++)["']?(?P<value>[^\s"'<>,;()]{6,})""",
    re.ASCII | re.IGNORECASE,
)
# Credentials, but no authors, passengers, secretaries or tokenizers.
CREDENTIAL = re.compile(
    r"pass(?:word|wd|phrase|code)|pwd|secret(?!ar)|token(?!i[sz])|credential|bearer|auth(?:ori[sz]|entic)ation"
    r"|(?:api|access|private)[_-]?key|(?:pass|auth)(?![a-z])",
    re.IGNORECASE,
)
# Addresses, file paths and dotted names are secret only if one of their parts is, and plain words are none.
MANY_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://|www\.|~?/|\.\.?/|[a-z]:\\).*|[^\W\d]+(?:\.[^\W\d]+)+\W*|\d+(?:\.\d+)+", re.IGNORECASE)
CALLED = re.compile(r"[^\W\d]\w*(?:\.\w+)*")  # a function's name in code
PART_END, PLAIN_PART = re.compile(r"[^\w-]+"), re.compile(r"[A-Za-z]?[a-z_-]*|[A-Z_-]*")
USER_PART = re.compile(r"://[^\s:/@]+:([^\s:/@]{6,})@")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "bearer", "auth", "key")
MARKER = "[REDACTED]"

# Words that people put where a secret belongs, most frequent first; a word costs its rank.
COMMON_WORDS = (
    "password secret token test example admin user login welcome changeme default master root guest "
    "letmein dragon monkey sunshine princess football baseball superman batman shadow hello love "
    "summer winter spring autumn monday friday january march june july october december "
    "key api auth access private public your my the this that here value string name none null true false "
    "placeholder insert replace dummy sample demo foo bar baz temp change company server database dev prod "
    "incorrect invalid wrong required missing expired correct valid unknown empty optional encrypted stored hidden"
).split()
DICTIONARY_WORDS = 50_000  # about so many of the documents' most frequent words are known besides
TEXT_GROUPS, SEVERAL = 16, 4  # texts are dealt to groups, and a word is known if so many of them use it
WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]{2,32}(?![^\W\d_])")
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
YEARS = range(1900, 2100)
DATE_FORMS = tuple(re.compile(p) for p in (r"(\d{4})([-/._]?)(\d\d)\2(\d\d)", r"(\d\d)([-/._]?)(\d\d)\2(\d{4})"))
SEGMENT_COST = 0.3  # the guesser doesn't know where segments end: each doubles the guesses
SECRET_COST = 10.5  # log10 of the guesses from which a value counts as a secret


def _steps() -> set[str]:
    """Pairs of neighbours on the keyboard or in the alphabet, either way."""
    pairs = {row[i : i + 2] for row in KEYBOARD_ROWS for i in range(len(row) - 1)}
    return pairs | {p[::-1] for p in pairs}


WORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = 32
STEPS = _steps()


def _character_cost(c: str) -> float:
    if c in "_-.":  # usual between words
        return log10(4)
    return log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def _is_date(part: str) -> bool:
    for form, order in zip(DATE_FORMS, ((1, 3, 4), (4, 3, 1)), strict=True):
        if found := form.fullmatch(part):
            year, month, day = (int(found[i]) for i in order)
            for m, d in ((month, day), (day, month)):
                try:
                    return year in YEARS and bool(date(year, m, d))
                except ValueError:
                    continue
    return False


def guess_cost(value: str, ranks: dict[str, int] = WORD_RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes."""
    lower, best = value.lower(), [0.0]
    if len(lower) != len(value):  # a few letters become two
        lower = value
    same = walk = 0  # where the run of one character, and the keyboard walk, that end here began
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        if end > 1 and c != value[end - 2]:
            same = end - 1
        if end > 1 and lower[end - 2 : end] not in STEPS:
            walk = end - 1
        options = [best[end - 1] + _character_cost(c)]
        if end - same >= 3:
            options.append(best[same] + SEGMENT_COST + _character_cost(c) + log10(end - same))
        if end - walk >= 3:
            options.append(best[walk] + SEGMENT_COST + log10(len(STEPS) / 2) + log10(end - walk))
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            if rank := ranks.get(lower[start:end]):
                cased = 0.0 if value[start:end] == lower[start:end] else log10(2) + 0.3
                options.append(best[start] + SEGMENT_COST + log10(rank + 1) + cased)
        for length in (8, 10):
            if end >= length and c.isdigit() and _is_date(value[end - length : end]):
                options.append(best[end - length] + SEGMENT_COST + log10(len(YEARS) * 366))
        best.append(min(options))
    return best[-1]


def _is_secret(value: str, ranks: dict[str, int]) -> bool:
    parts = [value]
    if MANY_PARTS.fullmatch(value):
        parts = [p for p in PART_END.split(value) if not PLAIN_PART.fullmatch(p)]
    return MARKER not in value and any(guess_cost(part, ranks) >= SECRET_COST for part in parts)


def _context_values(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of what stands in a credential context; a short value may be the name of the next."""
    lower, at = text.lower(), 0
    if any(w in lower for w in CONTEXT_WORDS):
        while found := CONTEXT.search(text, at):
            name, value = found["name"], found["value"]
            if text[found.end() : found.end() + 1] == "(" and CALLED.fullmatch(value):
                is_given = False
            elif name:
                is_given = bool(CREDENTIAL.search(name))
            else:  # a plain bearer may be a person: what follows is then all letters
                is_given = not value.strip(".:!?-").replace("-", "").isalpha()
            if is_given:
                yield found.span("value")
                at = found.start("value") if len(value) <= 64 else found.end("value")
            else:
                at = found.start("value")
    if "://" in text:
        yield from (m.span(1) for m in USER_PART.finditer(text))


def _words(text: str) -> list[str]:
    """The words of a text in lower case; names in code are split at underscores and capitals."""
    return WORD.findall(CAPITAL.sub(" ", text).lower())


def _count_words(texts: Iterable[str]) -> Counter[str]:
    """Uses of words; a text's words that it also gives as a credential don't count there."""
    pieces, found = Counter(), Counter()
    for text in texts:
        if given := {w for start, end in _context_values(text) for w in _words(text[start:end])}:
            found.update(w for w in _words(text) if w not in given)
        else:
            pieces.update(text.split())
    for piece, uses in pieces.items():
        for word in _words(piece):
            found[word] += uses
    return found


def word_ranks(docs: DataFrame, most: int = DICTIONARY_WORDS) -> dict[str, int]:
    """Ranks of about the ``most`` most frequent words of all texts, and of ``COMMON_WORDS``.

    Only words in several different texts count, so that a password that leaks twice isn't one.
    Texts are dealt to groups by a hash, which puts copies together, and groups are counted.  Of
    the words that are about as frequent as the last, a hash chooses, so the driver gets no more
    rows than it needs.
    """
    use_small_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups: dict[int, list[str]] = {}
            for text in batch["text"].dropna():
                groups.setdefault(crc32(text.encode()) % TEXT_GROUPS, []).append(text)
            uses, seen = Counter(), Counter()
            for group, texts in groups.items():
                found = _count_words(texts)
                uses.update(found)
                seen.update(dict.fromkeys(found, 1 << group))  # each group adds its bit once
            if uses:
                yield pd.DataFrame({"word": list(uses), "uses": list(uses.values()), "groups": [seen[w] for w in uses]})

    counted = docs.select("text").mapInPandas(count, "word string, uses long, groups long")
    words = counted.groupBy("word").agg(F.sum("uses").alias("uses"), F.bit_or("groups").alias("groups"))
    words = words.where(F.bit_count("groups") >= SEVERAL).select("word", "uses", F.floor(8 * F.log2("uses")).alias("level")).checkpoint()
    least, share, room = -1, 1.0, most
    for level, alike in sorted(words.groupBy("level").count().collect(), reverse=True):  # at most 8 * 63 levels
        if alike > room:
            least, share = level, room / alike
            break
        room -= alike
    chosen = F.pmod(F.xxhash64("word"), F.lit(1_000_000_000)) < int(share * 1_000_000_000)
    top = words.where((F.col("level") > least) | ((F.col("level") == least) & chosen)).select("word", "uses").collect()
    ranks = {word: rank for rank, (word, _) in enumerate(sorted(top, key=lambda r: (-r["uses"], r["word"])), 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in WORD_RANKS.items()}


def find_secrets(text: str, ranks: dict[str, int] = WORD_RANKS) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all spans in order of start, then of ``KINDS``; ends are exclusive."""
    found = []
    lower = text.lower()
    if any(w in lower for w in CONTEXT_WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    past = 0
    for start, end in sorted(_context_values(text)):
        if start >= past and _is_secret(text[start:end], ranks):
            found.append((start, "guess", end))
            past = end
    return sorted(set(found), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def redact(text: str, ranks: dict[str, int] = WORD_RANKS) -> str:
    """``text`` with every run of overlapping spans replaced by a marker."""
    parts, at = [], 0
    for start, _, end in find_secrets(text, ranks):
        if start >= at:
            parts += [text[at:start], MARKER]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: spans is an array of (start, kind, end) in code points.

    A null text is empty; rows that repeat are scanned each; other columns are ignored.
    """

    ranks = word_ranks(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t or "", ranks)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id string, spans array<struct<start: int, kind: string, end: int>>"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(scan, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a marker and ``n_chars`` brought up to date where there is one.

    Null texts stay null, and rows without secrets stay as they are.
    """

    ranks = word_ranks(docs)

    @F.pandas_udf("string")
    def without_secrets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: redact(text, ranks), na_action="ignore")

    redacted = docs.withColumn("text", without_secrets("text"))
    if "n_chars" not in docs.columns:
        return redacted
    length = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", length)
