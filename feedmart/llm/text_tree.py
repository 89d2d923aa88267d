"""Document fingerprints as Merkle trees over paragraphs and sections, cut where the text itself says so.

A paragraph, the tree's leaf, ends with a line, or inside one after certain rows of three letters; a
section ends after a paragraph whose hash ends in zeros.  So an edit changes the paragraph and
section it lies in, and the cuts after it stay where they were.  Only where the text never says so
does a fixed length end one.  The root hashes the sections: equal roots mean equal texts, and where
roots differ, sections and leaves that only one side has tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every third letter or digit, then every third of the others, then one of the first half: once in about 30 characters.
LEAF_END = r"[adgjmpsvyADGJMPSVY0369][beinruxBEINRUX258 ][a-jA-J0-5 ]|[\n。！？]"
LEAVES = rf"[^\n]{{0,125}}?(?:{LEAF_END})|[^\n]{{1,128}}"
SECTION_MASK, SECTION_LEAVES = 15, 128  # one leaf in sixteen ends a section, which has at most so many
# Leaves keep six hex digits of their hash in the fingerprint, sections eight, the root 32.
DIGEST_MASK = 0xFFFFFF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, though lambdas inside ``use`` refer to it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sections(leaves: Column) -> Column:
    """The leaves' hashes in arrays, one for each section."""
    start_of = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
    marked = F.transform(leaves, lambda x, i: F.when(x.bitwiseAND(F.lit(SECTION_MASK)) == 0, i + 1))
    ends = F.array_distinct(F.concat(F.filter(marked, lambda end: end.isNotNull()), F.array(F.size(leaves))))
    step = F.lit(SECTION_LEAVES)
    between = lambda start, end: F.when(end - start > step, F.sequence(start + step, end - 1, step)).otherwise(F.array().cast("array<int>"))
    limited = lambda ends: F.flatten(F.transform(ends, lambda end, i: F.concat(between(start_of(ends, i), end), F.array(end))))
    slices = lambda ends: F.transform(ends, lambda end, i: F.slice(leaves, start_of(ends, i) + 1, end - start_of(ends, i)))
    return F.filter(_let(_let(ends, limited), slices), lambda part: F.size(part) > 0)


def leaf_hashes(text: Column) -> Column:
    """64-bit hashes of the leaves of ``text``, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(LEAVES), F.lit(0)), lambda leaf: F.xxhash64(leaf))


def leaf_digests(leaves: Column) -> Column:
    return F.transform(leaves, lambda h: h.bitwiseAND(F.lit(DIGEST_MASK)).cast("int"))


def tree_fingerprint(leaves: Column) -> Column:
    """``root:sections:leaves`` in hex, the last two joined without separators.

    ``leaves`` is a column that holds the leaves' hashes.
    """
    hashed = lambda section: F.md5(F.array_join(section.cast("array<string>"), ",").cast("binary"))
    sections = F.transform(_sections(leaves), hashed)
    short_leaves = F.transform(leaf_digests(leaves), lambda h: F.lpad(F.lower(F.hex(h)), 6, "0"))
    joined = lambda of: F.concat_ws(
        ":",
        F.substring(F.sha2(F.array_join(of, ""), 256), 1, 32),
        F.array_join(F.transform(of, lambda s: F.substring(s, 1, 8)), ""),
        F.array_join(short_leaves, ""),
    )
    return _let(sections, joined)


def differing_sections(fingerprint: Column, other: Column) -> Column:
    """Positions (from 0) of the sections of ``fingerprint`` that ``other`` doesn't have."""
    sections = lambda f: F.regexp_extract_all(F.split_part(f, F.lit(":"), F.lit(2)), F.lit("[0-9a-f]{8}"), F.lit(0))
    changed = lambda known: F.transform(sections(fingerprint), lambda s, i: F.when(~F.array_contains(known, s), i))
    return F.filter(_let(sections(other), changed), lambda i: i.isNotNull())


def likeness(digests: Column, other: Column) -> Column:
    """Twice the number of different leaves in common, by the sum of both numbers; 1 for two empty texts."""
    both = F.size(F.array_distinct(digests)) + F.size(F.array_distinct(other))
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(digests, other)) / F.greatest(both, F.lit(1)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, fingerprint) for every row of ``docs``.

    A null text counts as empty.  Rows that repeat an id or have none get a fingerprint each, an
    empty table gives no rows, and other columns are ignored.  A very long text is hashed whole, in
    about ten times its size of memory.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"), leaf_hashes(text).alias("leaves"))
    return hashed.select("doc_id", "n_chars", tree_fingerprint(F.col("leaves")).alias("fingerprint"))
