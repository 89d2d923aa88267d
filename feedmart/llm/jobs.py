"""Corpus jobs: each applies one operator of this subpackage to a whole stored table.

Every job takes the session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.jobs.tables import read_table
from feedmart.llm.credentials import secret_spans
from feedmart.llm.language_id import identify_languages, train, training_sample
from feedmart.llm.nearest import top_products
from feedmart.llm.packing import pack_documents
from feedmart.llm.quality import fit_quality, score_quality
from feedmart.llm.repeats import remove_repeats
from feedmart.llm.simhash import near_duplicates
from feedmart.llm.source_mix import mix_sources
from feedmart.llm.token_counts import count_tokens
from feedmart.llm.url_rules import judge_urls

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = """
SELECT * FROM VALUES
    ('block', 'net', '/'),
    ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/')
    AS rules(verdict, host, path)
"""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
)
SELECT page_id, p.host, p.path,
    (SELECT max_by(r.host || r.path, length(r.host || r.path)) FROM rules r
     WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)) AS rule,
    coalesce((SELECT max_by(r.verdict, length(r.host || r.path)) FROM rules r
     WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)), 'allow') AS verdict
FROM parsed p
"""


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of secret in every document, with all spans and a digest of those of fixed form."""
    return secret_columns(secret_spans(read_table(spark, tables_dir, "documents")))


def secret_columns(spans: DataFrame) -> DataFrame:
    """One column per kind for what ``secret_spans`` found, and texts that name all places."""
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    joined = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return spans.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size(of_kind("guess")).cast("long").alias("n_guess"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weights 5, 2, 1 takes of each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and a keep decision for each document, learned from the stored labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, fit_quality(docs, labels))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = train(*training_sample(docs.where(~held_out & F.col("doc_id").isNotNull())))
    found = identify_languages(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that is over 2048."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it is in."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.sql(URL_RULES))
