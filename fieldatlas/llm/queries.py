"""Queries that run each operator with production settings on the `documents` and `pages` tables.

Large outputs are reported as digests so that runs are easy to compare. Where a result can be
expressed in SQL, `<QUERY>_SQL` is the DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm.bpe import encode
from fieldatlas.llm.documents import text_or_empty
from fieldatlas.llm.jaccard_join import near_duplicates
from fieldatlas.llm.language import fit_language_model, identify_language
from fieldatlas.llm.packing import pack_documents
from fieldatlas.llm.quality import score_quality
from fieldatlas.llm.search import search
from fieldatlas.llm.sharding import assign_shards
from fieldatlas.llm.substring_dedup import remove_repeated_passages
from fieldatlas.llm.suffix_array_dedup import remove_repeated_bytes
from fieldatlas.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from fieldatlas.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")

# The token id that ends a document in a packed sequence.
EOS_TOKEN_ID = 2

# Each rule is (host suffix, path prefix, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    pieces_df = pack_documents(DOCUMENTS.read(spark, data_dir), EOS_TOKEN_ID)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of each document with an id divisible by 50."""
    docs = DOCUMENTS.read(spark, data_dir)
    queries_df = docs.filter(F.col("doc_id") % 50 == 0)
    return search(docs, queries_df.withColumnRenamed("doc_id", "query_id"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return per-document counts and digests."""
    return remove_repeated_bytes(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return per-document counts and digests."""
    deduplicated_df = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _is_held_out())
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    clusters_df = near_duplicates(
        DOCUMENTS.read(spark, data_dir), n_words=4, threshold=0.85
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by size in bytes."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode(DOCUMENTS.read(spark, data_dir), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, reference distances, and `kept` flag."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text", "lang")
    return score_quality(docs).drop("text", "lang")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule from `URL_RULES`, and verdict."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1).select(F.inline(rules_array)).toDF("host", "path", "verdict")
    )
    verdicts_df = apply_url_rules(PAGES.read(spark, data_dir), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT row_number() OVER () AS n, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
