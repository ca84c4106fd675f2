"""Jobs that run each corpus operator on a full table. Each takes a SparkSession and a directory of Parquet tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import BytePairCodec, pack_token_ids
from riskframe.llm.exact_duplicates import exact_duplicate_groups
from riskframe.llm.main_text import main_text
from riskframe.llm.maxscore import quantized_terms, find_top_k_matches
from riskframe.llm.minhash import MinHashConfig
from riskframe.llm.near_duplicates import near_duplicate_components
from riskframe.llm.packing import pack_best_fit, chunk_documents
from riskframe.llm.quality import QualityFilter
from riskframe.llm.secret_scan import ENTROPY, SECRET_PATTERNS, find_secret_spans
from riskframe.llm.surrogates import replace_personal_data
from riskframe.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from riskframe.operators.reshape import create_metadata_df
from riskframe.sources.catalog import Catalog

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

# Documents have no URL, so use their source as the host and their language as the path.
QUALITY_FILTER = QualityFilter(host="source", path="lang")

SECRET_CONFIG_KEY = "spark.riskframe.surrogates.secret"
_DEMO_SECRET = "not a secret"

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    groups_df = exact_duplicate_groups(Catalog(spark, data_dir).table("documents"))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its text and site, and flag those to keep."""
    catalog = Catalog(spark, data_dir)
    return QUALITY_FILTER.scores(catalog.table("documents"), catalog.table("labels"))


def tokenize_and_chunk(docs_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks of packed token ids that each fit in one sequence."""
    codec = BytePairCodec(docs_df.sparkSession, vocabulary, compiled=True)
    encoded_df = docs_df.select(
        "doc_id", pack_token_ids(codec.encode("text")).alias("ids")
    )
    return chunk_documents(encoded_df, SEQUENCE_TOKENS, SEPARATOR_ID)


def packing_layout(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = tokenize_and_chunk(
        Catalog(spark, data_dir).table("documents"), vocabulary
    )
    return pack_best_fit(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
        ["doc_id", "piece"],
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top five inner-product matches of each embedding whose id is divisible by 50."""
    embeddings_df = Catalog(spark, data_dir).table("embeddings")
    corpus_df = embeddings_df.select(
        "vec_id", quantized_terms("embedding", scale=256).alias("terms")
    )
    return find_top_k_matches(
        corpus_df.filter("vec_id % 50 = 0"), corpus_df, k=5
    ).withColumnRenamed("match_id", "vec_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the token ids and decoded text."""
    codec = BytePairCodec(spark, vocabulary)
    encoded_df = (
        Catalog(spark, data_dir)
        .table("documents")
        .select("doc_id", codec.encode("text").alias("ids"))
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams overlap by at least 80%, and keep the first document in each cluster."""
    return near_duplicate_components(
        Catalog(spark, data_dir).table("documents"), MinHashConfig(shingle_words=2)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates.

    The secret is read from the session config `spark.riskframe.surrogates.secret`. If it is unset, the job warns and
    falls back to a public demo secret, which lets anyone check a guessed value against its surrogate.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        warnings.warn(
            f"Set {SECRET_CONFIG_KEY} before sharing these documents", stacklevel=2
        )
    return replace_personal_data(
        Catalog(spark, data_dir).table("documents").select("doc_id", "text"), secret
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = (
        Catalog(spark, data_dir)
        .table("pages")
        .select("page_id", "url", main_text("html").alias("text"))
    )
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    `spans` lists all findings. `base_sha256` is a checksum of that list excluding entropy-based findings.
    `values_sha256` is the same with each assignment narrowed to its value, which is the part that gets redacted.
    """

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        fields = start_field, "rank", "end", "kind"
        sorted_spans = F.sort_array(
            F.transform(
                spans,
                lambda span: F.struct(*(span[name].alias(name) for name in fields)),
            )
        )
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda span: F.concat_ws(":", span.kind, span[start_field], span.end),
            ),
            ",",
        )

    pattern_spans = F.filter("found", lambda span: span.kind != ENTROPY)
    scanned_df = (
        Catalog(spark, data_dir)
        .table("documents")
        .select("doc_id", find_secret_spans("text").alias("found"))
    )
    return scanned_df.select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.sha2(format_spans(pattern_spans, "value_start"), 256).alias("values_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the longest rule that matches its URL."""
    pages_df = Catalog(spark, data_dir).table("pages").select("page_id", "url")
    return apply_url_rules(
        pages_df, create_metadata_df(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")
