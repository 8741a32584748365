"""Predefined queries that each apply one corpus operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyfolio.llm.corpus import read_corpus_table
from tallyfolio.llm.decontamination import find_leaks
from tallyfolio.llm.embedding_dedup import find_embedding_groups
from tallyfolio.llm.line_dedup import dedup_lines
from tallyfolio.llm.main_text import extract_main_text
from tallyfolio.llm.packing import pack_documents
from tallyfolio.llm.secret_scan import (
    NOVEL_SECRET_KIND,
    KNOWN_SECRET_KINDS,
    find_secrets,
)
from tallyfolio.llm.simhash import find_simhash_groups
from tallyfolio.llm.token_store import read_token_store, write_token_store
from tallyfolio.llm.tokenizing import get_tokenizer_path
from tallyfolio.llm.toxicity import REJECT_THRESHOLD, toxicity_score, train_toxicity
from tallyfolio.llm.toxicity_model import ToxicityModel
from tallyfolio.llm.url_filter import classify_urls
from tallyfolio.llm.url_rules import ALLOW, BLOCK, Rule
from tallyfolio.storage.scratch import new_scratch_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
_HOLDOUT_PREDICATE = "crc32(cast(doc_id AS string)) % 3 <=> 1"


def get_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the documents, holding out a third of the labels for evaluation."""
    return train_toxicity(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(~expr(_HOLDOUT_PREDICATE)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, whether it is rejected, and whether it is in the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = toxicity_score("text", get_toxicity_model(spark, documents, data_dir))
    scored = documents.select(
        "doc_id", expr(_HOLDOUT_PREDICATE).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= REJECT_THRESHOLD).cast("int")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = find_simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, token count and checksum."""
    path = output_dir or (new_scratch_folder(spark) / "tokens").path
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        path,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the location of each document piece after packing into sequences of up to 1,024 tokens."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per piece, with a checksum of its token ids in the packed sequence."""
    sequences = pack_documents(
        documents, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    checksum = expr("crc32(substring(ids, 4 * offset + 1, 4 * length))").alias(
        "ids_crc32"
    )
    pieces = sequences.select(
        "sequence_id", "tier", "step_group", "ids", inline("pieces")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_group",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, either directly by ``URL_RULES`` or through an alias."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and alignment score."""
    return find_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with the number of lines removed."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("document")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the minimum id in its group, and whether deduplication keeps it."""
    groups = find_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the known-kind spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, KNOWN_SECRET_KINDS),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != NOVEL_SECRET_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(NOVEL_SECRET_KIND),
    )
