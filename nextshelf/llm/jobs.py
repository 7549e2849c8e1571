"""Jobs that run the operators with production settings on the full tables in a source directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, length, lit, sha2

from nextshelf.llm import bpe, packing, quality, urls
from nextshelf.llm.chat import format_chats
from nextshelf.llm.fingerprints import Fingerprinter
from nextshelf.llm.language_model import LanguageModel
from nextshelf.llm.lines import remove_repeated_lines
from nextshelf.llm.near_duplicates import find_duplicate_clusters
from nextshelf.llm.toxicity import ToxicityModel
from nextshelf.sources.reader import read_raw_table
from nextshelf.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.5

SITE_RULES = (
    urls.SiteRule(urls.BLOCK, "net", "/"),
    urls.SiteRule(urls.ALLOW, "example.net", "/en/"),
    urls.SiteRule(urls.BLOCK, "example.com", "/de/"),
    urls.SiteRule(urls.ALLOW, "org", "/fr/"),
)

# Hostname keywords that label a page as unwanted without manual review.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")


def token_digests(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing output across tokenizers."""
    vocabulary = _load_vocabulary(spark, tokenizer, "word_bpe_49k.json")
    tokens = _read_documents(spark, source).select(
        "doc_id", bpe.round_trip(col("text"), vocabulary).alias("tokens")
    )
    return tokens.select(
        "doc_id",
        (length("tokens.ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the lowest ID in its near-duplicate cluster and flag the one to keep."""
    clusters = find_duplicate_clusters(_read_documents(spark, source))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to mined rules.

    Rules are mined from labeled pages (unwanted if toxic or low quality) and from pages whose hostname
    contains one of `UNWANTED_HOST_WORDS`.
    """
    pages = read_raw_table(spark, source, "pages").select("page_id", "url")
    labels = read_raw_table(spark, source, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS bad"
    )
    has_unwanted_host = arrays_overlap(
        urls.tokenize_url(col("url")),
        lit([f"host:{word}" for word in UNWANTED_HOST_WORDS]),
    )
    examples = pages.join(labels, "page_id", "left").select(
        "url", (has_unwanted_host | col("bad")).alias("unwanted")
    )
    return urls.classify_urls(pages, SITE_RULES, urls.mine_rules(examples)).drop("url")


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's responses."""
    return format_chats(read_raw_table(spark, source, "conversations"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove three-line windows that occurred earlier in the corpus from each document."""
    return remove_repeated_lines(_read_documents(spark, source))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, source)
    score = train_toxicity_model(spark, docs, source).score(col("text"))
    scored = docs.select("doc_id", _in_fold(0).alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `source`, excluding the held-out fold."""
    return ToxicityModel.train(
        docs, read_raw_table(spark, source, "labels").filter(~_in_fold(0))
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return packing_manifest(_read_documents(spark, source), tokenizer)


def packing_manifest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each chunk's position in sequences of `SEQUENCE_TOKENS`, replacing its token IDs with a checksum."""
    chunks = (
        _chunk_documents(docs, tokenizer)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_sequences(chunks, SEQUENCE_TOKENS)


def training_sequences(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the token IDs of each sequence."""
    return packing.assemble_sequences(
        packing.pack_sequences(
            _chunk_documents(_read_documents(spark, source), tokenizer), SEQUENCE_TOKENS
        )
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint for each document, to be stored and compared with later crawls."""
    return _read_documents(spark, source).select(
        "doc_id", Fingerprinter().fingerprint(col("text")).alias("fingerprint")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document, flagging whether it fails either base rule and whether it is kept."""
    assessed = quality.assess_quality(_read_documents(spark, source))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a language model trained on the same corpus, with a fifth held out."""
    docs = _read_documents(spark, source).withColumn("held_out", _in_fold(1))
    model = LanguageModel.train(docs.filter(~col("held_out")))
    train_tokens = lit(model.statistics.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return materialize(model.score(docs).select(*columns))


JOBS = (
    url_verdicts,
    toxicity_scores,
    quality_verdicts,
    language_model_scores,
    deduplicated_lines,
    near_duplicate_classes,
    document_fingerprints,
    formatted_chats,
    token_digests,
    packed_pieces,
    training_sequences,
)


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_table(spark, source, "documents").select("doc_id", "text")


def _chunk_documents(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    vocabulary = _load_vocabulary(docs.sparkSession, tokenizer, "byte_bpe_50k.json")
    return packing.tokenize_and_chunk(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _in_fold(fold: int) -> Column:
    """Return whether `doc_id` belongs to the given fold of a deterministic five-fold split."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _load_vocabulary(
    spark: SparkSession, path: str | None, default_filename: str
) -> bpe.Vocabulary:
    """Load the tokenizer file at `path`, defaulting to `default_filename` in the local `TOKENIZER_DIR`."""
    return bpe.Vocabulary.read(
        spark,
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_filename}",
    )
