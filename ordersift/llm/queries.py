"""Per-document reports that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.llm.corpus import load_table
from ordersift.llm.decontamination import find_contamination
from ordersift.llm.language_id import LanguageModel, identify_languages
from ordersift.llm.line_dedup import dedup_lines
from ordersift.llm.main_text import extract_main_text
from ordersift.llm.mixing import plan_mix
from ordersift.llm.quality import LikelihoodRatio, evaluate_quality
from ordersift.llm.secret_scan import BASE_RULES, SecretLedger
from ordersift.llm.simhash import near_duplicate_groups
from ordersift.llm.substring_dedup import remove_repeated_passages
from ordersift.llm.suffix_dedup import remove_repeated_bytes
from ordersift.operators.scratch import create_scratch_folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed in duplicate 35-word passages, and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    return dedup_lines(load_table(spark, data_dir, "documents")).drop("document")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words overlapping benchmark passages, and a hash of the matched item ids."""
    contamination = find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_length("hit_words").alias("n_hit"),
        _array_length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    plan = plan_mix(load_table(spark, data_dir, "documents"))
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets with a new ledger. Report counts and a hash for the base rules, plus all spans."""
    scanned = SecretLedger(create_scratch_folder(spark)).scan(
        load_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            _array_length(filter_findings(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and pass/fail flags. The trusted set is the documents labeled good and not flagged toxic."""
    docs = load_table(spark, data_dir, "documents")
    trusted = load_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return evaluate_quality(docs, LikelihoodRatio.fit(docs, trusted))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the DOM path it was extracted from."""
    articles = extract_main_text(load_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of bytes removed in previously seen 100-byte substrings, and a hash of the rest."""
    deduplicated = remove_repeated_bytes(load_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_length("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training to measure accuracy."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for language identification. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _array_length(array: Column | str) -> Column:
    return F.array_size(array).cast("bigint")
