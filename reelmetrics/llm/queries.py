"""One entry point for each corpus job: a function of (spark, data_dir) over the tables in that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.decontamination import find_contaminated
from reelmetrics.llm.hard_negatives import mine_hard_negatives
from reelmetrics.llm.licenses import scan_licenses
from reelmetrics.llm.mixing import mix_sources
from reelmetrics.llm.near_duplicates import group_near_duplicates
from reelmetrics.llm.pii import PATTERN_KINDS, find_personal_data, train_field
from reelmetrics.llm.quality_model import score_quality, train_quality_model
from reelmetrics.llm.quality_rules import apply_quality_rules
from reelmetrics.llm.toxicity import score_toxicity, train_toxicity_chain
from reelmetrics.llm.urls import judge_urls
from reelmetrics.llm.warc import page_of, read_archives, write_archives
from reelmetrics.llm.whitening import whitened_components
from reelmetrics.session import shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    """A third of all ids, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents that models may learn from."""
    labels = _table(spark, data_dir, "labels").where(~_held_out()).dropDuplicates(["doc_id"])
    return _table(spark, data_dir, "documents").join(labels, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model trained on labels outside the held-out third."""
    metadata = ("n_chars",)
    model = train_quality_model(_examples(spark, data_dir), "text", "quality", metadata)
    scored = score_quality(_table(spark, data_dir, "documents"), model, "text", metadata)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item."""
    return find_contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal and similar documents that every document belongs to."""
    return group_near_duplicates(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_field(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    return judge_urls(_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by category, by models trained on labels outside the held-out third."""
    return score_toxicity(_table(spark, data_dir, "documents"), train_toxicity_chain(_examples(spark, data_dir)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def _whole_numbers(embedding: str, scale: int, shift: int = 0) -> Column:
    """The vector times ``scale``, rounded down, plus ``shift``; null in place of entries that aren't finite."""
    def whole(c: Column) -> Column:
        c = c.cast("double")
        return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.floor(c * scale).cast("long") + shift)
    return F.transform(embedding, whole)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    A seventh of the labels moves on by one, so that lists hold close rows of other labels even where labels follow closeness.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", label, _whole_numbers("embedding", 256).alias("x"))
    return mine_hard_negatives(vectors, "vec_id % 50 = 0")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 leading components of all embeddings, scaled to equal variance."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", _whole_numbers("embedding", 64, 1_000_000).alias("x"))
    return whitened_components(vectors, "x").select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records that they hold."""
    folder = shared_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        page_of("record_id").try_cast("long").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page_of("refers_to").try_cast("long").alias("refers_to"), "url", "error")
