"""Corpus jobs over the document and page tables: (spark, data_dir) -> DataFrame.

Each job applies one operator to the whole table and reduces its output to ids, counts and
digests that are easy to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recoflow.llm import language_id, packing, quality_rules as rules
from recoflow.llm.decontamination import mark_contaminated
from recoflow.llm.lexical_search import search
from recoflow.llm.mixing import mix_sources
from recoflow.llm.phrases import best_phrases, mine_phrases
from recoflow.llm.quality_classifier import fit_quality_model, quality_score, statistics_of
from recoflow.llm.repeated_spans import kept_sha256, mark_repeated_spans
from recoflow.llm.secret_scan import PATTERNS, find_secrets
from recoflow.llm.simhash import near_duplicate_groups
from recoflow.llm.text import corpus_table
from recoflow.llm.url_filter import Rule, filter_urls
from recoflow.llm.warc import read_archives, write_archives
from recoflow.sources.scratch import materialise, temporary_folder

ACCEPTED_SCORE = 0.3
PHRASES_PER_LANGUAGE = 2_000
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def id_fold(id_col: str, folds: int) -> Column:
    """A fixed fold of every row, from its id alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    docs = corpus_table(spark, data_dir, "documents")
    sample = rules.labelled_sample(docs, corpus_table(spark, data_dir, "labels"), rules.SAMPLE_PER_LABEL)
    return rules.apply_quality_rules(docs, rules.fit_classifier(sample)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, label and calibration part of the labelled documents outside the held-out fold."""
    known = (labels.where(F.col("quality").isin(0, 1) & (id_fold("doc_id", 5) != 0))
             .select("doc_id", F.col("quality").alias("label")))
    stats = docs.select("doc_id", *[c for c in docs.columns if c == "stats"] or [statistics_of("text").alias("stats")])
    return stats.join(known, "doc_id").select("stats", "label", F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("part"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated quality score of every document; one id fold in five is never learned from."""
    docs = corpus_table(spark, data_dir, "documents")
    # The statistics are small; written once, they serve the fit and the scores.
    statistics = materialise(docs.select("doc_id", statistics_of("text").alias("stats")), "quality-statistics")
    model = fit_quality_model(labelled_statistics(statistics, corpus_table(spark, data_dir, "labels")))
    scored = statistics.select("doc_id", quality_score(model, F.col("stats")).alias("score"))
    return scored.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one id fold in four is never learned from."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = id_fold("doc_id", 4) == 2
    examples = language_id.labelled_examples(docs.where(~held_out), "lang", "text", "doc_id")
    return language_id.identify_languages(docs.select("doc_id", "text"), examples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in freshly written WARC archives says, read back from them."""
    folder = temporary_folder(spark, "warc")
    records = read_archives(write_archives(corpus_table(spark, data_dir, "pages"), folder), folder, payloads=False)
    field = F.col("fields").getItem
    page = lambda name: F.regexp_extract(field(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.where("problem IS NULL").select(
        page("warc-record-id").alias("page_id"), field("x-payload-length").cast("long").alias("payload_bytes"),
        F.substring_index(field("warc-payload-digest"), ":", -1).alias("payload_digest"),
        field("warc-type").alias("record_type"), page("warc-refers-to").alias("refers_to"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by fixed pattern, and all and the live spans as kind:start:end."""
    found = find_secrets(corpus_table(spark, data_dir, "documents"))
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(*PATTERNS)), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"),
                        joined(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    marked = mark_contaminated(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                          F.col("component").alias("component_id"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document an earlier one already holds, and a digest of the rest."""
    marked = mark_repeated_spans(corpus_table(spark, data_dir, "documents"))
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         removed.alias("n_removed"), F.size("repeated").cast("long").alias("n_spans"),
                         kept_sha256("text", "repeated").alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most above chance."""
    mined = mine_phrases(corpus_table(spark, data_dir, "documents"))
    return best_phrases(mined, PHRASES_PER_LANGUAGE).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix in which each source has its target share."""
    mixed = mix_sources(corpus_table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    found = search(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
