"""Job entry points that run each operator on a data directory with production settings."""

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sheetmill import storage
from sheetmill.execution import materialize, repartition_if_small
from sheetmill.llm.corpus import read_corpus_table
from sheetmill.llm.decontamination import (
    BLOCK_CHARS,
    find_item_matches,
    count_hits_per_item,
    mark_contaminated,
)
from sheetmill.llm.exact_dedup import mark_exact_duplicates
from sheetmill.llm.fixity import build_merkle_trees, list_archives, locate_corruption
from sheetmill.llm.jaccard_join import cluster_near_duplicates
from sheetmill.llm.labelled import in_fold
from sheetmill.llm.lexical_search import search
from sheetmill.llm.licenses import scan_licenses
from sheetmill.llm.line_templates import drop_recurring_lines
from sheetmill.llm.manifest import (
    attach_proofs,
    has_valid_proof,
    build_manifest,
    differences,
    build_inclusion_proofs,
    load_manifest,
    save_manifest,
    verify_rows,
)
from sheetmill.llm.mixing import DIMENSIONS, mix_sources, with_topic_and_tokens
from sheetmill.llm.pii import (
    load_detector,
    detect_pii_spans,
    redact,
    save_detector,
    train_detector,
)
from sheetmill.llm.pii_examples import generate_synthetic_examples
from sheetmill.llm.quality import quality_score, train_quality
from sheetmill.llm.search_index import add_to_index, search_index
from sheetmill.llm.token_counts import count_tokens, load_vocabulary
from sheetmill.llm.topics import with_learned_topics
from sheetmill.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from sheetmill.llm.warc import build_resource_record, write_archives
from sheetmill.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
# (number of folds, index of the fold whose labels are excluded from training)
TOXICITY_HELD_OUT_FOLD = (3, 1)
QUALITY_HELD_OUT_FOLD = (5, 0)
DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(_read_documents(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = _read_documents(spark, data_dir)
    score = toxicity_score(learn_toxicity(docs, data_dir))
    return _build_predictions(
        docs, score, TOXICITY_THRESHOLD, in_fold(*TOXICITY_HELD_OUT_FOLD)
    )


def learn_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "toxic", in_fold(*TOXICITY_HELD_OUT_FOLD)
    )
    return train_toxicity(docs, labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label (1 is good) and ``held_out`` flag."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_HELD_OUT_FOLD)
    model = train_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _build_predictions(docs, quality_score(model), QUALITY_THRESHOLD, held_out)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and classify how restrictive they are."""
    return scan_licenses(repartition_if_small(_read_documents(spark, data_dir)))


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return the benchmark items found in each document.

    The documents are scanned once per ``block_chars`` characters of benchmark text.
    """
    items = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contaminated(
        _read_documents(spark, data_dir), items, block_chars=block_chars
    )


def count_benchmark_leaks(
    spark: SparkSession, data_dir: str, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Count the documents that contain each leaked benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return count_hits_per_item(
        find_item_matches(
            _read_documents(spark, data_dir), items, block_chars=block_chars
        )
    )


def plan_source_mix(
    spark: SparkSession,
    data_dir: str,
    topic_column: str | None = None,
    tokens_column: str | None = None,
    n_topics: int | None = None,
) -> DataFrame:
    """Return each document's sampling probability in a rebalanced mix, and whether it was sampled.

    Pass ``topic_column`` and ``tokens_column`` if the table already has topics and token counts.
    Pass ``n_topics`` to learn that many topics per language. With neither source of topics, they
    are approximated from keywords.
    """
    if topic_column and n_topics:
        raise ValueError("topics are either taken from a column or learned")
    docs = _read_documents(spark, data_dir)
    if topic_column or tokens_column:
        docs = spark.read.parquet(table_path(data_dir, "documents"))
    enriched_docs = with_topic_and_tokens(
        repartition_if_small(docs), topic_column, tokens_column
    )
    if n_topics:
        passthrough_columns = ["doc_id", "source", "lang", "n_tokens"]
        enriched_docs = with_learned_topics(
            enriched_docs, passthrough_columns, n_topics
        )
    return mix_sources(
        materialize(enriched_docs.select("doc_id", *DIMENSIONS, "n_tokens"))
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.75 on five-word shingles)."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str, crawled_on: date
) -> DataFrame:
    """Write all pages to compressed WARC files in ``archive_dir`` and return the file listing."""
    pages = read_corpus_table(spark, data_dir, "pages")
    record = build_resource_record(
        pages.page_id, pages.url, pages.html, lit(crawled_on.isoformat())
    )
    return write_archives(pages.select(record.alias("record")), archive_dir)


def audit_replicas(
    spark: SparkSession, data_dir: str, *, mirrors: Sequence[str]
) -> DataFrame:
    """Locate corruption in a directory of WARC files and its ``mirrors``."""
    replica_dirs = {str(path): path for path in (data_dir, *mirrors)}
    return locate_corruption(
        build_merkle_trees(list_archives(spark, replica_dirs)), list(replica_dirs)
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabulary_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte count, token count and ``over_limit`` flag.

    The default vocabulary is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = vocabulary_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    counts = count_tokens(
        repartition_if_small(_read_documents(spark, data_dir)), load_vocabulary(path)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    return search(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        k,
    )


def index_documents(spark: SparkSession, data_dir: str, *, index_dir: str) -> DataFrame:
    """Add the documents in ``data_dir`` to the search index in ``index_dir`` and return their count."""
    add_to_index(docs := _read_documents(spark, data_dir), index_dir)
    return docs.agg(count("doc_id").alias("n_added"))


def search_indexed_documents(
    spark: SparkSession, data_dir: str, k: int = 10, *, index_dir: str
) -> DataFrame:
    """Like ``search_benchmark_items``, but query an existing index without reading document text."""
    return search_index(index_dir, read_corpus_table(spark, data_dir, "benchmark"), k=k)


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of all documents and an inclusion proof for each one."""
    return build_inclusion_proofs(build_manifest(_read_documents(spark, data_dir)))


def verify_copy(spark: SparkSession, data_dir: str, *, copy_dir: str) -> DataFrame:
    """Verify each document in ``copy_dir`` against the Merkle root of the originals."""
    return verify_rows(
        _read_documents(spark, copy_dir),
        build_manifest(_read_documents(spark, data_dir)),
    )


def publish_manifest(
    spark: SparkSession, data_dir: str, *, manifest_dir: str
) -> DataFrame:
    """Save the documents' Merkle manifest to the new directory ``manifest_dir`` and return its root."""
    save_manifest(build_manifest(_read_documents(spark, data_dir)), manifest_dir)
    manifest = load_manifest(spark, manifest_dir)
    root = lit(manifest.root).cast("string").alias("root")
    return manifest.leaves.agg(count("*").alias("n_documents")).select(
        root, "n_documents"
    )


def compare_with_manifest(
    spark: SparkSession, data_dir: str, *, manifest_dir: str, root: str | None = None
) -> DataFrame:
    """Return the documents removed, added or modified since a manifest was published.

    The original documents are not required. If ``root`` is given, a manifest with a different root
    is rejected.
    """
    return differences(
        _read_documents(spark, data_dir), load_manifest(spark, manifest_dir, root)
    )


def release_with_proofs(
    spark: SparkSession, data_dir: str, *, manifest_dir: str, release_dir: str
) -> DataFrame:
    """Write the documents and their inclusion proofs to the new data directory ``release_dir``.

    The documents may be any subset of those in the manifest. Returns the ``verify_release`` result.
    """
    manifest = load_manifest(spark, manifest_dir)
    docs_with_proofs = attach_proofs(_read_documents(spark, data_dir), manifest)
    docs_with_proofs.write.parquet(table_path(release_dir, "documents"))
    return verify_release(spark, release_dir, root=manifest.root)


def verify_release(spark: SparkSession, data_dir: str, *, root: str) -> DataFrame:
    """Verify each released document's inclusion proof against the published ``root``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", has_valid_proof(root).alias("verified"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans`` as comma-separated ``kind:start:end`` entries.

    Strict matches are also counted by kind and hashed into ``base_sha256``.
    """

    def format_spans_sql(spans_column: str) -> str:
        entries_sql = f"transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return f"array_join({entries_sql}, ',')"

    docs = _read_documents(spark, data_dir)
    spans = detect_pii_spans(train_detector(generate_synthetic_examples(docs)))
    detections = repartition_if_small(docs).select("doc_id", spans.alias("found"))
    return detections.selectExpr(
        "*", "filter(found, span -> span.is_strict) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(base) - size(array_remove(base.kind, '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def redact_personal_data(
    spark: SparkSession,
    data_dir: str,
    detector_file: str | None = None,
    alias_key_file: str | None = None,
) -> DataFrame:
    """Replace each PII span in the documents with a placeholder tag.

    The first run saves its detector to ``detector_file`` and later runs reuse it. If
    ``alias_key_file`` provides a secret key, each tag also includes a deterministic pseudonym, so
    equal values get the same alias.
    """
    docs = _read_documents(spark, data_dir)
    alias_key = None
    if alias_key_file:
        if not storage.exists(spark, str(alias_key_file)):
            raise FileNotFoundError(alias_key_file)
        alias_key = storage.read_text(spark, str(alias_key_file)).strip().encode()
    if detector_file and storage.exists(spark, str(detector_file)):
        detector = load_detector(spark, detector_file)
    else:
        detector = train_detector(generate_synthetic_examples(docs))
        if detector_file:
            save_detector(spark, detector, detector_file)
    return redact(repartition_if_small(docs), detector, alias_key)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(name).alias("label"))


def _build_predictions(
    docs: DataFrame, score: Column, threshold: float, held_out: Column
) -> DataFrame:
    scored_docs = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))
