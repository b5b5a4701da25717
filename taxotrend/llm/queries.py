"""Predefined queries that run each operator with production settings on a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.core.scratch import ScratchTable, materialise, create_scratch_folder
from taxotrend.llm import (
    bpe,
    embedding_dedup,
    line_dedup,
    minhash,
    mixing,
    search,
    secret_scan,
    suffix_dedup,
    toxicity,
    warc,
    web,
)
from taxotrend.llm.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RULE = mixing.MixRule(total_ratio=1.5, max_epochs=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by quantised inner product for every 100th vector id."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"), scale=1024)
    hits = search.top_k(vectors.filter(F.col("id") % 100 == 0), vectors, k=10)
    return hits.withColumnRenamed("id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER best::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 hashes of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.Vocabulary(VOCABULARY_FILE)
    encoded = bpe.encode(documents, vocabulary, with_bytes=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and holdout flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(
        documents, train_toxicity_model(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.Model:
    """Train the toxicity model on the labels in ``data_dir``, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_model(toxicity.sample_labelled_documents(documents, labels))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read back the page inventory."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_records(warc.page_records(read_table(spark, data_dir, "pages")), folder)
    return warc.read_page_inventory(spark, folder)


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop lines found on over 10% of its host's pages."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web.extract_host("url").alias("host"),
        web.extract_visible_text("html").alias("text"),
    )
    return line_dedup.drop_boilerplate(materialise(pages), id_column="page_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles at a Jaccard similarity threshold of 85%."""
    documents = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(documents, minhash.SimilarityConfig(percent=85))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the rules and formats inferred from their matches."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    formats = secret_scan.fit_formats(
        secret_scan.extract_credentials(documents),
        secret_scan.sample_background_words(documents),
    )
    kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*names))

    def format_spans(secrets: Column) -> Column:
        parts = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return secret_scan.find_secrets(documents, formats).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    documents = read_table(spark, data_dir, "documents")
    sizes = ScratchTable(
        documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    ).rows
    mix = mixing.SourceMix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), "size", MIX_RULE
    )
    return mix.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and return per-document stats."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return suffix_dedup.remove_duplicate_substrings(documents, min_bytes=50).select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and connected component at a cosine similarity threshold of 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.9
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
