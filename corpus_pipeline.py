"""Convert raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return the ``documents`` schema. As a script, it takes the data directory and a new output path.
"""

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.core.scratch import ScratchTable
from taxotrend.llm import bpe, line_dedup, minhash, mixing, queries, toxicity
from taxotrend.llm.keys import unpack_row, pack_row
from taxotrend.llm.tables import read_table
from taxotrend.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Nothing is dropped if no document is labelled toxic.
    """
    model = queries.train_toxicity_model(spark, docs, sf_dir)
    scored = toxicity.score_documents(docs.select(pack_row(docs), "text"), model)
    return unpack_row(scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute ``n_chars``.

    A document is dropped only if it is entirely boilerplate; null and empty texts are kept.
    """
    pages = docs.select(pack_row(docs.drop("text")), "doc_id", "source", "text")
    cleaned = line_dedup.drop_boilerplate(pages, host_column="source")
    filtered = cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return unpack_row(
        filtered, text=F.col("text"), n_chars=F.length("text").cast("long")
    ).to(docs.schema)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping the smallest id per cluster.

    Null texts and texts without words never match and are kept. Duplicate rows are kept once.
    """
    return minhash.drop_near_duplicates(docs, minhash.SimilarityConfig(percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, so each appears zero, one or two times.

    Documents without words are never sampled.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.SourceMix(
        docs, weights, mixing.word_count("text"), queries.MIX_RULE
    ).whole_documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, token ``ids``, ``n_tokens`` and the decoded text's SHA-256.

    Null and empty texts have no tokens.
    """
    vocabulary = bpe.Vocabulary(queries.VOCABULARY_FILE)
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), vocabulary)
    decoded = bpe.decode(
        encoded.withColumn("to_decode", F.col("ids")), vocabulary, "to_decode"
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id", "source", "ids", n_tokens, F.sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    stage_output = nullcontext(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        with stage_output as docs:
            stage_output = ScratchTable(stage(spark, docs, sf_dir))
    return stage_output.rows


def main() -> None:
    """Run the pipeline on the directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
