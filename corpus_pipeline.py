"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last returns unmodified rows of ``docs``, including any extra columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import Folder, escape_glob
from wakeline.llm.byte_bpe import decode_ids, encode_texts
from wakeline.llm.exact_dedup import drop_exact_duplicates, remove_whitespace
from wakeline.llm.language_id import filter_by_language, train_language_models
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.mixing import mix_sources
from wakeline.llm.near_dedup import drop_near_duplicates
from wakeline.llm.queries import MIX_RECIPE, corpus_tokenizer, language_pieces
from wakeline.llm.tasks import sanitize_text
from wakeline.plans.staging import scratch_folder, repartition_small_scan
from wakeline.sources.data_folder import DataFolder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a language in ``lang``.

    A null ``lang`` only excludes a document from training. If all labels are null, any text with a letter is kept.
    """
    docs = repartition_small_scan(docs, "doc_id")
    return filter_by_language(docs, train_language_models(docs, language_pieces()))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, then the lowest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs, remove_whitespace())


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% five-word shingle similarity) and all texts with no words."""
    return drop_near_duplicates(
        repartition_small_scan(docs, "doc_id"), SimilarityConfig(threshold=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs, MIX_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether decoding is lossless. Null text yields no tokens."""
    tokenizer = corpus_tokenizer()
    text_df = repartition_small_scan(docs, "doc_id").select(
        "doc_id", "lang", "source", sanitize_text().alias("text")
    )
    return decode_ids(encode_texts(text_df, tokenizer), tokenizer).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(text) AS lossless",
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet directory under ``target`` and, on success, records its name in a ``<stage>.done``
    marker file. Rerunning with the same ``target`` resumes after the last completed stage. ``target`` defaults to a
    new directory under the shared scratch directory.
    """
    output_dir = Folder(spark, target or scratch_folder(spark, "corpus"))
    docs = DataFolder(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        if not output_dir.exists(marker := f"{name}.done"):
            attempt_dir = output_dir.coin_name(f"{name}-")
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir.path}/{attempt_dir}")
            output_dir.publish_text(marker, attempt_dir)
        docs = spark.read.parquet(
            escape_glob(f"{output_dir.path}/{output_dir.read_text(marker)}")
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        metavar="PATH",
        required=True,
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--target",
        metavar="PATH",
        required=True,
        help="where the results go; reuse it to resume",
    )
    args = parser.parse_args(argv)
    tokenized_df = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.target,
    )
    tokenized_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
