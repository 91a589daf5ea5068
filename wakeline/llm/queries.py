"""Corpus-level queries for each operator, exposed as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``, ``pages (page_id, url,
html)`` and ``embeddings (vec_id, embedding)`` as Parquet. Vocabularies are loaded from the ``TOKENIZER_DIR``
directory. Queries that train on the corpus exclude one fold and mark its rows ``held_out``, so those rows can be used
for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from wakeline.llm.byte_bpe import BytePairEncoding, decode_ids, encode_texts
from wakeline.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from wakeline.llm.language_id import identify_languages, train_language_models
from wakeline.llm.lm_scoring import score_texts
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.mixing import MixtureConfig, plan_mix, round_robin_weights
from wakeline.llm.near_dedup import find_near_duplicates
from wakeline.llm.toxicity import learn_insults, score_toxicity
from wakeline.llm.vector_search import index_vectors, is_finite, search
from wakeline.llm.vocabulary import read_vocabulary
from wakeline.llm.warc import extract_page_id, read_archives, write_archives
from wakeline.plans.staging import scratch_folder, repartition_small_scan
from wakeline.sources.data_folder import DataFolder

MIX_RECIPE = MixtureConfig(round_robin_weights((5, 2, 1)), total=1.5, max_epochs=2)


def corpus_tokenizer() -> BytePairEncoding:
    return BytePairEncoding(read_vocabulary("byte_bpe_50k.tiktoken"))


def language_pieces() -> list[bytes]:
    return read_vocabulary("byte_bpe_multi_50k.tiktoken")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        DataFolder(spark, data_dir).table("documents"), "doc_id"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic clauses, using insults learned from the labels."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    insults = learn_insults(
        docs, DataFolder(spark, data_dir).table("labels").filter(~held_out)
    )
    scored = score_toxicity(docs.select("doc_id", held_out, "text"), insults)
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "toxic_clauses",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``MIX_RECIPE`` samples from each document."""
    plan = plan_mix(DataFolder(spark, data_dir).table("documents"), MIX_RECIPE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the labeled documents."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    models = train_language_models(docs.filter(~held_out), language_pieces())
    predictions = identify_languages(docs.select("doc_id", held_out, "text"), models)
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on the corpus."""
    scored = score_texts(
        DataFolder(spark, data_dir).table("documents"), training=~_in_fold(2, 7)
    )
    return scored.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both outputs for comparison with another tokenizer."""
    tokenizer = corpus_tokenizer()
    encoded = encode_texts(
        documents(spark, data_dir).select("doc_id", "text"), tokenizer, packed=True
    )
    return decode_ids(encoded, tokenizer).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 85% five-word shingle similarity."""
    return find_near_duplicates(
        documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read back each page's record."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(DataFolder(spark, data_dir).table("pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        extract_page_id(col("headers")["warc-record-id"]).alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id(col("headers")["warc-refers-to"]).alias("refers_to"),
        "error",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding, excluding self-matches.

    Neighbors are ranked by inner product after quantizing vectors to integer units of 1/64.
    """
    finite_embeddings = (
        DataFolder(spark, data_dir).table("embeddings").filter(is_finite("embedding"))
    )
    vectors = finite_embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
    )
    return search(
        index_vectors(vectors),
        vectors.filter("vec_id % 20 = 0"),
        k=20,
        skip_own_id=True,
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace."""
    return find_exact_duplicates(
        DataFolder(spark, data_dir).table("documents"), remove_whitespace()
    )
