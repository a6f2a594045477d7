"""Predefined queries that run the corpus operators on a directory of tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and `embeddings` (vec_id,
embedding). A holdout fold is excluded from training, and its rows are flagged in the results for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from staycast.llm.boosting import BoostedTrees
from staycast.llm.byte_pairs import BytePairEncoder
from staycast.llm.examples import in_fold
from staycast.llm.languages import fit_language_model, identify_languages
from staycast.llm.licenses import scan_licenses
from staycast.llm.near_duplicates import SimilarityParams, find_near_duplicates
from staycast.llm.packing import tokenize_and_chunk, pack_pieces
from staycast.llm.quality import fit_quality_model, score_quality
from staycast.llm.sentence_pieces import PieceCodec, encode_and_decode
from staycast.llm.token_ids import ID_BYTES, resolve_tokenizer_path
from staycast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from staycast.llm.vector_search import find_nearest_neighbours
from staycast.runtime import ensure_min_partitions
from staycast.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors_df = ensure_min_partitions(read_table(spark, tables_dir, "embeddings"))
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    return _with_holdout_flag(
        score_quality(
            _read_documents(spark, tables_dir), quality_model(spark, tables_dir)
        ),
        _is_label_holdout(),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, and the location of the toxic content."""
    return _with_holdout_flag(
        score_toxicity(
            _read_documents(spark, tables_dir), toxicity_model(spark, tables_dir)
        ),
        _is_label_holdout(),
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(_read_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on three quarters of the corpus."""
    docs_df = _read_documents(spark, tables_dir)
    is_holdout = in_fold(4, 2)
    return _with_holdout_flag(
        identify_languages(docs_df, fit_language_model(docs_df.filter(~is_holdout))),
        is_holdout,
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on five-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, tables_dir), SimilarityParams(percent=85)
    )


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_df = encode_and_decode(
        _read_documents(spark, tables_dir),
        PieceCodec(resolve_tokenizer_path(PIECE_MODEL)),
    )
    return round_trip_df.selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token training sequences."""
    return build_sequence_layout(_read_documents(spark, tables_dir))


def quality_model(spark: SparkSession, tables_dir: str) -> BoostedTrees:
    return fit_quality_model(
        read_table(spark, tables_dir, "documents"),
        _read_training_labels(spark, tables_dir, "quality"),
    )


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    return fit_toxicity_model(
        read_table(spark, tables_dir, "documents"),
        _read_training_labels(spark, tables_dir, "toxic"),
    )


def build_sequence_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack `docs_df`, replacing each piece's token ids with a CRC32 checksum."""
    encoder = BytePairEncoder(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    pieces_df = tokenize_and_chunk(docs_df, encoder.encode, END_OF_DOCUMENT)
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, tables_dir, "documents"))


def _is_label_holdout() -> Column:
    return in_fold(5, 0)


def _read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str
) -> DataFrame:
    labels_df = read_table(spark, tables_dir, "labels")
    return labels_df.filter(~_is_label_holdout()).select(
        "doc_id", col(label_col).alias("label")
    )


def _with_holdout_flag(results_df: DataFrame, is_holdout: Column) -> DataFrame:
    return results_df.select(
        "doc_id", is_holdout.alias("held_out"), *results_df.drop("doc_id").columns
    )
