"""Predefined jobs that run each corpus operator, with production settings, on the tables in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.decontamination import flag_leaks, split_last_sentence
from rankloom.llm.divergence import compute_source_divergences
from rankloom.llm.fuzzy_lines import dedup_lines
from rankloom.llm.mixing import MixtureConfig, mix_sources, assign_cyclic_weights
from rankloom.llm.multi_index import MultiIndex
from rankloom.llm.near_duplicates import label_near_duplicates
from rankloom.llm.packing import pack_documents
from rankloom.llm.repeats import remove_repeats
from rankloom.llm.style_tree import extract_main_text
from rankloom.llm.surrogates import replace_personal_data
from rankloom.llm.toxicity import ToxicityModel, ToxicityTrainer
from rankloom.llm.url_rules import apply_url_rules
from rankloom.llm.whitening import Quantizer, WhiteningModel
from rankloom.sources.tables import read_table

log = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SURROGATE_SECRET_CONF = "spark.rankloom.surrogateSecret"
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def personal_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates. Set ``SURROGATE_SECRET_CONF``: the default key is public."""
    if not (key := spark.conf.get(SURROGATE_SECRET_CONF, None)):
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_SECRET_CONF,
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, (key or "demonstration key").encode())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum in place of its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, along with the matching rule."""
    rule_rows = F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    rules = (
        spark.range(1, numPartitions=1)
        .select(rule_rows)
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-word window, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = MultiIndex.build(vectors)
    return index.search(
        vectors.filter("vec_id % 100 = 0"),
        k=10,
        n_candidates=index.candidates_for(recall=0.98, k=10),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the items it leaks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_leaks(docs, load_benchmark_items(spark, data_dir))
    return flagged.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_items", "leaks"
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_last_sentence(read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on the labelled documents outside the holdout set."""
    return ToxicityTrainer().fit_by_id(docs, labels.filter(~_is_held_out()))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of a line in an earlier document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint as a hex string, along with its near-duplicate group."""
    groups = label_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of every embedding, one per row, with fit diagnostics."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = WhiteningModel.fit(
        vectors, n_components=32, quantizer=Quantizer(scale=64, offset=1_000_000)
    )
    whitened = model.apply(vectors)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained).cast("array<double>")[F.col("pos")].alias("explained"),
        F.lit(model.identity_error(whitened)).alias("identity_error"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a corpus-sized mixture, assigning ``SOURCE_WEIGHTS`` cyclically."""
    docs = read_table(spark, data_dir, "documents")
    mixture = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MixtureConfig(share=1.0, max_repeats=3),
    )
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise source divergences within each language, and each source's 200 most distinctive terms."""
    return compute_source_divergences(
        read_table(spark, data_dir, "documents"), min_docs=3, top_terms=200
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
