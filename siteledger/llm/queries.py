"""Queries that apply this package's operators to a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.bpe import encode_texts
from siteledger.llm.collocations import mine_collocations
from siteledger.llm.decontamination import measure_contamination
from siteledger.llm.exact_search import exact_top_k
from siteledger.llm.graph_search import find_nearest_neighbours
from siteledger.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from siteledger.llm.neighbour_graph import build_graph
from siteledger.llm.positional_index import write_index
from siteledger.llm.simhash import group_near_duplicates
from siteledger.llm.token_counts import count_tokens
from siteledger.llm.token_files import read_documents, write_token_files
from siteledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from siteledger.llm.vocabulary import Vocabulary
from siteledger.llm.warc import scan_archives, write_archives
from siteledger.plans.scratch import materialize, create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 512-token context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, Vocabulary.load(BYTE_TOKENIZER))
    over_limit = F.col("n_tokens") > 512
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files and read back each document's location."""
    output_dir = create_scratch_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, Vocabulary.load(WORD_TOKENIZER), output_dir, end_id=1)
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(BYTE_TOKENIZER)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return group_near_duplicates(docs, shingle_words=3, max_distance=3).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `standard_mix` samples from each document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_words = F.col("mix.copies") * F.col("size")
    return standard_mix(doc_sizes, F.col("size")).select(
        "doc_id", "size", "mix.source_size", "mix.target", sampled_words.alias("taken")
    )


def standard_mix(docs: DataFrame, size: Column, output_col: str = "mix") -> DataFrame:
    """Sample 150% of the corpus with cyclic source weights 5, 2, 1 and at most two copies each.

    A full document is somewhat more likely to be sampled than a fragment of a few words.
    """
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    return mix_sources(
        docs,
        weights,
        size,
        total_share=1.5,
        max_copies=2,
        importance=F.log1p(size),
        result=output_col,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity grammar to the labels of the documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(_select_query_vectors(vectors), vectors, k=5, scale=256)


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a neighbour graph and find 5 approximate nearest neighbours of every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(vectors), _select_query_vectors(vectors), k=5
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata.

    The archives were just written, so corrupt records raise an error instead of being skipped.
    """
    pages = read_table(spark, data_dir, "pages")
    files = write_archives(
        pages, create_scratch_folder(spark, "warc"), min_revisit_bytes=100
    )
    headers = F.col("headers")
    error_message = F.concat_ws(
        " ", "problem", F.lit("at byte"), "offset", F.lit("of"), "file"
    )
    # A revisit record has no payload, but declares the length and digest of the original.
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return (
        scan_archives(files)
        .where(F.isnull(F.assert_true(F.isnull("problem"), error_message)))
        .select(
            headers["page-id"].cast("bigint").alias("page_id"),
            F.when(is_revisit, declared_bytes)
            .otherwise(F.length("payload"))
            .alias("payload_bytes"),
            F.when(is_revisit, declared_digest)
            .otherwise(F.sha2("payload", 256))
            .alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and report each one's 10-gram overlap with the benchmark items."""
    index_dir = f"{create_scratch_folder(spark, 'index')}/postings"
    index = write_index(read_table(spark, data_dir, "documents"), index_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words in each language."""
    docs = read_table(spark, data_dir, "documents")
    return mine_collocations(
        docs, top=2000, min_count=30, max_words=4, nested_percent=80
    ).select(
        "lang",
        F.col("rank").cast("bigint").alias("rank"),
        "phrase",
        F.col("count").alias("a"),
        F.col("left_count").alias("l"),
        F.col("right_count").alias("r"),
        F.col("lang_words").alias("n"),
        "score",
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % 50 == 0)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
