"""Queries that run each operator on its full input table, with production settings.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
as NAME.parquet. For operators with large outputs, the query returns counts and hashes instead.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    lexical_search,
    licenses,
    lsh_forest,
    pseudonyms,
    repeated_spans,
    toxicity,
    url_filter,
    vector_search,
    whitening,
    wrappers,
)
from paperkite.session import materialize

PSEUDONYM_KEY_SETTING = "spark.paperkite.pseudonymSecret"
PSEUDONYM_KEY_VARIABLE = "PAPERKITE_PSEUDONYM_SECRET"
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Every occurrence of these phrases is counted, even inside a longer license statement.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)

# DuckDB SQL reference implementations of three queries, used by tests to compare results.
BASE_PHRASE_POSITIONS_SQL = r"""
WITH phrases(phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'),
           ('cc by nc', 'cc-by-nc')
), texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[n + 1:n + 4], ' ') for n in range(len(words))]) AS next
    FROM texts
), places AS (
    SELECT doc_id, place, label FROM starts JOIN phrases ON starts_with(next || ' ', phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
"""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BM25_RANKING_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, row_number() OVER () AS place, text FROM documents
    UNION ALL SELECT 'item', item_id, 0, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT side, id, place, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, place, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY place) AS n, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER () AS all_terms, count(DISTINCT place) OVER () AS all_documents
    FROM terms WHERE side = 'document' GROUP BY id, place, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * all_documents // all_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE side = 'item')
    JOIN postings USING (term)
    GROUP BY item_id, doc_id, place
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 25% holdout split, whose labels are never used for training."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def load_toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled documents used for toxicity scoring, excluding the holdout split."""
    labels = table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.labelled_examples(table(spark, data_dir, "documents"), labels)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return ``spark.paperkite.pseudonymSecret``, else ``PAPERKITE_PSEUDONYM_SECRET``, else ''."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, None) or os.environ.get(
        PSEUDONYM_KEY_VARIABLE, ""
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the multilingual vocabulary from a directory, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ[TOKENIZER_FOLDER_VARIABLE]
    return byte_bpe.Vocabulary.read(Path(tokenizer_dir, RANK_FILE))


def _join_with_commas(column: str) -> Column:
    return F.array_join(F.col(column).cast("array<string>"), ",")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 3-word shingle Jaccard similarity >= 0.9."""
    settings = jaccard_join.JoinSettings(shingle_words=3, threshold=0.9)
    groups = jaccard_join.near_duplicate_groups(
        table(spark, data_dir, "documents"), settings
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and supporting terms and examples."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, load_toxicity_examples(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECT_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("terms"),
        F.to_json("evidence").alias("evidence"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and its first and last base phrase positions."""
    priority = licenses.PRIORITIES["notice"]
    base_rules = [
        licenses.Rule(
            "base",
            label,
            priority,
            (max(phrase.split(), key=len),),
            phrase,
            folded=False,
        )
        for phrase, label in BASE_PHRASES.items()
    ]
    docs = table(spark, data_dir, "documents")
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] == "base"
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(docs, [*licenses.RULES, *base_rules]).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], F.col("labels"))).alias(
            "labels"
        ),
        "score",
    )


def check_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    return byte_bpe.encode(docs, load_vocabulary(), and_decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_join_with_commas("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return wrappers.extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_template_blocks",
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item ids as a comma-separated list."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.withColumn("item_ids", _join_with_commas("item_ids"))


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 50 == 0)
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of replaced PII values.

    Raises ``ValueError`` if no key is configured (see ``get_pseudonym_key``).
    """
    docs = table(spark, data_dir, "documents")
    return pseudonyms.pseudonymize(docs, get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("pseudonyms.kind")), ",").alias(
            "kinds"
        ),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte spans and return removal counts and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeated_spans.remove_repeated_spans(
        table(spark, data_dir, "documents"), 200
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1).select(F.inline(rule_structs)).toDF("host", "path", "verdict")
    )
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).drop("url")


def rank_documents_by_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.rank_documents(docs, benchmark)


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 5-word shingle Jaccard similarity >= 0.85 and flag each representative."""
    settings = lsh_forest.ForestSettings(shingle_words=5, threshold=0.85)
    groups = lsh_forest.near_duplicate_groups(
        table(spark, data_dir, "documents"), settings
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to fixed point and return its top eight whitened components.

    Each element c becomes ``x = floor(1024 c) + 100000``. Vectors for which this overflows 64 bits
    are dropped, as are non-finite ones. ``deviation`` is exactly n squared times the squared
    distance from the mean, or null if that overflows 64 bits.
    """
    valid_vectors = whitening.filter_valid_vectors(table(spark, data_dir, "embeddings"))
    vectors = materialize(
        valid_vectors.where(
            F.forall("embedding", lambda c: F.abs(c) < 2.0**53 - 100)
        ).withColumn(
            "embedding", F.transform("embedding", lambda c: F.floor(1024 * c) + 100_000)
        )
    )
    model = whitening.fit_whitening(vectors, components=8)
    count = F.lit(model.count).cast("long")
    whitened_vectors = materialize(
        model.apply(vectors).select(
            "vec_id", "whitened", _scaled_squared_deviation(vectors, model.count)
        )
    )
    coordinates = whitened_vectors.select(
        "*", F.posexplode("whitened").alias("place", "coordinate")
    )
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("coordinate").alias("whitened"),
        F.get(F.lit(model.explained), "place").alias("explained"),
        F.lit(whitening.identity_error(whitened_vectors)).alias("identity_error"),
    )


def _scaled_squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Sum (n x - S) squared over an integer vector, where S is the table's per-dimension total."""
    decimal_type = "decimal(38, 0)"
    entries = vectors.select(F.posexplode("embedding").alias("place", "x"))
    totals = sorted(
        entries.groupBy("place").agg(F.sum(F.col("x").cast(decimal_type))).collect()
    )
    sums = F.lit([str(total) for _, total in totals]).cast(f"array<{decimal_type}>")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, s: (x.cast(decimal_type) * count - s).try_cast("long"),
    )
    zero = F.lit(0).cast("long")
    sum_of_squares = F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )
    return sum_of_squares.alias("deviation")
